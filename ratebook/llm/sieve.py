"""A join that keeps most rows without a partner out of the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 24


def matching(frame: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows of ``frame`` whose long ``key`` stands in ``wanted``, which has each key once.

    A bitmap of 2 MB, which every worker gets, drops most other rows before the exact join.
    That one must not be a semi-join: the planner would move it below the bitmap.
    """
    place = F.shiftright(F.col(key).bitwiseAND(SLOTS - 1), 6)
    bit = f"cast({key} & 63 as int)"
    bitmap = wanted.select(place.alias("_place"), F.expr(f"shiftleft(1L, {bit})").alias("_bits")).groupBy("_place").agg(F.bit_or("_bits").alias("_bits"))
    near = frame.withColumn("_place", place).join(F.broadcast(bitmap), "_place").where(F.expr(f"getbit(_bits, {bit}) = 1"))
    return near.drop("_place", "_bits").join(wanted, key)
