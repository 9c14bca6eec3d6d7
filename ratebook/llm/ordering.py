"""Number the rows of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.llm.storage import stored


def numbered(rows: DataFrame, scope: str, order: list[str], name: str) -> DataFrame:
    """Add ``at``, each row's place in its scope from 0, and ``size``, the rows of its scope.

    Rows are sorted over all tasks together, so a large scope spreads over many of them. The
    sorted rows are written once: a task that runs again finds the same places. Only a count
    for each task and scope is gathered by scope. ``scope`` must not be null.
    """
    ranged = rows.repartitionByRange(scope, *order).sortWithinPartitions(scope, *order)
    placed = stored(ranged.withColumn("place", F.monotonically_increasing_id()), name)
    placed = placed.withColumn("task", F.shiftright("place", 33))  # the upper bits of such an id
    counts = placed.groupBy(scope, "task").agg(F.min("place").alias("first"), F.count("*").alias("own"))
    whole = Window.partitionBy(scope)
    before = F.sum("own").over(whole.orderBy("task")) - F.col("own")
    shifts = counts.select(scope, "task", (before - F.col("first")).alias("shift"), F.sum("own").over(whole).alias("size"))
    return placed.join(shifts, [scope, "task"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "task", "shift")
