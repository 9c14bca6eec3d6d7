"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ratebook.session import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write the rows once under ``spark.checkpoint.dir`` and read them back.

    Cuts the lineage, so a lost executor costs a read instead of a recomputation,
    and gives the planner the table's real size. The folder is new for each call
    and stays while results that read it are in use.
    """
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, each query removes its shuffle files when it ends.

    Otherwise they stay until the driver happens to collect its garbage, and those of
    several steps fill the disks together. The session's own setting is put back.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
