"""Loaders shared by the named queries: a folder of input tables to members.

Every named query takes ``(spark, root)`` where ``root`` is a folder holding
the input tables as Parquet (``inbox_files``, ``staged_members``,
``policies``, ...). These helpers turn them into the DataFrames the
operators expect.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.sources.inbox import INBOX_SCHEMA, explode_releases, read_inbox, scan_packages, unpack_packages
from ratebook.sources.members import classify_members, read_staged, scan_extracted


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def inbox(spark: SparkSession, root: str) -> DataFrame:
    return read_inbox(spark, table_path(root, "inbox_files"))


def arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Packages and releases of the inbox, with arrival times as stored: without a time zone."""
    return scan_packages(read_table(spark, root, "inbox_files", INBOX_SCHEMA.replace("timestamp", "timestamp_ntz")))


def archive_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "archive_log", "log_id bigint, outcome string, package_id string, reason string, logged_at timestamp_ntz")


def inbox_packages(spark: SparkSession, root: str, password: str | None = None) -> DataFrame:
    """Every package of the inbox with releases opened one level."""
    return explode_releases(scan_packages(inbox(spark, root)), password)


def inbox_members(spark: SparkSession, root: str, password: str | None = None) -> DataFrame:
    """Classified members of every inbox package (releases opened).

    Persisted: several readers consume the same members, and unpacking is the
    most expensive step, so it runs once per query.
    """
    return classify_members(unpack_packages(inbox_packages(spark, root, password), password)).persist(StorageLevel.MEMORY_AND_DISK)


def staged_members(spark: SparkSession, root: str, table: str = "staged_members") -> DataFrame:
    """Classified members of every staged package folder with rate tables."""
    return classify_members(scan_extracted(read_staged(spark, table_path(root, table)))).persist(
        StorageLevel.MEMORY_AND_DISK
    )


def processed_marks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "processed_marks", "mark_id bigint, marker_path string, created_at timestamp")


def manifest_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(
        spark, root, "manifest_lines", "line_id bigint, kind string, object_key string, line_no int, line string"
    )


def policies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "policies")


def policy_items(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "policy_items")


def rate_factors(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rate_factors")


def empty_like(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def lit_null(dtype: str):
    return F.lit(None).cast(dtype)
