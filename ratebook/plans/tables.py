"""Named rate-table queries over the staged packages of a folder of tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators import analytics as A
from ratebook.operators import tables as T
from ratebook.plans.common import staged_members
from ratebook.plans.programs import programs_of


@dataclass
class RateTables:
    """The rate-table DataFrames of one set of members, built once."""

    members: DataFrame
    index: DataFrame
    file_tags: DataFrame
    files: DataFrame
    rows: DataFrame
    merged: DataFrame
    columns: DataFrame
    catalog: DataFrame


def rate_tables(members: DataFrame, qualifiers: DataFrame | None = None) -> RateTables:
    index = T.read_table_index(members)
    file_tags = T.table_file_tags(members)
    files = T.read_table_files(file_tags).persist(StorageLevel.MEMORY_AND_DISK)  # one small row for each file
    rows = T.read_table_rows(file_tags)
    merged = T.merge_continuations(rows, files)
    columns = T.infer_table_columns(files, qualifiers)
    catalog = T.table_catalog(index, files, columns)
    return RateTables(members, index, file_tags, files, rows, merged, columns, catalog)


def staged_rate_tables(spark: SparkSession, root: str) -> RateTables:
    return rate_tables(staged_members(spark, root))


def scan_extracted(spark: SparkSession, root: str) -> DataFrame:
    """Files of unpacked packages, one package per staging folder with ``rtd/``."""
    return staged_members(spark, root).select("package_id", "member_path", "member_id")


def read_table_index(spark: SparkSession, root: str) -> DataFrame:
    """Each staged package's rate-table index, last entry per table number."""
    return staged_rate_tables(spark, root).index


def read_table_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per rate-table file with its header attributes and counted rows."""
    return staged_rate_tables(spark, root).files.drop("member_path", "first_width")


def read_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per rate-table row with its cells."""
    return staged_rate_tables(spark, root).rows.drop("bad_row")


def merge_continuations(spark: SparkSession, root: str) -> DataFrame:
    """Rows numbered across base file and continuations."""
    return staged_rate_tables(spark, root).merged.select("package_id", "table_index", "ordinal", "part_no", "pos", "row_id")


def match_tables(spark: SparkSession, root: str) -> DataFrame:
    """Index entries matched with table files."""
    rt = staged_rate_tables(spark, root)
    return T.match_tables(rt.index, rt.files)


def normalize_table_names(spark: SparkSession, root: str) -> DataFrame:
    """Safe table names with collision and empty flags."""
    rt = staged_rate_tables(spark, root)
    return T.normalize_table_names(rt.index).select("package_id", "table_index", "table_name", "collides", "empty")


def infer_table_columns(spark: SparkSession, root: str) -> DataFrame:
    """Each table's columns from its first row (no qualifier map given)."""
    return staged_rate_tables(spark, root).columns.drop("qualifier_index")


def table_catalog(spark: SparkSession, root: str) -> DataFrame:
    """One catalog row per rate table."""
    return staged_rate_tables(spark, root).catalog.drop("source_name", "all_well_formed")


def table_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Ordered column names, types and comments of every catalog table."""
    rt = staged_rate_tables(spark, root)
    return T.table_schemas(rt.catalog, rt.columns)


def sample_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows of each rate table in file order."""
    rt = staged_rate_tables(spark, root)
    return T.sample_rows(rt.merged, rt.catalog, n)


def ingest_summary(spark: SparkSession, root: str) -> DataFrame:
    """Table and row totals per package and overall."""
    return T.ingest_summary(staged_rate_tables(spark, root).catalog)


def row_audit_fields(spark: SparkSession, root: str) -> DataFrame:
    """Serial change stamps as timestamps and qualifier data as lists."""
    return T.row_audit_fields(staged_rate_tables(spark, root).rows)


def widening_losses(spark: SparkSession, root: str) -> DataFrame:
    """Per rate table, the rows that lose or lack cells when it is widened."""
    rt = staged_rate_tables(spark, root)
    return T.widening_losses(rt.catalog, rt.files, rt.rows)


def table_usage(spark: SparkSession, root: str) -> DataFrame:
    """Which algorithms and dependencies of each program version read each rate table."""
    members = staged_members(spark, root, "linked_members")
    rt, p = rate_tables(members), programs_of(members)
    return T.table_usage(rt.catalog, rt.files, p.algorithms, p.dependencies, p.qualifiers)


def rate_table_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every rate-table row added or removed between consecutive versions of a program."""
    rt = staged_rate_tables(spark, root)
    return A.rate_table_changes(rt.catalog, rt.merged)
