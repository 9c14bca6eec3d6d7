"""Package members: roles, text and the staging area.

``members`` is the common input of every reader: one row per file of a
package with ``package_id``, ``member_path`` and either ``content`` (bytes,
from archives) or ``text`` (from an unpacked staging table). Readers take
``members`` rather than paths, so ZIPs, staged folders, micro-batches and
tests share the same code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.names import last_path_element, path_depth

STAGED_SCHEMA = "member_id bigint, staging_dir string, member_path string, content string"

ROLE_HEADER = "header"
ROLE_INDEX = "index"
ROLE_TABLE = "table"
ROLE_PROGRAM = "program"
ROLE_OTHER = "other"

# Root-level documents that are never the program.
NOT_PROGRAM = ["header.xml", "srp.xml", "rt_summary.xml"]

TABLE_FILE_RE = r"(^|/)rtd/rtd\.dt[0-9]+(\.[0-9]+)?$"


def member_text(df: DataFrame) -> Column:
    """The member as text, from ``text`` or by decoding ``content``.

    Content is UTF-8, or ISO-8859-1 where its XML declaration says so. Other
    bytes give null, so that one damaged member counts as unreadable and its
    neighbours stay.
    """
    if "text" in df.columns:
        return F.col("text")
    start = F.decode(F.substring("content", 1, 100), "ISO-8859-1")
    latin = start.rlike(r"""(?i)^\s*<\?xml[^>]*encoding\s*=\s*["']iso-8859-1["']""")
    return F.when(latin, F.decode("content", "ISO-8859-1")).otherwise(F.try_validate_utf8(F.col("content").cast("string")))


def classify_members(members: DataFrame) -> DataFrame:
    """Add ``role``: header, index, table, program or other.

    Names compare on the last path element, case-sensitively. A table file
    sits directly in a folder ``rtd/`` and is named ``rtd.dt<N>`` or
    ``rtd.dt<N>.<k>``. The program is the package's first ``.xml`` that is
    not a header, signature or index, by folder depth, then path. The choice
    is made on paths only (a small aggregate) and joined back on the unique
    (package, path) key, so a large package does not skew the join.
    """
    named = members.filter(F.col("member_path").isNotNull())
    leaf = last_path_element(F.col("member_path"))
    cands = named.filter(leaf.endswith(".xml") & ~leaf.isin(*NOT_PROGRAM)).select("package_id", "member_path")
    chosen = cands.groupBy("package_id").agg(
        F.min_by("member_path", F.struct(path_depth(F.col("member_path")), F.col("member_path"))).alias("member_path")
    ).withColumn("_is_program", F.lit(True))
    joined = named.join(chosen, ["package_id", "member_path"], "left")
    leaf = last_path_element(F.col("member_path"))
    role = (
        F.when(leaf == "header.xml", F.lit(ROLE_HEADER))
        .when(leaf == "rt_summary.xml", F.lit(ROLE_INDEX))
        .when(F.col("member_path").rlike(TABLE_FILE_RE), F.lit(ROLE_TABLE))
        .when(F.coalesce(F.col("_is_program"), F.lit(False)), F.lit(ROLE_PROGRAM))
        .otherwise(F.lit(ROLE_OTHER))
    )
    return joined.withColumn("role", role).drop("_is_program")


def first_of_role(members: DataFrame, role: str) -> DataFrame:
    """One member of the given role per package: shallowest, then by path."""
    rows = members.filter(F.col("role") == role)
    chosen = rows.groupBy("package_id").agg(
        F.min_by("member_path", F.struct(path_depth(F.col("member_path")), F.col("member_path"))).alias("member_path")
    )
    return rows.join(chosen, ["package_id", "member_path"], "left_semi")


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STAGED_SCHEMA).parquet(path)


def scan_extracted(staged: DataFrame) -> DataFrame:
    """Files of already unpacked packages, one package per staging folder.

    A package's root is the first folder, shortest then lexically smallest
    path, that directly holds an ``rtd/`` folder: the staging folder itself or
    one extra folder inside it. Returns package_id (the staging folder),
    member_path relative to the root, member_id and ``text``. Folders with no
    ``rtd/`` give no rows.
    """
    root = (
        F.when(F.col("member_path").startswith("rtd/"), F.lit(""))
        .when(F.col("member_path").rlike(r"^[^/]+/rtd/"), F.regexp_extract("member_path", r"^([^/]+)/rtd/", 1))
    )
    roots = (
        staged.select("staging_dir", root.alias("root"))
        .filter(F.col("root").isNotNull())
        .groupBy("staging_dir")
        .agg(F.min_by("root", F.struct(F.length("root"), F.col("root"))).alias("root"))
    )
    m = staged.join(roots, "staging_dir")
    prefix = F.when(F.col("root") == "", F.lit("")).otherwise(F.concat(F.col("root"), F.lit("/")))
    under = (F.col("root") == "") | F.col("member_path").startswith(prefix)
    return m.filter(under).select(
        F.col("staging_dir").alias("package_id"),
        F.col("member_path").substr(F.length(prefix) + 1, F.lit(1 << 30)).alias("member_path"),
        F.col("member_id"),
        F.col("content").alias("text"),
    )
