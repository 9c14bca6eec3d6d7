"""Named package queries over the inbox of a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.names import package_context as context_of
from ratebook.operators import headers as H
from ratebook.plans.common import archive_log, arrivals, inbox, inbox_members, inbox_packages, processed_marks, staged_members
from ratebook.sources import deliveries as D
from ratebook.sources import inbox as I
from ratebook.sources.members import classify_members as members_of

# Header fields tagged onto archived objects, in order.
TAG_KEYS = [
    "srp_header.carrier_id", "srp_header.line_id", "srp_header.program_id", "srp_header.program_version",
    "srp_header.program_name", "srp_header.build_type", "srp_header.location", "srpuser.user_name",
]


def scan_packages(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Inbox files that are packages or releases."""
    return I.scan_packages(inbox(spark, root), glob).select("path", "file_name", "is_release", "size_bytes")


def unpack_packages(spark: SparkSession, root: str) -> DataFrame:
    """One row per file inside each package or release archive, errors included."""
    pk = I.scan_packages(inbox(spark, root)).select(F.col("path").alias("package_id"), "content")
    return I.unpack_packages(pk).drop("entry")


def explode_releases(spark: SparkSession, root: str) -> DataFrame:
    """Regular packages plus the packages inside readable releases."""
    return inbox_packages(spark, root).select("package_id", "release_path", "inner_path", "file_name")


def assign_unique_names(spark: SparkSession, root: str) -> DataFrame:
    """A unique staging name for every package taken out of a release."""
    pk = inbox_packages(spark, root)
    nested = pk.filter(F.col("release_path").isNotNull())
    taken = pk.filter(F.col("release_path").isNull()).select(F.col("file_name").alias("name"))
    return I.assign_unique_names(nested, taken)


def classify_members(spark: SparkSession, root: str) -> DataFrame:
    """The role of every package file; releases count as archives and aren't opened."""
    return members_of(unpack_packages(spark, root)).select("package_id", "member_path", "role")


def package_context(spark: SparkSession, root: str) -> DataFrame:
    """Carrier, line, program and version from each package's file name."""
    pk = inbox_packages(spark, root)
    ctx = context_of(F.col("file_name"))
    return pk.select("package_id", ctx["carrier"].alias("carrier"), ctx["line"].alias("line"),
                     ctx["program"].alias("program"), ctx["version"].alias("version"))


def headers_of(spark: SparkSession, root: str) -> DataFrame:
    return H.read_headers(inbox_members(spark, root))


READ_HEADER_COLUMNS = [
    "package_id", "schema", "prog_key", "carrier_id", "carrier_name", "line_id", "line_desc", "program_id",
    "program_name", "program_version", "notes", "date_created", "user_name", "full_name", "email_address",
]


def read_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each package header: who built which program version and when."""
    return headers_of(spark, root).select(*READ_HEADER_COLUMNS)


def header_bucket_date(spark: SparkSession, root: str) -> DataFrame:
    """Each package's archive date from its header, with the rule that gave it."""
    return H.header_bucket_date(headers_of(spark, root))


def flatten_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Each header record as path and value pairs."""
    return H.flatten_metadata(H.header_records(headers_of(spark, root)))


def object_tags(spark: SparkSession, root: str) -> DataFrame:
    """The tag string stored with each package's archived objects."""
    return H.object_tags(H.header_records(headers_of(spark, root)), TAG_KEYS)


def unprocessed_packages(spark: SparkSession, root: str) -> DataFrame:
    """Inbox packages the version export has not handled yet."""
    return I.unprocessed_packages(inbox(spark, root), processed_marks(spark, root)).select("path", "file_name")


def staged_package_context(spark: SparkSession, root: str) -> DataFrame:
    """Context of staged packages, from their folder names."""
    m = staged_members(spark, root).select("package_id").distinct()
    ctx = context_of(F.element_at(F.split("package_id", "/"), -1))
    return m.select("package_id", ctx["carrier"].alias("carrier"), ctx["line"].alias("line"),
                    ctx["program"].alias("program"), ctx["version"].alias("version"))


def stale_markers(spark: SparkSession, root: str) -> DataFrame:
    """Processed markers that name no inbox package, for ledger clean-up."""
    return I.stale_markers(inbox(spark, root), processed_marks(spark, root))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Packages delivered more than once with equal bytes, or sent again."""
    return D.duplicate_deliveries(arrivals(spark, root))


def archive_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Packages that are in neither the archive manifest nor the quarantine."""
    return D.archive_reconcile(arrivals(spark, root), archive_log(spark, root))


def daily_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day, how many packages were archived, rejected, exported or still wait."""
    return D.daily_deliveries(arrivals(spark, root), archive_log(spark, root), processed_marks(spark, root))


# Reference SQL for stale_markers: markers without the suffix, or naming a path not in the inbox.
STALE_MARKERS_SQL = """
SELECT m.mark_id, m.marker_path,
       CASE WHEN suffix(m.marker_path, '.version_processed')
            THEN left(m.marker_path, length(m.marker_path) - 18) END AS package_path,
       m.created_at,
       CASE WHEN suffix(m.marker_path, '.version_processed') THEN 'missing_package' ELSE 'bad_suffix' END AS reason
FROM processed_marks m
WHERE NOT suffix(m.marker_path, '.version_processed')
   OR left(m.marker_path, length(m.marker_path) - 18) NOT IN (SELECT path FROM inbox_files)
"""

# Reference SQL for duplicate_deliveries.
DUPLICATE_DELIVERIES_SQL = """
SELECT sha256(content) AS content_hash, count(*) AS deliveries,
       count(*) FILTER (list_has_any(string_split(path, '/')[:-2], ['resend', 'retry'])) AS resent,
       min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived, list_sort(list(path)) AS paths
FROM inbox_files WHERE lower(file_name) LIKE '%.srp' AND content IS NOT NULL
GROUP BY 1 HAVING count(*) > 1 OR resent > 0
"""
