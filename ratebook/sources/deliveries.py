"""What became of the packages delivered to the inbox.

``files`` are those of inbox.scan_packages. ``log`` holds what archive runs recorded:
log_id, outcome, package_id, reason and logged_at.
"""

from __future__ import annotations

import io
import sys
import zipfile

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.sources.inbox import unprocessed_packages

RECORDED = ["archived", "quarantined"]
RESENT_FOLDER = r"(^|/)(resend|retry)/"
MARKER_SUFFIX = ".version_processed"


def _package_entries(content: bytes | None) -> list[str] | None:
    """Paths of the packages in a release, or None if it can't be opened."""
    try:
        return [name for name in dict.fromkeys(zipfile.ZipFile(io.BytesIO(content)).namelist()) if name.lower().endswith(".srp")]
    except Exception:  # what zipfile raises for damaged directories has no common type
        return None


def delivered_packages(files: DataFrame) -> DataFrame:
    """Every package with its arrival: package_id, release_path, arrived_at.

    Packages in a release are listed from its directory, without unpacking them. A release that
    can't be opened stands for itself, with a null release_path.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @F.pandas_udf("array<string>")
    def entries(content: pd.Series) -> pd.Series:
        return content.map(_package_entries)

    regular = files.filter(~F.col("is_release")).select(F.col("path").alias("package_id"), F.lit(None).cast("string").alias("release_path"), "arrived_at")
    opened = files.filter("is_release").select("path", "arrived_at", entries("content").alias("entries"))
    inner = opened.select("path", "arrived_at", F.explode(F.coalesce("entries", F.array(F.lit(None).cast("string")))).alias("entry"))
    return regular.unionByName(inner.select(
        F.concat_ws("!", "path", "entry").alias("package_id"), F.when(F.col("entry").isNotNull(), F.col("path")).alias("release_path"), "arrived_at"))


def duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Contents that were delivered more than once, or sent again under a resend or retry folder.

    Files with equal bytes are one content, whatever their names. Files without content are left out.
    """
    resent = F.coalesce(F.col("path").rlike(RESENT_FOLDER), F.lit(False))
    hashed = files.filter("content is not null").select(F.sha2("content", 256).alias("content_hash"), "path", "arrived_at", resent.alias("resent"))
    return hashed.groupBy("content_hash").agg(
        F.count("*").alias("deliveries"), F.count_if("resent").alias("resent"),
        F.min("arrived_at").alias("first_arrived"), F.max("arrived_at").alias("last_arrived"), F.array_sort(F.collect_list("path")).alias("paths"),
    ).filter("deliveries > 1 or resent > 0")


def archive_reconcile(files: DataFrame, log: DataFrame) -> DataFrame:
    """Packages that neither the archive manifest nor the quarantine knows.

    Ids compare exactly. A package listed twice under one id has one row, with its first arrival.
    """
    known = log.filter(F.col("outcome").isin(RECORDED)).select("package_id")
    missing = delivered_packages(files).join(known, "package_id", "left_anti")
    return missing.groupBy("package_id", "release_path").agg(F.min("arrived_at").alias("arrived_at"))


def daily_deliveries(files: DataFrame, log: DataFrame, marks: DataFrame) -> DataFrame:
    """What became of the packages of each arrival day, and the longest wait for a first record.

    The latest record of a package counts. Packages that the export still has to handle are those
    of inbox.unprocessed_packages. Packages without an arrival time share a row without a day.
    """
    records = log.filter(F.col("outcome").isin(RECORDED)).groupBy("package_id").agg(
        F.max_by("outcome", F.struct("logged_at", "log_id")).alias("outcome"), F.min("logged_at").alias("first_logged"))
    marked = marks.filter(F.col("marker_path").endswith(MARKER_SUFFIX)).select(
        F.expr(f"left(marker_path, length(marker_path) - {len(MARKER_SUFFIX)})").alias("package_id"), F.lit(1).alias("exported")).distinct()
    day = F.to_date("arrived_at").alias("arrival_day")
    wait = (F.col("first_logged") - F.col("arrived_at")).cast("interval second").cast("decimal(18,6)")
    packages = delivered_packages(files).join(records, "package_id", "left").join(marked, "package_id", "left").select(
        day, F.lit(1).alias("package"), "outcome", "exported", F.lit(None).cast("int").alias("waiting"), wait.alias("wait"))
    waiting = unprocessed_packages(files, marks, MARKER_SUFFIX).select(day, F.lit(1).alias("waiting"))
    return packages.unionByName(waiting, allowMissingColumns=True).groupBy("arrival_day").agg(
        F.count("package").alias("packages"), F.count_if(F.col("outcome") == "archived").alias("archived"),
        F.count_if(F.col("outcome") == "quarantined").alias("quarantined"),
        F.count_if(F.col("package").isNotNull() & F.col("outcome").isNull()).alias("unrecorded"),
        F.count("exported").alias("exported"), F.count("waiting").alias("awaiting_export"), F.floor(F.max("wait")).cast("long").alias("longest_seconds"),
    )
