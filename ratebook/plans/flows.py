"""Whole jobs: archive packages, export program versions, publish rate tables.

Each job reads its inputs as DataFrames, writes its outputs under a root
folder, and returns its result rows. Appends are keyed (anti-join on the
key before writing), so a rerun or a replayed micro-batch adds nothing, and
the processed ledger is written only after a package's outputs are written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators import headers as H
from ratebook.operators import programs as G
from ratebook.operators import tables as T
from ratebook.plans import common
from ratebook.plans.packages import TAG_KEYS
from ratebook.plans.programs import DEFAULT_RUN_DATE, programs_of, violations_of
from ratebook.plans.tables import staged_rate_tables
from ratebook.session import output_root, scratch_path, shared_dir
from ratebook.sinks import archive as S
from ratebook.sinks import exports as X
from ratebook.sinks import files as W
from ratebook.sinks import rate_tables as RT
from ratebook.sinks.objects import one_per_key, write_objects
from ratebook.sources import inbox as I
from ratebook.sources import manifests as M
from ratebook.sources.members import ROLE_PROGRAM, ROLE_TABLE, classify_members

ARCHIVE_PREFIX = "archive"
DATABASE_BASE = "rating_tables"
WIDEN_TABLE = "territorygroup_lt"
CAST_TABLE = "coverage_a_band"
CAST_TYPES = {"Q0": "INT", "Q1": "STRING", **{f"Q{i}": "DOUBLE" for i in range(2, 16)}}

ARCHIVED_COLUMNS = ["package_id", "bucket_date", "program_id", "program_version", "member_count", "members"]
EXPORT_COLUMNS = ["package_id", "s3_key", "primary_key", "program_id", "version", "line", "carrier", "effective_date",
                  "effective_day", "used_run_date", "rating_table_count", "algorithm_count"]
QUARANTINE_SCHEMA = "package_id string, member_path string, stage string, reason string"


def _q(df: DataFrame, stage: str, reason: str, member=None) -> DataFrame:
    return df.select("package_id", (member if member is not None else F.lit(None).cast("string")).alias("member_path"),
                     F.lit(stage).alias("stage"), F.lit(reason).alias("reason"))


# ---------------------------------------------------------------- archive


@dataclass
class ArchivePlan:
    packages: DataFrame
    members: DataFrame
    headers: DataFrame
    bucket: DataFrame
    archived: DataFrame
    quarantine: DataFrame
    held: list[DataFrame]

    def release(self) -> None:
        """Free what the plan keeps in memory and on disk, so that a stream doesn't keep every batch."""
        for frame in self.held:
            frame.unpersist()


def archive_plan(packages: DataFrame, password: str | None = None) -> ArchivePlan:
    """What the archive job would do for a set of packages (releases already opened)."""
    raw = I.unpack_packages(packages, password)
    members = classify_members(raw).persist(StorageLevel.MEMORY_AND_DISK)
    broken = raw.filter(F.col("member_path").isNull()).select("package_id", "error")
    parsed = H.parse_headers(members).persist(StorageLevel.MEMORY_AND_DISK)  # one small row for each package
    headers = H.read_headers(members)
    bucket = H.header_bucket_date(headers)
    member_lists = members.groupBy("package_id").agg(F.array_sort(F.collect_list("member_path")).alias("members"))
    # Small (id, name) list reused by every write; persisted so releases are not unpacked again per write.
    info = packages.select("package_id", "file_name").persist(StorageLevel.MEMORY_AND_DISK)
    archived = (
        headers.select("package_id", "program_id", "program_version")
        .join(bucket.filter(F.col("bucket_date").isNotNull()), "package_id")
        .join(member_lists, "package_id")
        .join(info, "package_id")
        .withColumn("member_count", F.size("members").cast("int"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    opened = info.join(broken, "package_id", "left_anti")
    has_header = members.filter(F.col("role") == "header").select("package_id").distinct()
    quarantine = (
        _q(broken, "unpack", "bad_archive")
        .unionByName(_q(members.filter(F.col("error").isNotNull()), "unpack", "bad_archive", F.col("member_path")))
        .unionByName(_q(opened.join(has_header, "package_id", "left_anti"), "header", "missing_header"))
        .unionByName(_q(parsed.filter(~F.col("ok")), "header", "bad_xml", F.col("member_path")))
        .unionByName(_q(bucket.filter(F.col("bucket_date").isNull()), "bucket_date", "no_date"))
    )
    return ArchivePlan(packages, members, headers, bucket, archived, quarantine, [archived, parsed, info, members])


def run_archive(spark: SparkSession, plan: ArchivePlan, root: str, prefix: str = ARCHIVE_PREFIX) -> DataFrame:
    """Write objects, manifest records, quarantine and results; append-once by key."""
    records = H.header_records(plan.headers)
    tags = H.object_tags(records, TAG_KEYS)
    objects = S.archive_members(plan.members, plan.archived, tags, prefix)
    objects = W.date_folders(objects, "bucket_date")
    W.append_new(spark, objects, f"{root}/objects", "object_key", "parquet", ["year", "month", "day"])
    manifest = S.package_manifest(records, plan.archived, objects.select("package_id", "object_key"))
    manifest = W.date_folders(manifest.withColumn("bucket_date", F.col("bucket_date").cast("string")), "bucket_date")
    W.merge_records(spark, manifest, f"{root}/manifest", "package_id", ["year", "month", "day"])
    W.append_new(spark, plan.quarantine.withColumn("_k", F.concat_ws("|", "package_id", F.coalesce("member_path", F.lit("")),
                                                                      "stage", "reason")),
                 f"{root}/quarantine", "_k", "parquet")
    result = plan.archived.select(*ARCHIVED_COLUMNS)
    W.merge_records(spark, W.date_folders(result, "bucket_date"), f"{root}/archived", "package_id", ["year", "month", "day"], "parquet")
    return spark.read.parquet(f"{root}/archived").select(*ARCHIVED_COLUMNS)


def archive_packages_job(spark: SparkSession, inbox: DataFrame, root: str, password: str | None = None) -> DataFrame:
    """Archive every inbox package (releases opened) under its header's creation date."""
    packages = I.explode_releases(I.scan_packages(inbox), password)
    plan = archive_plan(packages, password)
    try:
        return run_archive(spark, plan, root)
    finally:
        plan.release()


# ---------------------------------------------------------------- export


def export_plan(candidates: DataFrame, run_date, password: str | None = None):
    """Export rows and documents for candidate packages (package_id, file_name, content)."""
    raw = I.unpack_packages(candidates, password)
    members = classify_members(raw).persist(StorageLevel.MEMORY_AND_DISK)
    p = programs_of(members)
    bad = violations_of(p).select("package_id").distinct()
    valid = p.programs.join(bad, "package_id", "left_anti")
    eff = G.effective_bucket_date(valid, run_date)
    tables = members.filter(F.col("role") == ROLE_TABLE).groupBy("package_id").agg(
        F.count("*").cast("int").alias("rating_table_count"))
    algs = p.algorithms.groupBy("package_id").agg(F.count("*").cast("int").alias("algorithm_count"))
    names = candidates.select("package_id", "file_name")
    rows = (
        valid.join(eff.select("package_id", "effective_day", "used_run_date"), "package_id")
        .join(names, "package_id").join(tables, "package_id", "left").join(algs, "package_id", "left")
        .withColumn("s3_key", X.export_key(F.col("file_name"), F.col("effective_day")))
        .withColumn("carrier", F.col("subscriber"))
        .fillna(0, ["rating_table_count", "algorithm_count"])
    )
    docs = X.program_documents(valid, p.categories, p.inputs, p.algorithms, p.dependencies, p.steps,
                               members.filter(F.col("role") == ROLE_TABLE))
    broken = raw.filter(F.col("member_path").isNull())
    has_prog = members.filter(F.col("role") == ROLE_PROGRAM).select("package_id").distinct()
    opened = names.join(broken.select("package_id"), "package_id", "left_anti")
    quarantine = (
        _q(broken, "unpack", "bad_archive")
        .unionByName(_q(opened.join(has_prog, "package_id", "left_anti"), "program", "missing_program"))
        .unionByName(_q(p.unreadable, "program", "bad_xml", F.col("member_path")))
        .unionByName(_q(bad, "validation", "invalid_program"))
    )
    return rows, docs, quarantine


def run_export(spark: SparkSession, rows: DataFrame, docs: DataFrame, quarantine: DataFrame, root: str,
               suffix: str = X.MARKER_SUFFIX) -> DataFrame:
    """Write documents, append the version manifest and results, then record markers; returns this run's exports.

    The export rows (one small row per package) are checkpointed first, so no
    later step recomputes the candidate set against a ledger this run has
    already extended, and a lost executor cannot shrink the run after its
    markers are written.
    """
    shared_dir(spark)
    rows = rows.checkpoint(eager=True)
    filed = one_per_key(rows, "s3_key")
    write_objects(docs.join(filed.select("package_id", F.col("s3_key").alias("key")), "package_id").withColumnRenamed("doc", "content"), root)
    merge_version_records(spark, X.version_records(filed), root)
    W.append_new(spark, quarantine.withColumn("_k", F.concat_ws("|", "package_id", F.coalesce("member_path", F.lit("")),
                                                               "stage", "reason")), f"{root}/quarantine", "_k", "parquet")
    W.merge_records(spark, W.date_folders(rows.select(*EXPORT_COLUMNS), "effective_day"), f"{root}/exports", "package_id", ["year", "month", "day"], "parquet")
    W.append_new(spark, X.markers(rows, suffix), f"{root}/ledger", "marker_path", "parquet")
    return rows.select(*EXPORT_COLUMNS)


def merge_version_records(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """One manifest line for each exported document, in the folder of its day; a new export replaces the line."""
    day = F.regexp_replace(F.regexp_extract("s3_key", r"([0-9]{4}/[0-9]{2}/[0-9]{2})", 1), "/", "-")
    return W.merge_records(spark, records.withColumn("day", day), f"{root}/version_manifest", "s3_key", ["day"])


def ledger(spark: SparkSession, marks: DataFrame, root: str) -> DataFrame:
    """Processed markers: the given ledger plus markers this job recorded under ``root``."""
    mine = W.existing(spark, f"{root}/ledger", "parquet", "marker_path string")
    base = marks.select("marker_path")
    return base if mine is None else base.unionByName(mine).distinct()


def export_versions_job(spark: SparkSession, inbox: DataFrame, marks: DataFrame, root: str, run_date,
                        password: str | None = None) -> DataFrame:
    """Export every unprocessed package's program, append the manifest and mark it done."""
    cands = I.unprocessed_packages(inbox, ledger(spark, marks, root)).select(
        F.col("path").alias("package_id"), "file_name", "content")
    rows, docs, quarantine = export_plan(cands, run_date, password)
    return run_export(spark, rows, docs, quarantine, root)


# ---------------------------------------------------------------- rate tables


@dataclass
class Publication:
    statused: DataFrame
    written: DataFrame
    registered: DataFrame
    summary: DataFrame


def publish_rate_tables(spark: SparkSession, rt, root: str, base_name: str, run_date, register: bool = True) -> Publication:
    """Write every published table as partitioned Parquet, register it and summarise."""
    statused = RT.publish_status(rt.catalog).persist(StorageLevel.MEMORY_AND_DISK)
    winners = RT.winning_packages(statused)
    staged = RT.stage_rows(rt.merged, winners, scratch_path(spark, "staged-rows"))
    widths = RT.table_widths(winners)
    written, failed = RT.write_rate_tables(spark, staged, widths, f"{root}/tables")
    written = written.persist()
    statused = statused.withColumn("status", F.when((F.col("status") == "published") & F.col("table_name").isin(list(failed)), F.lit("failed")).otherwise(F.col("status")))
    widths = {name: width for name, width in widths.items() if name not in failed}
    latest = statused.filter(F.col("status") == "published").groupBy("table_name").agg(
        F.max_by("dlm_hash", F.struct(F.col("program_version").try_cast("decimal(18,4)"), F.col("package_id"))).alias("dlm"))
    comments = {r.table_name: f"RTD table: {r.table_name} (dlm: {r.dlm or ''})" for r in latest.collect()}
    if register:
        partitions = {r.table_name: r["count"] for r in written.groupBy("table_name").count().collect()}  # one row for each table
        registered = RT.register_tables(spark, widths, comments, f"{root}/tables", base_name, run_date, partitions)
    else:
        registered = spark.createDataFrame([], "database_name string, table_name string, location string, "
                                                "registered boolean, error string, comment string")
    summary = RT.publish_summary(spark, statused, written, registered)
    summary.coalesce(1).write.mode("overwrite").json(f"{root}/summary")
    return Publication(statused, written, registered, summary)


def quarantine_rate_tables(rt) -> DataFrame:
    """Index and table rejections of staged packages."""
    pk = rt.members.select("package_id").distinct()
    has_index = rt.members.filter(F.col("role") == "index").select("package_id").distinct()
    matched = T.match_tables(rt.index, rt.files)
    names = T.normalize_table_names(rt.index)
    ok = matched.filter(F.col("status") == "ok").select("package_id", "table_index")
    bad_name = names.join(ok, ["package_id", "table_index"]).filter(F.col("empty") | F.col("collides"))
    return (
        _q(pk.join(has_index, "package_id", "left_anti"), "index", "missing_index")
        .unionByName(_q(matched.filter(F.col("status") == "missing_base"), "index", "missing_base"))
        .unionByName(_q(rt.files.filter(~F.col("well_formed")), "table", "malformed_table", F.col("member_path")))
        .unionByName(_q(bad_name, "table", "bad_name"))
    )


# ---------------------------------------------------------------- named queries


def archive_packages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every inbox package under its creation date with a manifest."""
    return archive_packages_job(spark, common.inbox(spark, root), output_root(spark, "archive"))


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    """The archive objects of every archived package."""
    plan = archive_plan(common.inbox_packages(spark, root))
    tags = H.object_tags(H.header_records(plan.headers), TAG_KEYS)
    objs = S.archive_members(plan.members, plan.archived, tags, ARCHIVE_PREFIX)
    return objs.select("object_key", "package_id", "content_type", "tags", "size")


def package_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One manifest record per archived package, written as NDJSON by date."""
    out = output_root(spark, "archive")
    archive_packages_job(spark, common.inbox(spark, root), out)
    m = spark.read.schema("package_id string, bucket_date string, program_id string, program_version string, s3_objects array<string>").json(f"{out}/manifest")
    return m.select("package_id", F.to_date("bucket_date").alias("bucket_date"), "program_id", "program_version",
                    F.size("s3_objects").cast("int").alias("object_count"))


def export_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each package header rendered as a short export header document."""
    return S.export_headers(H.read_headers(common.inbox_members(spark, root)))


def repackage_exports(spark: SparkSession, root: str) -> DataFrame:
    """Each package rebuilt as a flat export archive, written at its export path.

    Of packages with the same path, the one with the greatest package_id is written.
    """
    members = common.inbox_members(spark, root)
    headers = H.read_headers(members)
    files = S.flat_export_members(members, S.export_headers(headers))
    shared_dir(spark)
    out = S.repackage_exports(files, S.export_path(headers)).checkpoint(eager=True)
    write_objects(one_per_key(out, "export_path").withColumnRenamed("export_path", "key"), output_root(spark, "exports"))
    return out


def export_programs(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One nested program document per package with a valid program, written at its key.

    Of packages with the same key, the document of the greatest package_id is written.
    """
    packages = common.inbox_packages(spark, root)
    rows, docs, _ = export_plan(packages.select("package_id", "file_name", "content"), run_date)
    shared_dir(spark)
    keyed = docs.join(rows.select("package_id", F.col("s3_key").alias("key")), "package_id")
    out = keyed.select("package_id", "key", "rating_table_count", "doc").checkpoint(eager=True)
    write_objects(one_per_key(out, "key").withColumnRenamed("doc", "content"), output_root(spark, "export"))
    return out


def version_manifest(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The version manifest record of every export, flagged new unless already listed.

    Packages of one name and day share a key; the record is that of the greatest package_id.
    """
    packages = common.inbox_packages(spark, root)
    rows, _, _ = export_plan(packages.select("package_id", "file_name", "content"), run_date)
    recs = X.version_records(one_per_key(rows, "s3_key"))
    listed = M.parse_manifests(common.manifest_lines(spark, root), M.VERSION).select(F.col("r.s3_key").alias("s3_key")).distinct()
    flagged = recs.join(listed.withColumn("_listed", F.lit(True)), "s3_key", "left")
    shared_dir(spark)
    out = flagged.select(*recs.columns, F.col("_listed").isNull().alias("new")).checkpoint(eager=True)
    merge_version_records(spark, out.filter("new").drop("new"), output_root(spark, "version-manifest"))
    return out


def export_program_versions(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Export unprocessed packages, append the version manifest and mark them done."""
    return export_versions_job(spark, common.inbox(spark, root), common.processed_marks(spark, root),
                               output_root(spark, "export"), run_date)


def mark_processed(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """The processed ledger after one export run."""
    out = output_root(spark, "export")
    marks = common.processed_marks(spark, root)
    export_versions_job(spark, common.inbox(spark, root), marks, out, run_date)
    return ledger(spark, marks, out)


def reprocess_unmarked(spark: SparkSession, inbox: DataFrame, remaining_marks: DataFrame, root: str,
                       run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Export again exactly the packages that have no marker in the remaining ledger."""
    out = export_versions_job(spark, inbox, remaining_marks, root, run_date)
    return out.select("package_id", "s3_key", "version", "effective_day")


def quarantine(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Every rejection of the archive, export and rate-table jobs."""
    packages = common.inbox_packages(spark, root)
    unreadable = I.unreadable_releases(I.scan_packages(common.inbox(spark, root)))
    arch = archive_plan(packages)
    _, _, exp = export_plan(packages.select("package_id", "file_name", "content"), run_date)
    rt = staged_rate_tables(spark, root)
    q = (arch.quarantine.unionByName(exp).unionByName(quarantine_rate_tables(rt))
         .unionByName(_q(unreadable, "unpack", "bad_archive")))
    return q.distinct()


def write_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Inbox files written into year/month/day folders of their arrival date."""
    out = output_root(spark, "by-date")
    W.write_by_date(common.inbox(spark, root).withColumn("arrival_day", F.to_date("arrived_at")), "arrival_day", out)
    return W.read_back_folders(spark, out)


def write_rate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish each rate table as Parquet partitioned by program and version."""
    pub = publish_rate_tables(spark, staged_rate_tables(spark, root), output_root(spark, "publish"), DATABASE_BASE,
                              DEFAULT_RUN_DATE, register=False)
    return pub.written.select("table_name", "program_id", "version", "row_count", "package_id")


def register_tables(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Register every published table in the database named for the run date."""
    pub = publish_rate_tables(spark, staged_rate_tables(spark, root), output_root(spark, "publish"), DATABASE_BASE, run_date)
    return pub.registered.select("database_name", "table_name", "location", "registered", "error")


def publish_summary(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Counts of tables published, failed and registered, and rows written."""
    return publish_rate_tables(spark, staged_rate_tables(spark, root), output_root(spark, "publish"), DATABASE_BASE,
                               run_date).summary


def convert_rate_tables(spark: SparkSession, root: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Publish and register every staged rate table, with a summary; one row per table."""
    pub = publish_rate_tables(spark, staged_rate_tables(spark, root), output_root(spark, "convert"), DATABASE_BASE, run_date)
    return pub.statused.select("package_id", "table_index", "table_name", "program_id", "program_version", "row_count",
                               "column_count", "status")


def dry_run_rate_tables(spark: SparkSession, root: str) -> DataFrame:
    """Table and row totals per package and overall; schemas and samples written for review."""
    rt = staged_rate_tables(spark, root)
    out = output_root(spark, "dry-run")
    T.table_schemas(rt.catalog, rt.columns).write.mode("overwrite").json(f"{out}/schemas")
    T.sample_rows(rt.merged, rt.catalog, 10).write.mode("overwrite").json(f"{out}/samples")
    s = T.ingest_summary(rt.catalog)
    s.coalesce(1).write.mode("overwrite").json(f"{out}/summary")
    return s.select("package_id", "package_count", "table_count", "total_rows")


def widen_table(spark: SparkSession, root: str, table_name: str = WIDEN_TABLE) -> DataFrame:
    """One rate table across all staged packages with its cells as columns."""
    rt = staged_rate_tables(spark, root)
    return RT.widen_table(rt.merged, rt.catalog, table_name).drop("surplus")


def cast_table(spark: SparkSession, root: str, table_name: str = CAST_TABLE) -> DataFrame:
    """Good and bad cells per column of one table cast to declared types."""
    rt = staged_rate_tables(spark, root)
    wide = RT.widen_table(rt.merged, rt.catalog, table_name)
    return RT.cast_table(wide, table_name, CAST_TYPES)[1]

