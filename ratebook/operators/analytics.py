"""Questions across all packages: what changed between versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.operators.programs import DEP_ATTRS, ITEM_ATTRS


def version_number(v):
    return F.col(v).try_cast("decimal(18,4)")


def changed_tables(catalog: DataFrame) -> DataFrame:
    """Each rate table marked new, changed or unchanged against its program's previous version.

    Repeated program versions keep the greatest package_id; versions order as
    numbers; ``changed`` means the ``dlm`` stamp differs.
    """
    keys = ["carrier_id", "line_of_business", "program_id", "table_name"]
    latest = catalog.groupBy(*keys, "program_version").agg(F.max_by("dlm_hash", "package_id").alias("dlm_hash"))
    w = Window.partitionBy(*keys).orderBy(version_number("program_version"), "program_version")
    prev = latest.withColumn("previous_version", F.lag("program_version").over(w)).withColumn(
        "_prev_dlm", F.lag("dlm_hash").over(w)
    )
    status = (
        F.when(F.col("previous_version").isNull(), F.lit("new"))
        .when(~F.col("dlm_hash").eqNullSafe(F.col("_prev_dlm")), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return prev.select(*keys, "program_version", "previous_version", status.alias("status"))


def rate_table_changes(catalog: DataFrame, merged_rows: DataFrame) -> DataFrame:
    """Rate-table rows added or removed between consecutive versions of a program.

    Rows compare by their cells as written, repeats counted: a row that stood three times and now
    stands once was removed twice. Each row counts for its own version and against the
    next one, so one aggregation compares all versions. Tables without a name, with a malformed
    file or with a version that is not a number are left out; of packages that repeat a version
    the greatest counts.
    """
    keys = ["carrier_id", "line_of_business", "program_id", "table_name"]
    usable = catalog.filter((F.col("table_name") != "") & F.col("all_well_formed") & version_number("program_version").isNotNull())
    chosen = usable.groupBy(*keys, "program_version").agg(F.max(F.struct("package_id", "table_index")).alias("table"))
    w = Window.partitionBy(*keys).orderBy(version_number("program_version"), "program_version")
    versions = chosen.select(
        *keys, "table.*", "program_version", F.lag("program_version").over(w).alias("previous_version"), F.lead("program_version").over(w).alias("next_version")
    )
    here = F.when(F.col("previous_version").isNotNull(), F.struct("program_version", "previous_version", F.lit(1).alias("copies")))
    then = F.when(F.col("next_version").isNotNull(), F.struct(
        F.col("next_version").alias("program_version"), F.col("program_version").alias("previous_version"), F.lit(-1).alias("copies")))
    rows = merged_rows.join(versions, ["package_id", "table_index"]).select(
        *keys, F.coalesce("values_raw", F.lit("")).alias("row_text"), F.explode(F.array_compact(F.array(here, then))).alias("v"))
    moved = rows.groupBy(*keys, "v.program_version", "v.previous_version", "row_text").agg(F.sum("v.copies").alias("copies")).filter("copies != 0")
    change = F.when(F.col("copies") > 0, F.lit("added")).otherwise(F.lit("removed"))
    return moved.select(*keys, "program_version", "previous_version", "row_text", change.alias("change"), F.abs("copies").alias("copies"))


def element_signatures(algorithms: DataFrame, deps: DataFrame, steps: DataFrame) -> DataFrame:
    """(package_id, kind, node_path, sig) for every algorithm and dependency.

    The signature hashes the element's attributes plus the sum of per-step
    hashes, each including the step position, so order matters. The step
    part aggregates map-side; no owner's steps are collected into a list.
    """
    step_h = steps.select(
        "package_id", F.col("owner_path").alias("node_path"),
        F.xxhash64(F.to_json(F.struct("pos", "n_text", "t_text", "ins", "ins_tar", "seq_t", "seq_f"), {"ignoreNullFields": "false"}))
        .cast("decimal(38,0)").alias("h"),
    ).groupBy("package_id", "node_path").agg(F.sum("h").alias("steps_h"), F.count("*").alias("steps_n"))
    alg_cols = ["sequence_number_text", "universal"] + [n for _, n in ITEM_ATTRS if n not in ("qual_type", "index")] + ["index_text"]
    algs = algorithms.select("package_id", "node_path", F.lit("algorithm").alias("kind"),
                             F.to_json(F.struct(*[F.col(c) for c in alg_cols])).alias("attrs"))
    dep_cols = [n for _, n in DEP_ATTRS if n not in ("index", "calc_index")] + ["index_text", "calc_index"]
    dps = deps.select("package_id", "node_path", F.lit("dependency").alias("kind"),
                      F.to_json(F.struct(*[F.col(c) for c in dep_cols])).alias("attrs"))
    el = algs.unionByName(dps).join(step_h, ["package_id", "node_path"], "left")
    sig = F.sha2(F.concat_ws("|", "attrs", F.coalesce(F.col("steps_h").cast("string"), F.lit("")),
                             F.coalesce(F.col("steps_n").cast("string"), F.lit("0"))), 256)
    return el.select("package_id", "kind", "node_path", sig.alias("sig"))


def diff_versions(programs: DataFrame, algorithms: DataFrame, deps: DataFrame, steps: DataFrame) -> DataFrame:
    """Algorithms and dependencies added, removed or changed between consecutive versions."""
    keys = ["subscriber", "line", "program_id"]
    chosen = programs.groupBy(*keys, "version").agg(F.max("package_id").alias("package_id"))
    w = Window.partitionBy(*keys).orderBy(version_number("version"), "version")
    pairs = chosen.withColumn("old_version", F.lag("version").over(w)).withColumn(
        "old_pkg", F.lag("package_id").over(w)
    ).filter(F.col("old_pkg").isNotNull()).select(
        *keys, "old_version", F.col("version").alias("new_version"), "old_pkg", F.col("package_id").alias("new_pkg")
    )
    changes = element_changes(pairs, element_signatures(algorithms, deps, steps))
    return changes.select("program_id", "line", "subscriber", "old_version", "new_version", "kind", "node_path", "change")


def element_changes(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Elements added, removed or changed from ``old_pkg`` to ``new_pkg``, with the other columns of each pair."""
    columns = [c for c in pairs.columns if c not in ("old_pkg", "new_pkg")]
    old = pairs.join(signatures.withColumnRenamed("package_id", "old_pkg"), "old_pkg").withColumnRenamed("sig", "old_sig")
    new = pairs.join(signatures.withColumnRenamed("package_id", "new_pkg"), "new_pkg").withColumnRenamed("sig", "new_sig")
    both = old.unionByName(new, allowMissingColumns=True).groupBy(*pairs.columns, "kind", "node_path").agg(
        F.max("old_sig").alias("old_sig"), F.max("new_sig").alias("new_sig"))
    change = (
        F.when(F.col("old_sig").isNull(), F.lit("added"))
        .when(F.col("new_sig").isNull(), F.lit("removed"))
        .when(F.col("old_sig") != F.col("new_sig"), F.lit("changed"))
    )
    return both.select(*columns, "new_pkg", "kind", "node_path", change.alias("change")).filter(F.col("change").isNotNull())


def table_signatures(catalog: DataFrame, rows: DataFrame) -> DataFrame:
    """(package_id, kind, node_path, sig) for every usable rate table; ``node_path`` is its name.

    The signature covers the cells of all rows, repeats counted, in any order. Tables without a
    name or with a malformed file are left out; of equal names the greatest table_index counts.
    """
    usable = catalog.filter((F.col("table_name") != "") & F.col("all_well_formed"))
    chosen = usable.groupBy("package_id", "table_name").agg(F.max("table_index").alias("table_index"))
    text = F.coalesce("values_raw", F.lit(""))
    sums = [F.sum(F.xxhash64(text, F.lit(seed)).cast("decimal(38,0)")).cast("string").alias(f"h{seed}") for seed in (1, 2)]
    content = rows.groupBy("package_id", "table_index").agg(*sums)
    return chosen.join(content, ["package_id", "table_index"], "left").select(
        "package_id", F.lit("table").alias("kind"), F.col("table_name").alias("node_path"), F.concat_ws("|", "h1", "h2").alias("sig"))


def release_review(packages: DataFrame, programs: DataFrame, signatures: DataFrame) -> DataFrame:
    """How many rules and rate tables each package of a release changes against the version before.

    ``packages`` has package_id and release_path, ``signatures`` those of elements and rate tables.
    The version before is the greatest number below the package's own among all programs of the same
    subscriber, line and program_id, null equal to null; of repeated ones the greatest package_id
    counts. Without one the counts are null.
    """
    keys = ["subscriber", "line", "program_id"]
    numbered = programs.select("package_id", *keys, "version", F.col("version").try_cast("decimal(38,18)").alias("number"))
    versions = numbered.filter("number is not null").groupBy(*keys, "number").agg(F.max(F.struct("package_id", "version")).alias("package"))
    before = versions.select(*keys, "number", F.lag("package").over(Window.partitionBy(*keys).orderBy("number")).alias("before")).toDF("_s", "_l", "_p", "_n", "before")
    same = F.col("subscriber").eqNullSafe(F.col("_s")) & F.col("line").eqNullSafe(F.col("_l")) & F.col("program_id").eqNullSafe(F.col("_p")) & (F.col("number") == F.col("_n"))
    released = packages.filter("release_path is not null").join(numbered, "package_id").join(before, same, "left").select(
        "package_id", "release_path", "program_id", "version", F.col("before.version").alias("previous_version"), F.col("before.package_id").alias("old_pkg"))
    pairs = released.filter("old_pkg is not null").select("old_pkg", F.col("package_id").alias("new_pkg"))
    rule = F.col("kind") != "table"
    counted = element_changes(pairs, signatures).groupBy(F.col("new_pkg").alias("package_id")).agg(
        *[F.count_if(rule & (F.col("change") == c)).alias(f"rules_{c}") for c in ("added", "removed", "changed")], F.count_if(~rule).alias("tables_changed"))
    counts = [F.when(F.col("old_pkg").isNotNull(), F.coalesce(c, F.lit(0))).alias(c) for c in ("rules_added", "rules_removed", "rules_changed", "tables_changed")]
    return released.join(counted, "package_id", "left").select("package_id", "release_path", "program_id", "version", "previous_version", *counts)
