"""Rate tables: index, files, rows, continuations, columns and catalog.

A package's ``rt_summary.xml`` indexes its tables (``rtd.dtN`` to a name).
Each table is a base file ``rtd/rtd.dtN`` plus optional continuations
``rtd/rtd.dtN.k``; every file has an ``<l>`` header and ``<r>`` rows whose
``v`` attribute holds ``~``-separated cells. Tables of every width live in
one long ``table_rows`` DataFrame with an array column; a table is widened
only when it is published or queried.

Row tags are cut out of each file with a regular expression and parsed one
by one (``from_xml`` over a whole large file is far slower), keeping their
position for ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions import xml
from ratebook.functions.names import last_path_element, normalize_table_name, package_context
from ratebook.sources.members import ROLE_INDEX, ROLE_TABLE, first_of_role, member_text

INDEX_ENTRY_DDL = "_name string, _desc string, _id string, _id_key string"
FILE_HEADER_ATTRS = ["prod", "table_prod", "p", "i", "v", "dlm_table", "dlm_table_data", "dlm", "table_count"]
FILE_HEADER_DDL = ", ".join(f"_{a} string" for a in FILE_HEADER_ATTRS)
ROW_DDL = "_i string, _v string, _d string, _q string"

CELL_SEPARATOR = "~"

# Comments of the system and partition columns of a published table.
SYSTEM_COLUMNS = [
    ("row_id", "Row identifier from RTD file"),
    ("dlm_timestamp", "Row last modified timestamp"),
    ("qualifier_data", "Pipe-delimited qualifier data"),
]
PARTITION_COLUMNS = [("program_id", "Program identifier"), ("version", "Program version")]

TABLE_KEY = ["package_id", "table_index"]
FILE_KEY = ["package_id", "table_index", "part_no"]


def read_table_index(members: DataFrame) -> DataFrame:
    """One row per table number N of each package's index.

    Entries ``rt_info/rtd/f`` named exactly ``rtd.dt<N>`` count; for a
    repeated N the last entry in document order wins. Missing attributes are
    ``''``; entities are decoded and spaces kept.
    """
    idx = first_of_role(members, ROLE_INDEX)
    text = xml.strip_comments(member_text(idx))
    entries = idx.select("package_id", F.posexplode(xml.tags(text, "f")).alias("pos", "tag"))
    entries = entries.select(
        "package_id", "pos", xml.parse(xml.self_closed(F.col("tag")), INDEX_ENTRY_DDL).alias("e")
    ).filter(F.col("e._name").rlike(r"^rtd\.dt[0-9]+$"))
    entries = entries.withColumn("table_index", F.regexp_extract("e._name", r"([0-9]+)$", 1).try_cast("int"))
    last = entries.groupBy(*TABLE_KEY).agg(F.max_by("e", "pos").alias("e"))
    return last.select(
        *TABLE_KEY,
        F.col("e._name").alias("name"),
        *[F.coalesce(F.col(f"e._{a}"), F.lit("")).alias(a) for a in ("desc", "id", "id_key")],
    )


BARE_AMPERSAND_RE = r"&(?!(amp|lt|gt|quot|apos|#[0-9]+|#x[0-9a-fA-F]+);)"


def table_file_tags(members: DataFrame) -> DataFrame:
    """Each table file with its header tag, its text, a count of its rows and a well-formed flag.

    A file is well formed when, comments removed, it has a ``lkupvars``
    root that is closed at the end, every ``<r`` opening is a complete tag,
    every ``&`` starts an entity, and its ``<l>`` header (if any) parses.
    """
    files = members.filter(F.col("role") == ROLE_TABLE)
    leaf = last_path_element(F.col("member_path"))
    text = xml.strip_comments(member_text(files))
    out = files.select(
        "package_id",
        "member_path",
        F.regexp_extract(leaf, r"^rtd\.dt([0-9]+)", 1).try_cast("int").alias("table_index"),
        F.coalesce(F.regexp_extract(leaf, r"^rtd\.dt[0-9]+\.([0-9]+)$", 1).try_cast("int"), F.lit(0)).alias("part_no"),
        text.alias("_text"),
    )
    body = F.regexp_replace(F.col("_text"), r"^\s*(<\?xml[^>]*\?>)?\s*", "")
    out = out.select(
        *[c for c in out.columns if c != "_text"],
        xml.first_tag(F.col("_text"), "l").alias("header_tag"),
        F.regexp_count(F.col("_text"), F.lit(xml.tag_pattern("r"))).alias("n_rows"),
        F.col("_text").alias("text"),
        xml.count_openings(F.col("_text"), "r").alias("_openings"),
        F.col("_text").rlike(BARE_AMPERSAND_RE).alias("_bare"),
        (body.rlike(r"^<lkupvars(?=[\s/>])") & (F.col("_text").rlike(r"</lkupvars>\s*$") | body.rlike(r"^<lkupvars[^>]*/>\s*$"))).alias("_rooted"),
    )
    hdr = F.when(F.col("header_tag") != "", xml.parse(xml.self_closed(F.col("header_tag")), FILE_HEADER_DDL))
    out = out.withColumn("header", hdr)
    ok = (
        F.col("_rooted")
        & (F.col("_openings") == F.col("n_rows"))
        & ~F.col("_bare")
        & F.coalesce(F.col(f"header.{xml.CORRUPT}").isNull(), F.lit(True))
    )
    return out.withColumn("well_formed", F.coalesce(ok, F.lit(False))).drop("_openings", "_rooted", "_bare")


def _cells(v: Column) -> Column:
    return F.when(v.isNull() | (v == ""), F.array().cast("array<string>")).otherwise(F.split(v, CELL_SEPARATOR, -1))


def read_table_files(file_tags: DataFrame) -> DataFrame:
    """One row per table file with its nine header attributes and counted rows.

    ``row_count`` counts ``<r>`` elements, never the header's table_count;
    ``first_width`` is the cell count of the first one. Rows are not parsed.
    A file that is not well formed has null attributes and row count.
    """
    wf = F.col("well_formed")
    first_row = xml.parse(xml.self_closed(xml.first_tag(F.col("text"), "r")), ROW_DDL)
    attrs = [F.when(wf, F.coalesce(F.col(f"header._{a}"), F.lit(""))).alias(a) for a in FILE_HEADER_ATTRS]
    return file_tags.select(
        *FILE_KEY,
        "member_path",
        *attrs,
        F.when(wf, F.col("n_rows").cast("long")).alias("row_count"),
        F.when(wf & (F.col("n_rows") > 0), F.size(_cells(first_row["_v"]))).alias("first_width"),
        wf,
    )


def read_table_rows(file_tags: DataFrame) -> DataFrame:
    """One row per ``<r>`` of each well-formed table file.

    ``pos`` is the 0-based document position. ``row_id`` is attribute ``i``
    (``''`` if missing); ``values_split`` splits ``v`` on ``~`` keeping empty
    cells and spaces, and an empty or missing ``v`` gives ``[]``. ``d`` and
    ``q`` stay text. ``bad_row`` marks a tag that does not parse.
    """
    rows = file_tags.filter("well_formed").select(*FILE_KEY, F.posexplode(xml.tags(F.col("text"), "r")).alias("pos", "tag"))
    rows = rows.select(*FILE_KEY, "pos", xml.parse(xml.self_closed(F.col("tag")), ROW_DDL).alias("r"))
    v = F.col("r._v")
    return rows.select(
        *FILE_KEY,
        "pos",
        F.coalesce(F.col("r._i"), F.lit("")).alias("row_id"),
        v.alias("values_raw"),
        _cells(v).alias("values_split"),
        F.col("r._d").alias("dlm_timestamp"),
        F.col("r._q").alias("qualifier_data"),
        F.col(f"r.{xml.CORRUPT}").isNotNull().alias("bad_row"),
    )


def part_offsets(table_files: DataFrame) -> DataFrame:
    """Ordinal offset of each file: rows of the table's earlier parts.

    Only tables with a base file (part 0) are kept. Parts sort by number, so
    ``.2`` comes before ``.10``.
    """
    based = table_files.join(table_files.filter(F.col("part_no") == 0).select(*TABLE_KEY), TABLE_KEY, "left_semi")
    w = Window.partitionBy(*TABLE_KEY).orderBy("part_no").rowsBetween(Window.unboundedPreceding, -1)
    return based.select(*FILE_KEY, F.coalesce(F.sum(F.coalesce("row_count", F.lit(0))).over(w), F.lit(0)).alias("offset"))


def merge_continuations(table_rows: DataFrame, table_files: DataFrame) -> DataFrame:
    """Number each table's rows from 0 across its base file and continuations.

    The base file comes first, then continuations by numeric part number,
    each in position order. No de-duplication. Tables without a base file
    give no rows. The offsets are one small row per file, joined on the file
    key, so a large table is never gathered into one task.
    """
    off = part_offsets(table_files)
    return table_rows.join(off, FILE_KEY).withColumn("ordinal", (F.col("offset") + F.col("pos")).cast("long")).drop("offset")


def match_tables(table_index: DataFrame, table_files: DataFrame) -> DataFrame:
    """Label each (package, table) ``ok``, ``missing_base`` or ``unindexed``."""
    files = table_files.groupBy(*TABLE_KEY).agg(F.max(F.col("part_no") == 0).alias("has_base"))
    idx = table_index.select(*TABLE_KEY, F.lit(True).alias("indexed"))
    j = idx.join(files, TABLE_KEY, "full_outer")
    status = (
        F.when(F.col("indexed") & F.coalesce("has_base", F.lit(False)), F.lit("ok"))
        .when(F.col("indexed"), F.lit("missing_base"))
        .otherwise(F.lit("unindexed"))
    )
    return j.select(*TABLE_KEY, status.alias("status"))


def normalize_table_names(table_index: DataFrame) -> DataFrame:
    """Safe table names, with collision and empty-name flags per package."""
    named = table_index.withColumn("table_name", normalize_table_name(F.col("desc")))
    w = Window.partitionBy("package_id", "table_name")
    return named.withColumn("collides", F.count("*").over(w) > 1).withColumn("empty", F.col("table_name") == "")


def first_row_width(table_files: DataFrame) -> DataFrame:
    """Cell count of the first row of each table that has a base file and rows."""
    based = table_files.groupBy(*TABLE_KEY).agg(
        F.bool_or(F.col("part_no") == 0).alias("based"), F.min_by("first_width", F.when(F.col("first_width").isNotNull(), F.col("part_no"))).alias("width")
    )
    return based.filter(F.col("based") & F.col("width").isNotNull()).select(*TABLE_KEY, "width")


def infer_table_columns(table_files: DataFrame, qualifiers: DataFrame | None = None, tables: DataFrame | None = None) -> DataFrame:
    """Each table's columns, from its qualifiers or its first row.

    ``qualifiers`` (package_id, table_index, pos, c, m), when given, names
    one column per criterion in order. Other tables get ``Q0..Q(w-1)`` where
    w is the first row's cell count; w = 0 gives no columns. All columns are
    nullable strings.
    """
    widths = first_row_width(table_files)
    if tables is not None:
        widths = tables.select(*TABLE_KEY).distinct().join(widths, TABLE_KEY, "left").fillna(0, ["width"])
    q_cols = None
    if qualifiers is not None:
        q_cols = qualifiers.select(
            *TABLE_KEY,
            F.col("pos").cast("int").alias("column_index"),
            F.coalesce(F.col("c"), F.concat(F.lit("Q"), F.col("pos").cast("string"))).alias("column_name"),
            F.lit("string").alias("data_type"),
            F.col("m").alias("description"),
            F.col("pos").cast("int").alias("qualifier_index"),
            F.lit(True).alias("is_nullable"),
        )
        widths = widths.join(qualifiers.select(*TABLE_KEY).distinct(), TABLE_KEY, "left_anti")
    q_names = widths.filter(F.col("width") > 0).select(
        *TABLE_KEY, F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("column_index")
    ).select(
        *TABLE_KEY,
        F.col("column_index").cast("int"),
        F.concat(F.lit("Q"), F.col("column_index").cast("string")).alias("column_name"),
        F.lit("string").alias("data_type"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("int").alias("qualifier_index"),
        F.lit(True).alias("is_nullable"),
    )
    return q_names if q_cols is None else q_names.unionByName(q_cols)


def base_headers(table_files: DataFrame) -> DataFrame:
    return table_files.filter(F.col("part_no") == 0).select(
        *TABLE_KEY,
        F.col("table_prod"),
        F.col("dlm").alias("dlm_hash"),
        F.col("dlm_table").alias("dlm_table_timestamp"),
        F.col("dlm_table_data").alias("dlm_table_data_timestamp"),
    )


def package_name(package_id: Column) -> Column:
    """The name carrying a package's context: its last path element."""
    return last_path_element(F.regexp_replace(package_id, "/+$", ""))


def table_catalog(table_index: DataFrame, table_files: DataFrame, table_columns: DataFrame) -> DataFrame:
    """One row per matched table with program context, stamps and counted rows."""
    ok = match_tables(table_index, table_files).filter(F.col("status") == "ok").select(*TABLE_KEY)
    names = normalize_table_names(table_index).select(*TABLE_KEY, "table_name", "desc")
    counts = table_files.groupBy(*TABLE_KEY).agg(
        F.sum(F.coalesce("row_count", F.lit(0))).cast("long").alias("row_count"),
        F.count_if(F.col("part_no") > 0).cast("int").alias("continuation_file_count"),
        F.bool_and("well_formed").alias("all_well_formed"),
    )
    ncols = table_columns.groupBy(*TABLE_KEY).agg(F.count("*").cast("int").alias("column_count"))
    ctx = package_context(package_name(F.col("package_id")))
    cat = (
        ok.join(names, TABLE_KEY, "left")
        .join(base_headers(table_files), TABLE_KEY, "left")
        .join(counts, TABLE_KEY, "left")
        .join(ncols, TABLE_KEY, "left")
    )
    return cat.select(
        *TABLE_KEY,
        "table_name",
        ctx["program"].alias("program_id"),
        ctx["version"].alias("program_version"),
        ctx["carrier"].alias("carrier_id"),
        ctx["line"].alias("line_of_business"),
        "table_prod",
        "dlm_hash",
        "dlm_table_timestamp",
        "dlm_table_data_timestamp",
        "row_count",
        F.coalesce("column_count", F.lit(0)).alias("column_count"),
        (F.col("continuation_file_count") > 0).alias("has_continuation_files"),
        "continuation_file_count",
        F.col("desc").alias("source_name"),
        "all_well_formed",
    )


def table_schemas(catalog: DataFrame, table_columns: DataFrame) -> DataFrame:
    """Ordered columns of every catalog table: data, system, then partition columns."""
    cat = catalog.select(*TABLE_KEY, "table_name", "dlm_hash")
    data = table_columns.join(cat.select(*TABLE_KEY), TABLE_KEY, "left_semi").select(
        *TABLE_KEY,
        F.struct(
            F.lit(0).alias("grp"),
            F.col("column_index").alias("idx"),
            F.col("column_name").alias("column_name"),
            F.col("data_type").alias("column_type"),
            F.coalesce(F.col("description"), F.lit("")).alias("column_comment"),
            F.lit(False).alias("is_partition"),
        ).alias("c"),
    )
    fixed = [(1, i, n, "string", c, False) for i, (n, c) in enumerate(SYSTEM_COLUMNS)]
    fixed += [(2, i, n, "string", c, True) for i, (n, c) in enumerate(PARTITION_COLUMNS)]
    extra = cat.select(
        *TABLE_KEY,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(g).alias("grp"),
                        F.lit(i).alias("idx"),
                        F.lit(n).alias("column_name"),
                        F.lit(t).alias("column_type"),
                        F.lit(c).alias("column_comment"),
                        F.lit(p).alias("is_partition"),
                    )
                    for g, i, n, t, c, p in fixed
                ]
            )
        ).alias("c"),
    )
    allc = data.unionByName(extra)
    w = Window.partitionBy(*TABLE_KEY).orderBy(F.col("c.grp"), F.col("c.idx"))
    ranked = allc.withColumn("position", (F.row_number().over(w) - 1).cast("int"))
    comment = F.concat(F.lit("RTD table: "), F.col("table_name"), F.lit(" (dlm: "), F.coalesce(F.col("dlm_hash"), F.lit("")), F.lit(")"))
    return ranked.join(cat, TABLE_KEY).select(
        *TABLE_KEY,
        "position",
        F.col("c.column_name").alias("column_name"),
        F.col("c.column_type").alias("column_type"),
        F.col("c.column_comment").alias("column_comment"),
        F.col("c.is_partition").alias("is_partition"),
        comment.alias("table_comment"),
    )


def sample_rows(merged_rows: DataFrame, catalog: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of each catalog table in file order.

    Ordinals are global within a table, so this is a filter; no sort.
    """
    return merged_rows.filter(F.col("ordinal") < n).join(catalog.select(*TABLE_KEY), TABLE_KEY, "left_semi").select(
        *TABLE_KEY, "ordinal", "row_id", "values_split"
    )


def ingest_summary(catalog: DataFrame) -> DataFrame:
    """Table and row totals per package, plus an overall row (package_id null)."""
    per = catalog.groupBy("package_id").agg(F.count("*").alias("table_count"), F.sum("row_count").alias("total_rows"))
    r = per.rollup("package_id").agg(
        F.count("*").alias("package_count"),
        F.sum("table_count").cast("long").alias("table_count"),
        F.sum("total_rows").cast("long").alias("total_rows"),
        F.grouping("package_id").alias("g"),
    )
    return r.select(
        "package_id",
        (F.col("g") == 1).alias("is_total"),
        F.col("package_count").cast("long"),
        "table_count",
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
    )


def row_audit_fields(table_rows: DataFrame) -> DataFrame:
    """Each row's serial change stamp as a timestamp and its qualifier data as a list."""
    from ratebook.functions.dates import serial_day_timestamp

    return table_rows.select(
        *FILE_KEY,
        "pos",
        serial_day_timestamp(F.col("dlm_timestamp")).alias("changed_at"),
        F.when(F.col("qualifier_data").isNotNull(), F.split("qualifier_data", r"\|", -1)).alias("qualifiers"),
    )


def widening_losses(catalog: DataFrame, table_files: DataFrame, table_rows: DataFrame) -> DataFrame:
    """Per catalog table, the rows that lose or lack cells when it is widened to its first row's width."""
    broken = table_files.groupBy(*TABLE_KEY).agg(F.count_if(~F.col("well_formed")).alias("malformed_files"))
    tables = catalog.select(*TABLE_KEY, "table_name").join(first_row_width(table_files), TABLE_KEY, "left").join(broken, TABLE_KEY)
    tables = tables.withColumn("column_count", F.coalesce("width", F.lit(0)))
    beyond = F.size("values_split") - F.col("column_count")
    counted = table_rows.join(tables.select(*TABLE_KEY, "column_count"), TABLE_KEY).groupBy(*TABLE_KEY).agg(
        F.count("*").alias("row_count"), F.count_if(beyond > 0).alias("surplus_rows"),
        F.sum(F.greatest(beyond, F.lit(0)).cast("long")).alias("lost_cells"), F.count_if(beyond < 0).alias("short_rows"),
    )
    none = F.lit(0).cast("long")
    counts = [F.coalesce(c, none).alias(c) for c in ("row_count", "surplus_rows", "lost_cells", "short_rows")]
    return tables.join(counted, TABLE_KEY, "left").select(*TABLE_KEY, "table_name", "column_count", *counts, "malformed_files")


def table_usage(catalog: DataFrame, table_files: DataFrame, algorithms: DataFrame, deps: DataFrame, qualifiers: DataFrame) -> DataFrame:
    """Which algorithms and dependencies read each rate table, and by which criteria.

    A table variable stands for the tables of its package whose base file names the variable's
    index in its header. Its parent in the program reads them. ``criteria`` are the columns
    that the variable's ``<q>`` elements name, in document order.
    """
    headers = table_files.filter((F.col("part_no") == 0) & F.col("well_formed")).select(*TABLE_KEY, F.col("i").try_cast("int").alias("index"))
    tables = catalog.select(*TABLE_KEY, "table_name", "program_id", "program_version").join(headers, TABLE_KEY)
    variables = deps.filter(F.col("kind") == "table").select("package_id", "index", "node_path", F.col("parent_path").alias("reader_path"))
    readers = deps.select("package_id", F.col("node_path").alias("reader_path"), F.lit("dependency").alias("reader_kind"), F.col("description").alias("reader_name"))
    readers = readers.unionByName(algorithms.select(
        "package_id", F.col("node_path").alias("reader_path"), F.lit("algorithm").alias("reader_kind"), F.col("description").alias("reader_name")))
    named = F.array_sort(F.collect_list(F.when(F.col("c").isNotNull(), F.struct("pos", "c"))))
    criteria = qualifiers.groupBy("package_id", "node_path").agg(named["c"].alias("criteria"))
    found = variables.join(tables, ["package_id", "index"]).join(readers, ["package_id", "reader_path"]).join(criteria, ["package_id", "node_path"], "left")
    return found.select(
        "package_id", "program_id", "program_version", "table_index", "table_name", "node_path", "reader_path", "reader_kind", "reader_name",
        F.coalesce("criteria", F.array().cast("array<string>")).alias("criteria"),
    )
