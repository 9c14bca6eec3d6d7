"""Programs: the nested rule documents of a package, as flat tables.

A program (``<export>``) holds a dictionary (categories and input
variables) and a sequence of algorithms. Each algorithm holds steps
(``<i>``) and dependency variables (``<d>``); a dependency holds its own
steps, table criteria (``<q>``) and dependencies, to any depth.

All readers take ``elements``, the flat rows of ``sources.program_xml``.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratebook.functions.dates import as_date, effective_day
from ratebook.sources import program_xml as E

# <export> attribute -> column, in output order.
EXPORT_ATTRS = [
    ("sub", "subscriber"), ("line", "line"), ("schema", "schema_id"), ("prog", "program_id"), ("ver", "version"),
    ("verName", "version_name"), ("pk", "primary_key"), ("gpk", "global_primary_key"), ("ed", "effective_date"),
    ("ed_exact", "effective_date_exact"), ("persisted", "persisted"), ("date_mask", "date_mask"),
    ("culture", "culture"), ("decimal_symbol", "decimal_symbol"), ("group_symbol", "group_symbol"),
]
CATEGORY_ATTRS = [("l", "line"), ("i", "index"), ("p", "parent"), ("d", "description")]
INPUT_ATTRS = [("l", "line"), ("i", "index"), ("dt", "data_type"), ("d", "description"), ("qt", "qual_type"),
               ("c", "category_id"), ("sys", "system_var")]
# <item> attribute -> algorithm column.
ITEM_ATTRS = [("pk", "prog_key"), ("rk", "revision_key"), ("alg", "alg_type"), ("cat", "category_id"),
              ("d", "description"), ("dlm", "date_last_modified"), ("i", "index"), ("v", "version"),
              ("p", "program_id"), ("assign_fltr", "assign_filter"), ("adv_type", "advanced_type"), ("qt", "qual_type")]
# <d> attribute -> dependency column.
DEP_ATTRS = [("t", "ib_type"), ("i", "index"), ("cid", "calc_index"), ("d", "description"), ("cat", "category_id"),
             ("alg", "alg_type"), ("dt", "data_type"), ("u", "universal"), ("level", "level_id"), ("sys", "system_var"),
             ("processed", "processed"), ("pk", "prog_key"), ("rk", "revision_key"), ("p", "program_id"),
             ("v", "version"), ("dlm", "date_last_modified")]

# ib_type codes of each dependency kind.
KIND_CODES = [("calculated", ["10", "3"]), ("table", ["6", "9"]), ("result", ["8", "16"]), ("input", ["4"])]


INTEGERS = {"index", "calc_index"}


def _of_kind(elements: DataFrame, kind: str) -> DataFrame:
    return elements.filter(F.col("kind") == kind)


def _attribute(name: str) -> Column:
    return F.col("attributes")[name]


def _renamed(attributes: list[tuple[str, str]], integers: set[str] = frozenset()) -> list[Column]:
    return [(_attribute(a).try_cast("int") if n in integers else _attribute(a)).alias(n) for a, n in attributes]


def unreadable_programs(elements: DataFrame) -> DataFrame:
    """Programs that are not well-formed export documents: package_id, member_path."""
    return _of_kind(elements, E.UNREADABLE).select("package_id", "member_path")


def read_programs(elements: DataFrame) -> DataFrame:
    """One row per program with its fifteen export attributes renamed."""
    return _of_kind(elements, E.EXPORT).select("package_id", *_renamed(EXPORT_ATTRS))


def read_categories(elements: DataFrame) -> DataFrame:
    """One row per ``schema/categories/c`` at its 0-based position."""
    return _of_kind(elements, E.CATEGORY).select("package_id", "pos", *_renamed(CATEGORY_ATTRS))


def read_inputs(elements: DataFrame) -> DataFrame:
    """One row per ``schema/inputs/iv``; ``index`` is an int (null if not one)."""
    return _of_kind(elements, E.INPUT).select("package_id", "pos", *_renamed(INPUT_ATTRS, INTEGERS))


def read_algorithms(elements: DataFrame) -> DataFrame:
    """One row per algorithm with its sequence number."""
    return _of_kind(elements, E.ALGORITHM).select(
        "package_id",
        F.col("path").alias("node_path"),
        _attribute("seq.n").try_cast("int").alias("sequence_number"),
        _attribute("seq.u").alias("universal"),
        _attribute("seq.n").alias("sequence_number_text"),
        _attribute("i").alias("index_text"),
        *_renamed([(a, n) for a, n in ITEM_ATTRS if n != "qual_type"], INTEGERS),
    )


def flatten_dependencies(elements: DataFrame) -> DataFrame:
    """One row per dependency at any depth, with node_path, parent_path and depth."""
    out = _of_kind(elements, E.DEPENDENCY).select(
        "package_id", F.col("path").alias("node_path"), "parent_path", "depth", "pos", *_renamed(DEP_ATTRS, INTEGERS), _attribute("i").alias("index_text")
    )
    return out.withColumn("universal", F.coalesce("universal", F.lit("0")))


def classify_dependencies(deps: DataFrame) -> DataFrame:
    """Add ``kind`` from ib_type compared as text; anything else is ``unknown``."""
    kind = F.lit("unknown")
    for name, codes in reversed(KIND_CODES):
        kind = F.when(F.col("ib_type").isin(*codes), F.lit(name)).otherwise(kind)
    return deps.withColumn("kind", kind)


def next_dependency(deps: DataFrame) -> DataFrame:
    """The smallest sibling index strictly above each dependency's own, else its own."""
    w = Window.partitionBy("package_id", "parent_path").orderBy("index").rangeBetween(1, Window.unboundedFollowing)
    nxt = F.min("index").over(w)
    return deps.select(
        "package_id", "node_path", "index",
        F.when(F.col("index").isNotNull(), F.coalesce(nxt, F.col("index"))).alias("next_index"),
    )


def read_qualifiers(elements: DataFrame) -> DataFrame:
    """One row per ``<q>`` criterion of a dependency."""
    return _of_kind(elements, E.QUALIFIER).select(
        "package_id", F.col("parent_path").alias("node_path"), "pos",
        _attribute("i").try_cast("int").alias("i"), _attribute("v").alias("v"), _attribute("c").alias("c"), _attribute("t").try_cast("int").alias("t"), _attribute("m").alias("m"),
    )


def read_steps(elements: DataFrame) -> DataFrame:
    """One row per step of an algorithm or dependency, with its owner."""
    return _of_kind(elements, E.STEP).select(
        "package_id", F.col("parent_path").alias("owner_path"), "pos", F.col("parent_kind").alias("owner_kind"),
        _attribute("n").try_cast("int").alias("n"), _attribute("t").try_cast("int").alias("t"), _attribute("ins").alias("ins"), _attribute("ins_tar").alias("ins_tar"),
        _attribute("seq_t").try_cast("int").alias("seq_t"), _attribute("seq_f").try_cast("int").alias("seq_f"),
        _attribute("n").alias("n_text"), _attribute("t").alias("t_text"),
    )


def validate_programs(programs: DataFrame, algorithms: DataFrame, deps: DataFrame, steps: DataFrame) -> DataFrame:
    """Every validation failure, one row per broken rule per element.

    Rules: the export has all fifteen attributes; algorithms have integer
    sequence_number and index; steps have integer n and t; dependencies have
    an integer index and an ib_type; calculated and table dependencies below
    depth 1 also need prog_key, revision_key, program_id, version and
    date_last_modified.
    """
    export = programs.select(
        "package_id",
        F.explode(F.array(*[F.when(F.col(n).isNull(), F.lit(n)) for _, n in EXPORT_ATTRS])).alias("field"),
    ).filter(F.col("field").isNotNull()).select("package_id", F.lit("export").alias("element_path"), F.lit("required").alias("rule"), "field")

    def int_rule(df: DataFrame, path: Column, checks: list[tuple[str, str]]) -> DataFrame:
        arr = F.array(*[F.when(F.col(c).try_cast("int").isNull(), F.lit(f)) for c, f in checks])
        return df.select("package_id", path.alias("element_path"), F.explode(arr).alias("field")).filter(
            F.col("field").isNotNull()
        ).select("package_id", "element_path", F.lit("integer").alias("rule"), "field")

    alg = int_rule(algorithms, F.col("node_path"), [("sequence_number_text", "sequence_number"), ("index_text", "index")])
    stp = int_rule(steps, F.concat_ws("/", "owner_path", F.col("pos").cast("string")), [("n_text", "n"), ("t_text", "t")])
    dep_int = int_rule(deps, F.col("node_path"), [("index_text", "index")])
    need = ["prog_key", "revision_key", "program_id", "version", "date_last_modified"]
    nested = deps.filter((F.col("depth") > 1) & F.col("ib_type").isin("10", "3", "6", "9"))
    req = deps.select(
        "package_id", "node_path", F.array(F.when(F.col("ib_type").isNull(), F.lit("ib_type"))).alias("miss")
    ).unionByName(
        nested.select("package_id", "node_path", F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in need]).alias("miss"))
    )
    dep_req = req.select("package_id", F.col("node_path").alias("element_path"), F.explode("miss").alias("field")).filter(
        F.col("field").isNotNull()
    ).select("package_id", "element_path", F.lit("required").alias("rule"), "field")
    return export.unionByName(alg).unionByName(stp).unionByName(dep_int).unionByName(dep_req)


def effective_bucket_date(programs: DataFrame, run_date) -> DataFrame:
    """Each program's filing day from its effective date, or the run date, flagged."""
    day = effective_day(F.col("effective_date"))
    run = F.lit(as_date(run_date))
    return programs.select(
        "package_id", "effective_date", F.coalesce(day, run).alias("effective_day"), day.isNull().alias("used_run_date")
    )


def program_profile(programs: DataFrame, algorithms: DataFrame, deps: DataFrame, steps: DataFrame) -> DataFrame:
    """Algorithm, dependency and step counts and deepest dependency per program."""
    a = algorithms.groupBy("package_id").agg(F.count("*").alias("algorithms"))
    d = deps.groupBy("package_id").agg(F.count("*").alias("dependencies"), F.max("depth").alias("max_depth"))
    s = steps.groupBy("package_id").agg(F.count("*").alias("steps"))
    j = programs.select("package_id", "program_id", "version").join(a, "package_id", "left").join(d, "package_id", "left").join(
        s, "package_id", "left"
    )
    return j.select(
        "package_id", "program_id", "version",
        F.coalesce("algorithms", F.lit(0)).cast("long").alias("algorithms"),
        F.coalesce("dependencies", F.lit(0)).cast("long").alias("dependencies"),
        F.coalesce("steps", F.lit(0)).cast("long").alias("steps"),
        F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
    )


def category_paths(spark: SparkSession, categories: DataFrame) -> DataFrame:
    """Each category's chain of ancestors up to its root.

    Parents link by index within the same package and line; for a repeated
    index the first by position is the target. A category whose parent is
    itself or missing is a root. Chains are followed one level per round
    with a join (rounds grow with the deepest chain, not with the data); a
    cycle stops at its first repeat and sets ``cyclic``.
    """
    cats = categories.select("package_id", "pos", "line", "index", "parent", "description")
    target = cats.groupBy("package_id", "line", "index").agg(F.min("pos").alias("tpos"))
    edges = cats.alias("c").join(
        target.alias("t"),
        (F.col("c.package_id") == F.col("t.package_id")) & F.col("c.line").eqNullSafe(F.col("t.line"))
        & (F.col("c.parent") == F.col("t.index")) & (F.col("c.parent") != F.col("c.index")),
        "left",
    ).select(F.col("c.package_id").alias("package_id"), F.col("c.pos").alias("pos"), F.col("t.tpos").alias("ppos"),
             F.col("c.description").alias("description"))
    edges = edges.withColumn("ppos", F.when(F.col("ppos") != F.col("pos"), F.col("ppos"))).checkpoint()
    state = edges.select(
        "package_id", "pos", F.col("ppos").alias("cur"), F.array(F.coalesce("description", F.lit(""))).alias("chain"),
        F.array("pos").alias("seen"), F.lit(False).alias("cyclic"),
    )
    done = None
    lookup = edges.select("package_id", F.col("pos").alias("cur"), F.col("ppos").alias("nxt"), F.col("description").alias("d"))
    for rnd in itertools.count():
        finished = state.filter(F.col("cur").isNull() | F.col("cyclic"))
        done = finished if done is None else done.unionByName(finished)
        active = state.filter(F.col("cur").isNotNull() & ~F.col("cyclic"))
        if rnd % 4 == 3:
            active = active.checkpoint()
        if active.isEmpty():
            break
        step = active.join(lookup, ["package_id", "cur"], "left")
        repeat = F.array_contains("seen", F.col("cur"))
        state = step.select(
            "package_id", "pos",
            F.when(repeat, F.col("cur")).otherwise(F.col("nxt")).alias("cur"),
            F.when(repeat, F.col("chain")).otherwise(F.concat(F.array(F.coalesce("d", F.lit(""))), F.col("chain"))).alias("chain"),
            F.when(repeat, F.col("seen")).otherwise(F.concat(F.col("seen"), F.array("cur"))).alias("seen"),
            repeat.alias("cyclic"),
        )
    return done.select(
        "package_id", F.col("pos").cast("int"), (F.size("chain") - 1).cast("int").alias("depth"),
        F.array_join("chain", " > ").alias("path"), "cyclic",
    )
