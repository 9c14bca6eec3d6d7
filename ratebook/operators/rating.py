"""Rating operators: the rule vocabulary applied to a book of policies.

These are ordinary DataFrame operators over ``policies`` (one row per
policy) and ``items`` (repeating children of a policy such as vehicles,
drivers or locations). A *scope* groups items: ``all`` is per policy,
``path`` per policy and parent key. Nothing interprets a program; each
operator is one rating step expressed with built-in functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEC = "decimal(18,6)"
DEFAULT_FACTOR = "1.000000"

SCOPES = {"all": ["policy_id"], "path": ["policy_id", "parent_key"]}


def scope_columns(scope: str) -> list[str]:
    if scope not in SCOPES:
        raise ValueError(f"scope must be one of {sorted(SCOPES)}")
    return SCOPES[scope]


def _with_parent(df: DataFrame, scope: str) -> DataFrame:
    """Add a null parent_key for the per-policy scope so outputs share a shape."""
    if scope == "all":
        return df.withColumn("parent_key", F.lit(None).cast("string"))
    return df


# ---------------------------------------------------------------- lookups


VERSION = ["program_id", "program_version"]


def band_grid(bands: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spread each program version's bands over a grid with as many cells as it has bands.

    ``bands`` has program_id, program_version, band_low, band_high, row_pos and factor. Returns the
    grids (start and width of the cells) and the bands of each cell, in row order. A band
    stands in every cell that it touches, so whoever knows a value's cell finds all bands that
    may hold it. Bands without both bounds hold nothing.
    """
    bands = bands.filter(F.col("band_low") < F.col("band_high"))
    width = (F.max("band_high").cast("double") - F.min("band_low").cast("double")) / F.count("*")
    grids = bands.groupBy(*VERSION).agg(F.min("band_low").alias("_start"), width.alias("_width"))
    touched = F.sequence(grid_cell(F.col("band_low")), grid_cell(F.col("band_high")))
    placed = bands.join(grids, VERSION).select(*VERSION, "row_pos", "band_low", "band_high", "factor", F.explode(touched).alias("_cell"))
    band = F.struct("row_pos", "band_low", "band_high", "factor")
    return grids, placed.groupBy(*VERSION, "_cell").agg(F.array_sort(F.collect_list(band)).alias("_bands"))


def grid_cell(value: Column) -> Column:
    """The cell of a value; greater values never have smaller cells."""
    return F.floor((value.cast("double") - F.col("_start").cast("double")) / F.col("_width"))


def rate_lookup(policies: DataFrame, factors: DataFrame, territory_table: str = "territory_factor",
                band_table: str = "roof_age_factor", band_value: Column | None = None,
                keep: list[str] | None = None) -> DataFrame:
    """Each policy's territory and roof factors; the first matching row wins.

    Territory matches on program, version and exact territory text (null
    matches nothing). The band factor matches ``band_low <= value <
    band_high`` where value is the roof age read as a number. Among matches
    the smallest ``row_pos`` wins; no match gives 1.000000 and matched false.

    All lookups are joins on equal keys with at most one partner for each
    policy: territories by their text, bands by the cell of a grid
    (``band_grid``). So policies are never multiplied, and small rate tables
    are sent to the policies instead of shuffling the book.
    ``keep`` names policy columns to carry through, so callers that need them
    do not join the book back to the factors.
    """
    value = band_value if band_value is not None else F.col("roof_age_text").try_cast(DEC)
    terr = (
        factors.filter((F.col("table_name") == territory_table) & F.col("territory").isNotNull())
        .groupBy(*VERSION, "territory")
        .agg(F.min_by("factor", "row_pos").alias("territory_factor"))
    )
    keep = [c for c in (keep or []) if c != "policy_id"]
    carried = [c for c in keep if c not in (*VERSION, "territory")]
    p = policies.select("policy_id", *VERSION, "territory", *carried, value.alias("_band_value"))
    grids, cells = band_grid(factors.filter(F.col("table_name") == band_table))
    out = p.join(terr, [*VERSION, "territory"], "left").join(grids, VERSION, "left")
    out = out.withColumn("_cell", grid_cell(F.col("_band_value"))).join(cells, [*VERSION, "_cell"], "left")
    holding = F.filter("_bands", lambda b: (b["band_low"] <= F.col("_band_value")) & (F.col("_band_value") < b["band_high"]))
    out = out.withColumn("roof_factor", F.try_element_at(holding, F.lit(1))["factor"])
    return out.select(
        "policy_id",
        *keep,
        F.coalesce(F.col("territory_factor"), F.lit(DEFAULT_FACTOR).cast(DEC)).cast(DEC).alias("territory_factor"),
        F.col("territory_factor").isNotNull().alias("territory_matched"),
        F.coalesce(F.col("roof_factor"), F.lit(DEFAULT_FACTOR).cast(DEC)).cast(DEC).alias("roof_factor"),
        F.col("roof_factor").isNotNull().alias("roof_matched"),
    )


def factor_coverage(policies: DataFrame, factors: DataFrame) -> DataFrame:
    """Per program version, how many policies find no territory factor, no roof-age factor, or lack either."""
    age = F.col("roof_age_text").try_cast("decimal(38,18)")
    found = rate_lookup(policies, factors, band_value=age, keep=VERSION)
    return found.groupBy(*VERSION).agg(
        F.count("*").alias("policy_count"),
        F.count_if(~F.col("territory_matched")).alias("territory_misses"),
        F.count_if(~F.col("roof_matched")).alias("roof_misses"),
        F.count_if(~F.col("territory_matched") | ~F.col("roof_matched")).alias("missed_policies"),
    )


# ---------------------------------------------------------------- arithmetic


@dataclass(frozen=True)
class Term:
    """One term of a left-to-right expression: an operator and a column or constant."""

    value: str | int | float
    op: str | None = None
    is_column: bool = True


def round_code(value: Column, code: str | None) -> Column:
    """Apply a rounding code: R<n> half up, RP<n> away from zero, RM<n> toward zero, RN none."""
    if not code or code == "RN":
        return value
    import re

    m = re.fullmatch(r"(RP|RM|R)([0-9]*)", code)
    if not m:
        raise ValueError(f"unknown rounding code {code!r}")
    mode, n = m.group(1), int(m.group(2) or 0)
    if mode == "R":
        return F.round(value, n)
    scale = F.lit(10 ** n).cast("decimal(20,0)")
    mag = F.abs(value) * scale
    cut = F.ceil(mag) if mode == "RP" else F.floor(mag)
    return F.signum(value).cast("decimal(2,0)") * cut / scale


def evaluate_terms(terms: Sequence[Term], dtype: str = DEC) -> Column:
    """Left-to-right arithmetic without precedence, cast back after each step.

    Operators: + - * / and bitwise AND / OR on the whole parts. Division by
    zero and null operands give null.
    """
    def operand(t: Term) -> Column:
        c = F.col(str(t.value)) if t.is_column else F.lit(str(t.value))
        return c.try_cast(dtype)

    acc = operand(terms[0])
    for t in terms[1:]:
        v = operand(t)
        if t.op == "+":
            r = acc + v
        elif t.op == "-":
            r = acc - v
        elif t.op == "*":
            r = acc * v
        elif t.op == "/":
            r = F.try_divide(acc, v)
        elif t.op == "AND":
            r = acc.cast("long").bitwiseAND(v.cast("long"))
        elif t.op == "OR":
            r = acc.cast("long").bitwiseOR(v.cast("long"))
        else:
            raise ValueError(f"unknown operator {t.op!r}")
        acc = r.try_cast(dtype)
    return acc


def apply_factors(df: DataFrame, terms: Sequence[Term], rounding: str | None, name: str = "premium") -> DataFrame:
    """Add ``name``: the terms evaluated left to right, then rounded."""
    return df.withColumn(name, round_code(evaluate_terms(terms), rounding).try_cast(DEC))


# ---------------------------------------------------------------- conditions


@dataclass(frozen=True)
class Clause:
    """``left op right``; right is a column name or a literal."""

    left: str
    op: str
    right: object
    right_is_column: bool = False
    joiner: str | None = None  # AND / OR with the clause before


@dataclass(frozen=True)
class Rule:
    clauses: tuple[Clause, ...]
    action: str  # "set" or "fail"
    value: str


def compare(left: Column, op: str, right: Column) -> Column:
    ops = {"=": left == right, "!=": left != right, "<>": left != right, ">": left > right, "<": left < right,
           ">=": left >= right, "<=": left <= right}
    if op not in ops:
        raise ValueError(f"unknown comparison {op!r}")
    return F.coalesce(ops[op], F.lit(False))


def rule_holds(rule: Rule) -> Column:
    """Clauses joined left to right; a comparison with a null side is false."""
    acc = None
    for c in rule.clauses:
        right = F.col(c.right) if c.right_is_column else F.lit(c.right)
        v = compare(F.col(c.left), c.op, right)
        if acc is None:
            acc = v
        elif (c.joiner or "AND").upper() == "OR":
            acc = acc | v
        else:
            acc = acc & v
    return acc if acc is not None else F.lit(False)


def apply_rules(df: DataFrame, rules: Sequence[Rule], key: str = "policy_id") -> DataFrame:
    """value (last holding set rule), failed and reasons (holding fail rules, in order)."""
    value = F.lit(None).cast("string")
    for r in rules:
        if r.action == "set":
            value = F.when(rule_holds(r), F.lit(r.value)).otherwise(value)
    fails = [F.when(rule_holds(r), F.lit(r.value)) for r in rules if r.action == "fail"]
    reasons = F.array_compact(F.array(*fails)) if fails else F.array().cast("array<string>")
    return df.select(key, value.alias("value"), (F.size(reasons) > 0).alias("failed"), reasons.alias("reasons"))


# ---------------------------------------------------------------- categories


def category_conditions(policies: DataFrame, items: DataFrame, predicate: Column, scope: str = "all") -> DataFrame:
    """all_match, none_match and any_match of the items in each scope.

    A null predicate counts as not matching; with no items, all and none are
    true and any false. Aggregates combine map-side, so a policy with very
    many items never gathers them in one place.
    """
    cols = scope_columns(scope)
    m = items.select(*cols, F.coalesce(predicate, F.lit(False)).alias("_m"))
    agg = m.groupBy(*cols).agg(F.bool_and("_m").alias("_all"), F.bool_or("_m").alias("_any"))
    if scope == "all":
        base = policies.select("policy_id").join(agg, "policy_id", "left")
    else:
        base = agg
    out = base.select(
        *cols,
        F.coalesce("_all", F.lit(True)).alias("all_match"),
        (~F.coalesce("_any", F.lit(False))).alias("none_match"),
        F.coalesce("_any", F.lit(False)).alias("any_match"),
    )
    return _with_parent(out, scope).select("policy_id", "parent_key", "all_match", "none_match", "any_match")


def normalized_category(col: Column) -> Column:
    return F.lower(F.trim(col))


def category_totals(items: DataFrame, category: str, scope: str = "all") -> DataFrame:
    """Sum, available count, instance count and product of item values per scope."""
    cols = scope_columns(scope)
    it = items.filter(normalized_category(F.col("category")) == category.strip().lower())
    agg = it.groupBy(*cols).agg(
        F.sum("item_value").cast("decimal(38,2)").alias("total"),
        F.count_if(F.coalesce(F.col("available"), F.lit(False))).alias("available_count"),
        F.count("*").alias("instance_count"),
        F.product(F.col("item_value").cast("double")).alias("_product"),
        F.count("item_value").alias("_nonnull"),
    )
    out = agg.withColumn("product", F.when(F.col("_nonnull") > 0, F.col("_product")))
    return _with_parent(out, scope).select(
        "policy_id", "parent_key", F.coalesce("total", F.lit(0).cast("decimal(38,2)")).cast("decimal(38,2)").alias("total"),
        "available_count", "instance_count", "product",
    )


def scope_rank(items: DataFrame, scope_cols: list[str], order: list[Column], name: str = "rank",
               num_partitions: int | None = None) -> DataFrame:
    """Number rows 1.. within each scope by ``order`` (a total order).

    Skew-safe: rows are range-partitioned on (scope, order), so one huge
    scope spreads over many tasks; each task numbers its rows locally and a
    small table of per-task counts gives each (task, scope) its offset.
    ``order`` must end with a unique key so the numbering is exact. The
    numbered rows are persisted once, so the counts and the rows they are
    joined back to see the same task ids.
    """
    keys = [F.col(c) for c in scope_cols] + order
    n = num_partitions or items.sparkSession.sparkContext.defaultParallelism
    ranged = items.repartitionByRange(n, *keys).sortWithinPartitions(*keys).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", *scope_cols).orderBy(*order))
    ).persist(StorageLevel.MEMORY_AND_DISK)
    counts = ranged.groupBy("_pid", *scope_cols).agg(F.max("_local").alias("_n"))
    w = Window.partitionBy(*scope_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    keycols = ["_pid", *scope_cols]
    offsets = offsets.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(keycols)], "_off")
    cond = [F.col(c).eqNullSafe(F.col(f"_o{i}")) for i, c in enumerate(keycols)]
    out = ranged.join(offsets, cond).drop(*[f"_o{i}" for i in range(len(keycols))])
    return out.withColumn(name, (F.col("_off") + F.col("_local")).cast("int")).drop("_pid", "_local", "_off")


def rank_items(items: DataFrame, scope: str, order: list[Column], only_available: bool = False) -> DataFrame:
    """Rank items in each scope by ``order``, ties by item_id; unique ranks from 1.

    With ``only_available`` only items with available true are ranked; others
    get a null rank.
    """
    cols = scope_columns(scope)
    full_order = [*order, F.col("item_id").asc()]
    if not only_available:
        return scope_rank(items, cols, full_order)
    avail = F.coalesce(F.col("available"), F.lit(False))
    ranked = scope_rank(items.filter(avail), cols, full_order)
    rest = items.filter(~avail).withColumn("rank", F.lit(None).cast("int"))
    return ranked.unionByName(rest)


def rank_by_usage(items: DataFrame, scope: str, usage_set: str, predicate: Column, order: list[Column]) -> DataFrame:
    """Flag items of a usage set that meet a condition and rank them per scope."""
    cols = scope_columns(scope)
    in_set = F.coalesce(
        (F.lower(F.trim(F.col("usage_set"))) == usage_set.strip().lower()) & F.coalesce(predicate, F.lit(False)),
        F.lit(False),
    )
    flagged = items.withColumn("in_set", in_set)
    ranked = scope_rank(flagged.filter("in_set"), cols, [*order, F.col("item_id").asc()])
    rest = flagged.filter(~F.col("in_set")).withColumn("rank", F.lit(None).cast("int"))
    return ranked.unionByName(rest).select("item_id", "in_set", "rank")


def kth_items(items: DataFrame, scope: str, k: int, mode: str = "position", order: list[Column] | None = None) -> DataFrame:
    """The chosen k-th item of each scope: (scope..., item_id) for scopes that have one.

    ``position`` orders by item_id; ``rank`` by ``order`` with item_id ties;
    ``available`` by item_id among available items.
    """
    cols = scope_columns(scope)
    if mode == "position":
        src, o = items, [F.col("item_id").asc()]
    elif mode == "rank":
        src, o = items, [*(order or []), F.col("item_id").asc()]
    elif mode == "available":
        src, o = items.filter(F.coalesce(F.col("available"), F.lit(False))), [F.col("item_id").asc()]
    else:
        raise ValueError("mode must be position, rank or available")
    r = scope_rank(src.select(*cols, "item_id", *[c for c in src.columns if c not in (*cols, "item_id")]), cols, o, "_k")
    return r.filter(F.col("_k") == k).select(*cols, "item_id")


def get_item(items: DataFrame, scope: str, k: int, mode: str = "position", order: list[Column] | None = None) -> DataFrame:
    """One row per scope: the k-th item's id and value, null when there are fewer than k."""
    cols = scope_columns(scope)
    scopes = items.select(*cols).distinct()
    chosen = kth_items(items, scope, k, mode, order).join(items.select("item_id", "item_value"), "item_id")
    chosen = chosen.select(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(cols)], "item_id", "item_value")
    cond = [F.col(c).eqNullSafe(F.col(f"_s{i}")) for i, c in enumerate(cols)]
    j = scopes.join(chosen, cond, "left").drop(*[f"_s{i}" for i in range(len(cols))])
    out = j.select(*cols, "item_id", F.col("item_value").cast("decimal(18,2)").alias("value"))
    return _with_parent(out, scope).select("policy_id", "parent_key", "item_id", "value")


def set_item(items: DataFrame, scope: str, k: int, value, mode: str = "position", order: list[Column] | None = None) -> DataFrame:
    """Every item, with the k-th item of each scope given a new value."""
    chosen = kth_items(items, scope, k, mode, order).select("item_id").withColumn("_chosen", F.lit(True))
    j = items.join(chosen, "item_id", "left")
    new = F.when(F.col("_chosen"), F.lit(value).cast("decimal(18,2)")).otherwise(F.col("item_value"))
    return j.select("item_id", new.cast("decimal(18,2)").alias("item_value"))


# ---------------------------------------------------------------- derived values


def derive_dates(policies: DataFrame) -> DataFrame:
    """Terms and ages in whole days, months and years, and the renewal date."""
    eff, exp, birth = F.col("effective_date"), F.col("expiry_date"), F.col("insured_birth_date")
    return policies.select(
        "policy_id",
        F.datediff(exp, eff).alias("term_days"),
        F.timestamp_diff("MONTH", eff, exp).cast("int").alias("term_months"),
        F.timestamp_diff("YEAR", birth, eff).cast("int").alias("insured_age_years"),
        F.add_months(eff, 12).alias("renewal_date"),
    )


def derive_strings(policies: DataFrame) -> DataFrame:
    """Lookup key, length, masked territory and a message per policy."""
    return policies.select(
        "policy_id",
        F.concat(F.col("program_id"), F.lit("|"), F.col("program_version"), F.lit("|"), F.col("territory")).alias("lookup_key"),
        F.char_length("policy_no").alias("policy_no_length"),
        F.substring(F.regexp_replace("territory", r"[^0-9]", ""), 1, 3).alias("territory_masked"),
        F.format_string("Policy %s rated in %s", F.coalesce("policy_no", F.lit("")), F.coalesce("state", F.lit(""))).alias("message"),
    )


def derive_numbers(policies: DataFrame, column: str = "coverage_amount") -> DataFrame:
    """Rating-curve functions of an amount read as a double."""
    x = F.col(column).cast("double")
    pos = x > 0
    return policies.select(
        "policy_id",
        F.abs(x).alias("abs_value"),
        F.pow(x, F.lit(0.5)).alias("power_value"),
        F.when(pos, F.ln(x)).alias("ln_value"),
        F.when(pos, F.log10(x)).alias("log10_value"),
        F.exp(x / F.lit(1e6)).alias("exp_scaled"),
        F.when(x >= 0, F.sqrt(x)).alias("sqrt_value"),
        F.ceil(x).cast("double").alias("ceil_value"),
        F.floor(x).cast("double").alias("floor_value"),
        F.when(x.isNotNull(), F.pmod(x.cast("long"), F.lit(2)) == 0).alias("is_even"),
    )


def derive_trigonometry(policies: DataFrame) -> DataFrame:
    """Trigonometric functions of the coverage in millions, the factorial of the deductible in thousands, and an odd test.

    What has no real finite value is null, as are factorials that don't fit a bigint.
    """
    x = F.col("coverage_amount").cast("double") / F.lit(1e6)
    functions = [F.cos, F.cosh, F.acos, F.acosh, F.sin, F.sinh, F.asin, F.asinh, F.tan, F.tanh, F.atan, F.atanh, F.degrees, F.radians]
    finite = lambda y: F.when(~F.isnan(y) & (F.abs(y) < float("inf")), y)
    thousands = (F.col("deductible") / F.lit(1000)).cast("long")
    return policies.select(
        "policy_id", *[finite(f(x)).alias(f.__name__) for f in functions],
        F.when(thousands.between(0, 20), F.factorial(F.when(thousands.between(0, 20), thousands).cast("int"))).alias("factorial"),
        (F.pmod(F.col("coverage_amount").cast("long"), F.lit(2)) == 1).alias("is_odd"),
    )


NUMERIC_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
ALPHA_RE = r"^\p{L}+$"


def is_numeric(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMERIC_RE), F.lit(False))


def is_alpha(text: Column) -> Column:
    return F.coalesce(text.rlike(ALPHA_RE), F.lit(False))


def is_date(text: Column) -> Column:
    us = text.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$") & F.try_to_timestamp(text, F.lit("M/d/yyyy")).isNotNull()
    iso = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).isNotNull()
    return F.coalesce(us | iso, F.lit(False))


def check_input_types(policies: DataFrame) -> DataFrame:
    """Whether raw answers are numbers, alphabetic or dates."""
    roof, terr = F.col("roof_age_text"), F.col("territory")
    return policies.select(
        "policy_id",
        is_numeric(roof).alias("roof_is_numeric"),
        is_alpha(roof).alias("roof_is_alpha"),
        is_date(roof).alias("roof_is_date"),
        is_numeric(terr).alias("territory_is_numeric"),
    )


def premium(vehicle_rate: str) -> Column:
    """Coverage / 1000 * territory factor * roof factor, plus ``vehicle_rate`` times the vehicle total, half up to 2 places."""
    base = F.col("coverage_amount").cast("decimal(20,2)") / F.lit(1000) * F.col("territory_factor") * F.col("roof_factor")
    extra = F.lit(vehicle_rate).cast("decimal(4,2)") * F.coalesce(F.col("_veh"), F.lit(0).cast("decimal(38,2)"))
    return F.round(base + extra, 2).try_cast("decimal(18,2)")


def vehicle_totals(items: DataFrame) -> DataFrame:
    return category_totals(items, "vehicle", "all").select("policy_id", F.col("total").alias("_veh"))


def price_policies(policies: DataFrame, items: DataFrame, factors: DataFrame, vehicle_rate: str = "0.01", keep: Sequence[str] = ()) -> DataFrame:
    """Price the book: factors, arithmetic with rounding, item totals and failures.

    failed when the roof band matched nothing or the term ends before it
    starts. Columns of the policies named in ``keep`` follow.
    """
    f = rate_lookup(policies, factors, keep=list(dict.fromkeys(["coverage_amount", "effective_date", "expiry_date", *keep])))
    j = f.join(vehicle_totals(items), "policy_id", "left")
    failed = (~F.col("roof_matched")) | F.coalesce(F.col("expiry_date") < F.col("effective_date"), F.lit(False))
    return j.select("policy_id", premium(vehicle_rate).alias("premium"), failed.alias("failed"), *keep)


def renewal_changes(policies: DataFrame, items: DataFrame, factors: DataFrame) -> DataFrame:
    """Each renewed policy's premium against that of its previous term, and the days without cover between them.

    Terms of one policy_no follow each other by effective_date, then policy_id. Policies without a
    number renew nothing. The book is priced once.
    """
    priced = price_policies(policies.filter("policy_no is not null"), items, factors, keep=["policy_no", "effective_date", "expiry_date"])
    before = F.lag(F.struct("policy_id", "premium", "expiry_date")).over(Window.partitionBy("policy_no").orderBy("effective_date", "policy_id"))
    return priced.withColumn("before", before).filter("before is not null").select(
        "policy_id", "policy_no", F.col("before.policy_id").alias("previous_policy_id"), "premium", F.col("before.premium").alias("previous_premium"),
        (F.col("premium") - F.col("before.premium")).cast("decimal(18,2)").alias("change"), F.date_diff("effective_date", "before.expiry_date").alias("gap_days"),
    )


def newest_versions(factors: DataFrame) -> DataFrame:
    """The greatest version, as a number, that each program has factors for; other texts never count."""
    number = F.col("program_version").try_cast("decimal(38,18)")
    newest = F.max(F.when(number.isNotNull(), F.struct(number.alias("number"), F.col("program_version").alias("text"))))
    return factors.groupBy("program_id").agg(newest["text"].alias("new_version"))


def rate_change_impact(policies: DataFrame, items: DataFrame, factors: DataFrame, vehicle_rate: str = "0.01") -> DataFrame:
    """How premiums move when every program takes its newest factors.

    Each policy is priced twice in one pass over the book, under its own version's factors and
    under the newest; without newer factors its premium stays. One row for each program version
    of the policies. Totals and movements count policies that have a premium.
    """
    looked_up = ["coverage_amount", "territory", "roof_age_text"]
    book = policies.join(newest_versions(factors), "program_id", "left").join(vehicle_totals(items), "policy_id", "left")
    now = rate_lookup(book, factors, keep=[*VERSION, *looked_up, "new_version", "_veh"]).withColumn("current", premium(vehicle_rate))
    under_new = now.select("policy_id", "program_id", F.col("program_version").alias("own_version"), F.col("new_version").alias("program_version"), *looked_up, "_veh", "current")
    then = rate_lookup(under_new, factors, keep=[*VERSION, "own_version", "coverage_amount", "_veh", "current"])
    priced = then.withColumn("new", F.when(F.col("program_version").isNull(), F.col("current")).otherwise(premium(vehicle_rate)))
    return priced.groupBy("program_id", F.col("own_version").alias("program_version"), F.col("program_version").alias("new_version")).agg(
        F.count("*").alias("policy_count"), F.count("current").alias("priced_count"),
        F.sum("current").cast("decimal(38,2)").alias("current_total"), F.sum("new").cast("decimal(38,2)").alias("new_total"),
        F.count_if(F.col("new") > F.col("current")).alias("increased"), F.count_if(F.col("new") < F.col("current")).alias("decreased"),
        F.count_if(F.col("new") == F.col("current")).alias("unchanged"),
    )
