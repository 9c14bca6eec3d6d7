"""Named rating queries over the policy book of a folder of tables.

Each query fixes the parameters a rating analyst would pass; the operators
in ``ratebook.operators.rating`` take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.operators import rating as V
from ratebook.plans.common import policies, policy_items, rate_factors

# Premium arithmetic: coverage_amount * territory_factor / 1000, rounded half up to cents.
PREMIUM_TERMS = [V.Term("coverage_amount"), V.Term("territory_factor", "*"), V.Term(1000, "/", is_column=False)]
PREMIUM_ROUNDING = "R2"

# Underwriting rules: fail rules give reasons, set rules give a value; evaluated in order.
UNDERWRITING_RULES = [
    V.Rule((V.Clause("expiry_date", "<", "effective_date", right_is_column=True),), "fail", "term ends before it starts"),
    V.Rule((V.Clause("insured_birth_date", ">", "effective_date", right_is_column=True),), "fail", "insured born after effective date"),
    V.Rule((V.Clause("coverage_amount", ">", 1000000), V.Clause("deductible", "<", 500, joiner="OR")), "fail",
           "coverage or deductible out of range"),
    V.Rule((V.Clause("deductible", ">=", 2500),), "set", "high deductible"),
    V.Rule((V.Clause("state", "=", "CA"), V.Clause("coverage_amount", ">=", 500000, joiner="AND")), "set", "high value CA"),
]

# Item predicate and ordering used by the category queries (built when a session exists).
HIGH_VALUE = 10000


def high_value_item():
    return F.col("item_value") >= HIGH_VALUE


def item_order():
    return [F.col("sort_score").desc_nulls_last()]


USAGE_SET = "primary"
K = 2


def rate_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Territory and roof-age factors for every policy."""
    return V.rate_lookup(policies(spark, root), rate_factors(spark, root))


def apply_factors(spark: SparkSession, root: str) -> DataFrame:
    """Premium = coverage * territory factor / 1000, rounded to cents."""
    p = V.rate_lookup(policies(spark, root), rate_factors(spark, root), keep=["coverage_amount"])
    return V.apply_factors(p, PREMIUM_TERMS, PREMIUM_ROUNDING).select("policy_id", "premium")


def apply_rules(spark: SparkSession, root: str) -> DataFrame:
    """Underwriting rules per policy: a value, failure flag and reasons."""
    return V.apply_rules(policies(spark, root), UNDERWRITING_RULES)


def category_conditions(spark: SparkSession, root: str) -> DataFrame:
    """Whether all, none or any of each policy's items are worth 10,000 or more."""
    return V.category_conditions(policies(spark, root), policy_items(spark, root), high_value_item(), "all")


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Vehicle totals, counts and products per policy."""
    return V.category_totals(policy_items(spark, root), "vehicle", "all")


def rank_items(spark: SparkSession, root: str) -> DataFrame:
    """Items ranked per policy by score, highest first, ties by item id."""
    r = V.rank_items(policy_items(spark, root), "all", item_order())
    return r.select("item_id", "policy_id", "rank")


def rank_by_usage(spark: SparkSession, root: str) -> DataFrame:
    """High-value items of the primary usage set, ranked per policy by score."""
    return V.rank_by_usage(policy_items(spark, root), "all", USAGE_SET, high_value_item(), item_order())


def get_item(spark: SparkSession, root: str) -> DataFrame:
    """The second item of each policy by item id."""
    return V.get_item(policy_items(spark, root), "all", K, "position")


def set_item(spark: SparkSession, root: str) -> DataFrame:
    """Every item, with the second item of each policy set to zero."""
    return V.set_item(policy_items(spark, root), "all", K, "0.00", "position")


def derive_dates(spark: SparkSession, root: str) -> DataFrame:
    """Term length, insured age and renewal date per policy."""
    return V.derive_dates(policies(spark, root))


def derive_strings(spark: SparkSession, root: str) -> DataFrame:
    """Lookup key, policy number length, masked territory and message."""
    return V.derive_strings(policies(spark, root))


def derive_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Rating-curve functions of the coverage amount."""
    return V.derive_numbers(policies(spark, root))


def check_input_types(spark: SparkSession, root: str) -> DataFrame:
    """Type checks of the raw roof-age and territory answers."""
    return V.check_input_types(policies(spark, root))


def price_policies(spark: SparkSession, root: str) -> DataFrame:
    """The priced book with underwriting failures."""
    return V.price_policies(policies(spark, root), policy_items(spark, root), rate_factors(spark, root))


def factor_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per program version, how many policies would find no factor."""
    return V.factor_coverage(policies(spark, root), rate_factors(spark, root))


def rate_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """How the book's premiums move under each program's newest factors."""
    return V.rate_change_impact(policies(spark, root), policy_items(spark, root), rate_factors(spark, root))


def renewal_changes(spark: SparkSession, root: str) -> DataFrame:
    """Premium of each renewed policy against its previous term, with gaps in cover."""
    return V.renewal_changes(policies(spark, root), policy_items(spark, root), rate_factors(spark, root))


def derive_trigonometry(spark: SparkSession, root: str) -> DataFrame:
    """Trigonometric functions, factorial and odd test of policy amounts."""
    return V.derive_trigonometry(policies(spark, root))


# Reference SQL for the queries above, over the same tables as DuckDB views.
# Each states the result independently of the Spark operators.

_ROOF_AGE = "TRY_CAST(p.roof_age_text AS DECIMAL(18,6))"

RATE_LOOKUP_SQL = f"""
WITH terr AS (
  SELECT program_id, program_version, territory, arg_min(factor, row_pos) AS f
  FROM rate_factors WHERE table_name = 'territory_factor' AND territory IS NOT NULL
  GROUP BY program_id, program_version, territory),
band AS (
  SELECT p.policy_id, arg_min(r.factor, r.row_pos) AS f
  FROM policies p JOIN rate_factors r
    ON r.table_name = 'roof_age_factor' AND r.program_id = p.program_id
   AND r.program_version = p.program_version
   AND r.band_low <= {_ROOF_AGE} AND {_ROOF_AGE} < r.band_high
  GROUP BY p.policy_id)
SELECT p.policy_id,
       CAST(COALESCE(t.f, 1) AS DECIMAL(18,6)) AS territory_factor, t.f IS NOT NULL AS territory_matched,
       CAST(COALESCE(b.f, 1) AS DECIMAL(18,6)) AS roof_factor, b.f IS NOT NULL AS roof_matched
FROM policies p
LEFT JOIN terr t ON t.program_id = p.program_id AND t.program_version = p.program_version AND t.territory = p.territory
LEFT JOIN band b ON b.policy_id = p.policy_id
"""

APPLY_FACTORS_SQL = f"""
WITH f AS ({RATE_LOOKUP_SQL})
SELECT p.policy_id,
       CAST(ROUND(CAST(CAST(CAST(p.coverage_amount AS DECIMAL(38,6)) * CAST(f.territory_factor AS DECIMAL(38,6))
                            AS DECIMAL(18,6)) * 0.001 AS DECIMAL(18,6)), 2) AS DECIMAL(18,6)) AS premium
FROM policies p JOIN f ON f.policy_id = p.policy_id
"""

APPLY_RULES_SQL = """
WITH r AS (
  SELECT policy_id,
    CASE WHEN COALESCE(state = 'CA', FALSE) AND COALESCE(coverage_amount >= 500000, FALSE) THEN 'high value CA'
         WHEN COALESCE(deductible >= 2500, FALSE) THEN 'high deductible' END AS value,
    list_filter([
      CASE WHEN COALESCE(expiry_date < effective_date, FALSE) THEN 'term ends before it starts' END,
      CASE WHEN COALESCE(insured_birth_date > effective_date, FALSE) THEN 'insured born after effective date' END,
      CASE WHEN COALESCE(coverage_amount > 1000000, FALSE) OR COALESCE(deductible < 500, FALSE)
           THEN 'coverage or deductible out of range' END], lambda x: x IS NOT NULL) AS reasons
  FROM policies)
SELECT policy_id, value, len(reasons) > 0 AS failed, reasons FROM r
"""

CATEGORY_CONDITIONS_SQL = """
SELECT p.policy_id, CAST(NULL AS VARCHAR) AS parent_key,
       COALESCE(bool_and(COALESCE(i.item_value >= 10000, FALSE)) FILTER (WHERE i.item_id IS NOT NULL), TRUE) AS all_match,
       NOT COALESCE(bool_or(COALESCE(i.item_value >= 10000, FALSE)) FILTER (WHERE i.item_id IS NOT NULL), FALSE) AS none_match,
       COALESCE(bool_or(COALESCE(i.item_value >= 10000, FALSE)) FILTER (WHERE i.item_id IS NOT NULL), FALSE) AS any_match
FROM policies p LEFT JOIN policy_items i ON i.policy_id = p.policy_id
GROUP BY p.policy_id
"""

CATEGORY_TOTALS_SQL = """
SELECT policy_id, CAST(NULL AS VARCHAR) AS parent_key,
       CAST(COALESCE(SUM(item_value), 0) AS DECIMAL(38,2)) AS total,
       COUNT(*) FILTER (WHERE available) AS available_count,
       COUNT(*) AS instance_count,
       CASE WHEN COUNT(item_value) > 0 THEN product(CAST(item_value AS DOUBLE)) END AS product
FROM policy_items WHERE lower(trim(category)) = 'vehicle'
GROUP BY policy_id
"""

RANK_ITEMS_SQL = """
SELECT item_id, policy_id,
       CAST(row_number() OVER (PARTITION BY policy_id ORDER BY sort_score DESC NULLS LAST, item_id) AS INTEGER) AS rank
FROM policy_items
"""

RANK_BY_USAGE_SQL = """
WITH f AS (
  SELECT *, COALESCE(lower(trim(usage_set)) = 'primary' AND item_value >= 10000, FALSE) AS in_set FROM policy_items)
SELECT item_id, in_set,
       CASE WHEN in_set THEN CAST(row_number() OVER (PARTITION BY policy_id, in_set
                                  ORDER BY sort_score DESC NULLS LAST, item_id) AS INTEGER) END AS rank
FROM f
"""

_KTH = """
  SELECT policy_id, item_id, item_value, row_number() OVER (PARTITION BY policy_id ORDER BY item_id) AS rn
  FROM policy_items"""

GET_ITEM_SQL = f"""
WITH s AS (SELECT DISTINCT policy_id FROM policy_items), k AS ({_KTH})
SELECT s.policy_id, CAST(NULL AS VARCHAR) AS parent_key, k.item_id, CAST(k.item_value AS DECIMAL(18,2)) AS value
FROM s LEFT JOIN k ON k.policy_id = s.policy_id AND k.rn = 2
"""

SET_ITEM_SQL = f"""
WITH k AS ({_KTH})
SELECT item_id, CAST(CASE WHEN rn = 2 THEN 0 ELSE item_value END AS DECIMAL(18,2)) AS item_value FROM k
"""

_MONTHS = """((year({b}) * 12 + month({b})) - (year({a}) * 12 + month({a})))"""


def _months_between(a: str, b: str) -> str:
    m = _MONTHS.format(a=a, b=b)
    return (f"({m} - CASE WHEN {m} > 0 AND day({b}) < day({a}) THEN 1 "
            f"WHEN {m} < 0 AND day({b}) > day({a}) THEN -1 ELSE 0 END)")


DERIVE_DATES_SQL = f"""
SELECT policy_id,
       CAST(expiry_date - effective_date AS INTEGER) AS term_days,
       CAST({_months_between('effective_date', 'expiry_date')} AS INTEGER) AS term_months,
       CAST(trunc({_months_between('insured_birth_date', 'effective_date')} / 12) AS INTEGER) AS insured_age_years,
       CAST(effective_date + INTERVAL 12 MONTH AS DATE) AS renewal_date
FROM policies
"""

DERIVE_STRINGS_SQL = """
SELECT policy_id,
       program_id || '|' || program_version || '|' || territory AS lookup_key,
       CAST(length(policy_no) AS INTEGER) AS policy_no_length,
       substring(regexp_replace(territory, '[^0-9]', '', 'g'), 1, 3) AS territory_masked,
       'Policy ' || COALESCE(policy_no, '') || ' rated in ' || COALESCE(state, '') AS message
FROM policies
"""

DERIVE_NUMBERS_SQL = """
WITH x AS (SELECT policy_id, CAST(coverage_amount AS DOUBLE) AS x FROM policies)
SELECT policy_id, abs(x) AS abs_value, pow(x, 0.5) AS power_value,
       CASE WHEN x > 0 THEN ln(x) END AS ln_value, CASE WHEN x > 0 THEN log10(x) END AS log10_value,
       exp(x / 1e6) AS exp_scaled, CASE WHEN x >= 0 THEN sqrt(x) END AS sqrt_value,
       CAST(ceil(x) AS DOUBLE) AS ceil_value, CAST(floor(x) AS DOUBLE) AS floor_value,
       CAST(trunc(x) AS BIGINT) % 2 = 0 AS is_even
FROM x
"""

_NUM = r"regexp_full_match({c}, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')"

CHECK_INPUT_TYPES_SQL = f"""
SELECT policy_id,
       COALESCE({_NUM.format(c='roof_age_text')}, FALSE) AS roof_is_numeric,
       COALESCE(regexp_full_match(roof_age_text, '\\p{{L}}+'), FALSE) AS roof_is_alpha,
       COALESCE((regexp_full_match(roof_age_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                 AND try_strptime(roof_age_text, '%m/%d/%Y') IS NOT NULL)
             OR (regexp_full_match(roof_age_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                 AND try_strptime(roof_age_text, '%Y-%m-%d') IS NOT NULL), FALSE) AS roof_is_date,
       COALESCE({_NUM.format(c='territory')}, FALSE) AS territory_is_numeric
FROM policies
"""

PRICE_POLICIES_SQL = f"""
WITH f AS ({RATE_LOOKUP_SQL}),
veh AS (SELECT policy_id, SUM(item_value) AS total FROM policy_items
        WHERE lower(trim(category)) = 'vehicle' GROUP BY policy_id)
SELECT p.policy_id,
       CAST(ROUND(CAST(p.coverage_amount AS DOUBLE) / 1000 * CAST(f.territory_factor AS DOUBLE)
                  * CAST(f.roof_factor AS DOUBLE) + 0.01 * CAST(COALESCE(v.total, 0) AS DOUBLE), 2)
            AS DECIMAL(18,2)) AS premium,
       (NOT f.roof_matched) OR COALESCE(p.expiry_date < p.effective_date, FALSE) AS failed
FROM policies p JOIN f ON f.policy_id = p.policy_id LEFT JOIN veh v ON v.policy_id = p.policy_id
"""

FACTOR_COVERAGE_SQL = f"""
WITH f AS ({RATE_LOOKUP_SQL})
SELECT p.program_id, p.program_version, count(*) AS policy_count,
       count(*) FILTER (NOT f.territory_matched) AS territory_misses,
       count(*) FILTER (NOT f.roof_matched) AS roof_misses,
       count(*) FILTER (NOT f.territory_matched OR NOT f.roof_matched) AS missed_policies
FROM policies p JOIN f USING (policy_id)
GROUP BY p.program_id, p.program_version
"""

_BOOK_UNDER_NEW = """
SELECT p.* REPLACE (n.new_version AS program_version)
FROM main.policies p LEFT JOIN newest n USING (program_id)
"""

RATE_CHANGE_IMPACT_SQL = f"""
WITH newest AS (
  SELECT program_id, arg_max(program_version, (TRY_CAST(program_version AS DECIMAL(38,18)), program_version)) AS new_version
  FROM rate_factors WHERE TRY_CAST(program_version AS DECIMAL(38,18)) IS NOT NULL GROUP BY program_id),
own AS ({PRICE_POLICIES_SQL}),
changed AS (WITH policies AS ({_BOOK_UNDER_NEW}) {PRICE_POLICIES_SQL.strip().replace("WITH ", ", ", 1)}),
moved AS (
  SELECT p.program_id, p.program_version, n.new_version, own.premium AS now,
         CASE WHEN n.new_version IS NULL THEN own.premium ELSE changed.premium END AS later
  FROM main.policies p LEFT JOIN newest n USING (program_id) JOIN own USING (policy_id) JOIN changed USING (policy_id))
SELECT program_id, program_version, new_version, count(*) AS policy_count, count(now) AS priced_count,
       sum(now) AS current_total, sum(later) AS new_total, count(*) FILTER (later > now) AS increased,
       count(*) FILTER (later < now) AS decreased, count(*) FILTER (later = now) AS unchanged
FROM moved GROUP BY ALL
"""

RENEWAL_CHANGES_SQL = f"""
WITH priced AS ({PRICE_POLICIES_SQL}),
t AS (SELECT p.policy_id, p.policy_no, p.effective_date, priced.premium, lag(p.policy_id) OVER w AS previous_policy_id,
             lag(priced.premium) OVER w AS previous_premium, lag(p.expiry_date) OVER w AS expired
      FROM main.policies p JOIN priced USING (policy_id) WHERE p.policy_no IS NOT NULL
      WINDOW w AS (PARTITION BY p.policy_no ORDER BY p.effective_date, p.policy_id))
SELECT policy_id, policy_no, previous_policy_id, premium, previous_premium, premium - previous_premium AS change,
       CAST(effective_date - expired AS INTEGER) AS gap_days
FROM t WHERE previous_policy_id IS NOT NULL
"""

DERIVE_TRIGONOMETRY_SQL = """
WITH p AS (SELECT policy_id, CAST(coverage_amount AS DOUBLE) / 1e6 AS x, CAST(trunc(deductible / 1000) AS BIGINT) AS n, trunc(coverage_amount) AS whole FROM policies)
SELECT policy_id, cos(x) AS cos, cosh(x) AS cosh, CASE WHEN abs(x) <= 1 THEN acos(x) END AS acos, CASE WHEN x >= 1 THEN acosh(x) END AS acosh,
       sin(x) AS sin, sinh(x) AS sinh, CASE WHEN abs(x) <= 1 THEN asin(x) END AS asin, asinh(x) AS asinh,
       tan(x) AS tan, tanh(x) AS tanh, atan(x) AS atan, CASE WHEN abs(x) < 1 THEN atanh(x) END AS atanh, degrees(x) AS degrees, radians(x) AS radians,
       CASE WHEN n BETWEEN 0 AND 20 THEN CAST(factorial(CAST(n AS INTEGER)) AS BIGINT) END AS factorial, CAST(whole AS BIGINT) % 2 <> 0 AS is_odd
FROM p
"""
