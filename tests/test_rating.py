import datetime as dt
import random
from decimal import Decimal

import pytest

import oracle
from ratebook.operators import rating as V
from ratebook.plans import rating as P

QUERIES = ["rate_lookup", "apply_factors", "apply_rules", "category_conditions", "category_totals", "rank_items",
           "rank_by_usage", "get_item", "set_item", "derive_dates", "derive_strings", "derive_numbers",
           "check_input_types", "price_policies", "factor_coverage", "rate_change_impact", "renewal_changes", "derive_trigonometry"]


@pytest.fixture(scope="module")
def con(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, sf001, con, name):
    got = getattr(P, name)(spark, sf001)
    assert oracle.diff(got, con, getattr(P, name.upper() + "_SQL")) == []


@pytest.mark.parametrize("name", ["rank_items", "category_conditions", "get_item", "price_policies", "rate_lookup", "factor_coverage", "rate_change_impact"])
def test_odd_rows_match_reference_sql(spark, data_dir, name):
    import os

    odd = os.path.join(data_dir, "..", "odd") if not os.path.isdir(os.path.join(data_dir, "odd")) else os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    got = getattr(P, name)(spark, odd)
    assert oracle.diff(got, oracle.duck(odd), getattr(P, name.upper() + "_SQL")) == []


def _items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, policy_id bigint, parent_key string, category string, "
                                       "available boolean, item_value decimal(18,2), sort_score int, usage_set string")


def test_rank_is_exact_for_one_hot_scope(spark):
    # One policy holds most rows; ranks must still be 1..n with no gaps.
    rows = [(i, 1 if i % 10 else 2, None, "vehicle", True, Decimal(i), i % 7, None) for i in range(1, 3001)]
    r = V.rank_items(_items(spark, rows), "all", [V.F.col("sort_score").desc_nulls_last()], False).collect()
    by = {}
    for x in r:
        by.setdefault(x.policy_id, []).append(x)
    for pid, xs in by.items():
        assert sorted(x.rank for x in xs) == list(range(1, len(xs) + 1))
        best = sorted(xs, key=lambda x: (-x.sort_score, x.item_id))
        assert [x.item_id for x in best] == [x.item_id for x in sorted(xs, key=lambda x: x.rank)]


def test_conditions_without_items(spark):
    pol = spark.createDataFrame([(1,), (2,)], "policy_id bigint")
    it = _items(spark, [(10, 1, None, "vehicle", True, None, 1, None)])
    out = {r.policy_id: r for r in V.category_conditions(pol, it, V.F.col("item_value") > 0).collect()}
    assert (out[2].all_match, out[2].none_match, out[2].any_match) == (True, True, False)
    assert (out[1].all_match, out[1].none_match, out[1].any_match) == (False, True, False)


def test_rounding_codes(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),), (Decimal("2.499"),)], "v decimal(18,6)")
    out = df.select(*[V.round_code(V.F.col("v"), c).alias(c) for c in ["R2", "RP2", "RM2", "RN", "R"]]).collect()
    assert [float(x) for x in out[0]] == [1.01, 1.01, 1.0, 1.005, 1.0]
    assert [float(x) for x in out[1]] == [-1.01, -1.01, -1.0, -1.005, -1.0]


def test_month_difference_rule(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 31), dt.date(2024, 2, 29), None)],
                               "policy_id bigint, effective_date date, expiry_date date, insured_birth_date date")
    r = V.derive_dates(df).collect()[0]
    assert r.term_months == 0 and r.term_days == 29 and r.insured_age_years is None


def test_bands_of_any_number_and_overlap(spark):
    rng = random.Random(6)
    bands = [(rng.randrange(1000), rng.choice([1, 5, 40, 3000])) for _ in range(400)] + [(5, 0), (9, -3)]
    factors = [(i, "roof_age_factor", "p", "1", i, None, Decimal(low) / 10, Decimal(low + size) / 10, Decimal(i)) for i, (low, size) in enumerate(bands)]
    factors += [(900, "roof_age_factor", "p", "1", 900, None, None, Decimal(9), Decimal(1)), (901, "roof_age_factor", "q", "1", 1, None, Decimal(0), Decimal(1), Decimal(7))]
    schema = "factor_id bigint, table_name string, program_id string, program_version string, row_pos int, territory string, band_low decimal(18,2), band_high decimal(18,2), factor decimal(18,6)"
    ages = [*(str(n / 20) for n in range(0, 9000, 7)), "-1", "x", None, "1e300"]
    policies = [(None if i % 5 else 1, "p" if i % 9 else "r", "1", None, age) for i, age in enumerate(ages)]  # ids repeat or are missing
    book = spark.createDataFrame(policies, "policy_id bigint, program_id string, program_version string, territory string, roof_age_text string")
    got = V.rate_lookup(book, spark.createDataFrame(factors, schema), keep=["program_id", "roof_age_text"]).collect()
    assert len(got) == len(policies)
    for r in got:
        age = float(r.roof_age_text) * 10 if r.roof_age_text not in ("x", None, "1e300") and r.program_id == "p" else None
        first = next((i for i, (low, size) in enumerate(bands) if age is not None and low <= age < low + size), None)
        assert (r.roof_matched, r.roof_factor) == (first is not None, Decimal(1 if first is None else first))
