from conftest import members_df
from fixtures import PACKAGE_ID, package_files

from ratebook.operators import programs as G
from ratebook.plans.programs import programs_of, violations_of


def _p(spark):
    return programs_of(members_df(spark, package_files()))


def test_counts_and_paths(spark):
    p = _p(spark)
    assert p.programs.count() == 1 and p.categories.count() == 2 and p.inputs.count() == 2
    assert [r.node_path for r in p.algorithms.collect()] == ["0"]
    deps = {r.node_path: r for r in p.dependencies.collect()}
    assert set(deps) == {"0/0", "0/0/0", "0/1"}
    assert deps["0/0"].kind == "calculated" and deps["0/0/0"].kind == "table" and deps["0/1"].kind == "result"
    assert deps["0/0/0"].parent_path == "0/0" and deps["0/0/0"].depth == 2
    assert deps["0/1"].universal == "0"
    assert p.qualifiers.count() == 1 and p.steps.count() == 4


def test_program_renames(spark):
    r = _p(spark).programs.collect()[0]
    assert (r.subscriber, r.program_id, r.version, r.primary_key, r.effective_date) == (
        "1", "611", "296.0000", "AB12000001", "2025-03-31T13:26:32")


def test_steps_decode_entities_and_owner(spark):
    steps = {(r.owner_path, r.pos): r for r in _p(spark).steps.collect()}
    assert steps[("0/0", 0)].ins == "|GI_10|<>|{}|" and steps[("0/0", 0)].owner_kind == "dependency"
    assert steps[("0", 1)].ins_tar == "GR_30" and steps[("0", 1)].seq_f is None


def test_valid_program_has_no_violations(spark):
    assert violations_of(_p(spark)).count() == 0


def test_nested_dependencies_are_read_to_their_full_depth(spark):
    deep = '<export sub="1" line="1" schema="0" prog="1" ver="1" verName="x" pk="p" gpk="g" ed="" ed_exact="" ' \
           'persisted="0" date_mask="m" culture="c" decimal_symbol="." group_symbol=","><seq n="1" u="0">' \
           '<item i="1"><d t="4" i="1"><d t="4" i="2"><d t="4" i="3"/></d></d></item></seq></export>'
    m = members_df(spark, {"pkg": {"p.xml": deep}})
    p = programs_of(m)
    assert sorted(r.depth for r in p.dependencies.collect()) == [1, 2, 3]
    assert G.validate_programs(p.programs, p.algorithms, p.dependencies, p.steps).collect() == []


def test_effective_dates(spark):
    rows = [("a", "2025-03-31T13:26:32"), ("b", "2025-03-31"), ("c", "03/31/2025"), ("d", "2025/03/31"),
            ("e", "31-03-2025"), ("f", "2025-03-31 13:26:32"), ("g", "2/30/2025"), ("h", "")]
    df = spark.createDataFrame(rows, "package_id string, effective_date string")
    out = {r.package_id: (str(r.effective_day), r.used_run_date) for r in G.effective_bucket_date(df, "2026-01-01").collect()}
    for k in "abcde":
        assert out[k] == ("2025-03-31", False)
    for k in "fgh":
        assert out[k] == ("2026-01-01", True)


def test_category_paths_with_cycle(spark):
    rows = [("p", 0, "1", "0", "0", "Root"), ("p", 1, "1", "1", "0", "Child"), ("p", 2, "1", "2", "1", "Grand"),
            ("p", 3, "1", "3", "4", "A"), ("p", 4, "1", "4", "3", "B")]
    cats = spark.createDataFrame(rows, "package_id string, pos int, line string, index string, parent string, description string")
    out = {r.pos: r for r in G.category_paths(spark, cats).collect()}
    assert out[2].path == "Root > Child > Grand" and out[2].depth == 2 and not out[2].cyclic
    assert out[0].depth == 0
    assert out[3].cyclic and out[4].cyclic
