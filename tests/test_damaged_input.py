"""Deep, long and damaged input: nothing is lost, and a bad item leaves its neighbours alone.

All packages here are made up for the tests.
"""

import pytest
from conftest import members_df

from ratebook.operators import headers
from ratebook.operators.programs import validate_programs
from ratebook.operators.tables import read_table_files, table_file_tags
from ratebook.plans.programs import programs_of
from ratebook.sources.inbox import assign_unique_names
from ratebook.sources.members import classify_members, member_text

STEP = "package_id string, owner_path string, pos int, n int, t int, ins string, layout string"


def steps(spark, layout, *texts):
    return spark.createDataFrame([("p", "0", i, i + 1, 0, text, layout) for i, text in enumerate(texts)], STEP)


def test_deep_dependencies_are_kept(spark):
    attributes = 'i="1" t="6" '
    nested = f"<d {attributes}>" * 24 + '<i n="1" t="0" ins="GI_1"/>' + "</d>" * 24
    text = f'<export sub="s"><seq n="1"><item i="1">{nested}</item></seq></export>'
    found = programs_of(members_df(spark, {"deep": {"1.xml": text}}))
    assert found.dependencies.count() == 24 and found.steps.count() == 1
    failures = validate_programs(found.programs, found.algorithms, found.dependencies, found.steps).select("rule").distinct().collect()
    assert {r.rule for r in failures} <= {"required", "integer"}


def test_a_thousand_levels_leave_other_packages_alone(spark):
    nested = "".join(f'<d i="{n}" t="6"><q i="{n}" c="c{n}"/>' for n in range(1000)) + '<i n="1" t="0" ins="GI_1"/>' + "</d>" * 1000
    texts = {
        "deep": f'<export sub="s"><seq n="1"><item i="1">{nested}</item></seq></export>',
        "flat": '<export sub="s"><seq n="1"><item i="1"><d i="5" t="4"/></item><item i="2"/></seq><other><seq n="9"><item/></seq></other></export>',
        "cut": f'<export sub="s"><seq n="1"><item i="1">{nested[:5000]}',
    }
    found = programs_of(members_df(spark, {p: {"1.xml": t} for p, t in texts.items()}))
    deep = {r.depth: r for r in found.dependencies.filter("package_id = 'deep'").collect()}
    assert sorted(deep) == list(range(1, 1001)) and all(deep[n].parent_path == deep[n - 1].node_path for n in range(2, 1001))
    assert found.qualifiers.filter("package_id = 'deep'").count() == 1000
    assert [r.owner_path for r in found.steps.collect()] == [deep[1000].node_path]
    assert [(r.node_path, r["index"]) for r in found.dependencies.filter("package_id = 'flat'").collect()] == [("0/0", 5)]
    assert sorted(r.node_path for r in found.algorithms.filter("package_id = 'flat'").collect()) == ["0", "0.1"]
    assert [r.package_id for r in found.unreadable.collect()] == ["cut"]


def test_undecodable_members_are_unreadable_not_fatal(spark):
    header = '<?xml version="1.0" encoding="{}"?><srp><module_request name="{}"/></srp>'
    rows = [("good", header.format("UTF-8", "é").encode()), ("bad", header.format("UTF-8", "é").encode("latin-1")),
            ("latin", header.format("ISO-8859-1", "é").encode("latin-1")), ("none", None)]
    frame = spark.createDataFrame([(p, "header.xml", c) for p, c in rows], "package_id string, member_path string, content binary")
    texts = {r.package_id: r.text for r in frame.select("package_id", member_text(frame).alias("text")).collect()}
    assert texts["bad"] is None and texts["none"] is None and "é" in texts["good"] and "é" in texts["latin"]
    assert {r.package_id for r in headers.read_headers(classify_members(frame)).collect()} == {"good", "latin"}


@pytest.mark.parametrize("value, fine", [("a &amp; b", True), ("a & b", False), ("&#233;", True)])
def test_table_files_with_bare_ampersands_do_not_parse(spark, value, fine):
    text = f'<lkupvars><l i="1"/><r c1="{value}"/><r c1="x"/></lkupvars>'
    (row,) = read_table_files(table_file_tags(members_df(spark, {"p": {"rtd/rtd.dt1": text}}))).collect()
    assert row.well_formed is fine and row.row_count == (2 if fine else None)


def test_names_are_unique_across_file_names(spark):
    nested = spark.createDataFrame([("1", "a.srp"), ("2", "a.srp"), ("3", "1_a.srp")], "package_id string, file_name string")
    names = [r.unique_name for r in assign_unique_names(nested, spark.createDataFrame([], "name string")).collect()]
    assert len(set(names)) == 3
