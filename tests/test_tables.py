from conftest import members_df
from fixtures import PACKAGE_ID, package_files

from ratebook.operators.analytics import rate_table_changes
from ratebook.plans.programs import programs_of
from ratebook.plans.tables import rate_tables
from ratebook.operators import tables as T


def _rt(spark):
    return rate_tables(members_df(spark, package_files()))


def test_index_last_entry_wins_and_names_normalize(spark):
    rt = _rt(spark)
    idx = {r.table_index: r for r in rt.index.collect()}
    assert sorted(idx) == [0, 1, 2]
    assert idx[1].desc == "2024 Base-Rate (%)"
    names = {r.table_index: r.table_name for r in T.normalize_table_names(rt.index).collect()}
    assert names == {0: "territorygroup_lt", 1: "table_2024_base_rate", 2: "no_file"}


def test_normalize_edge_cases(spark):
    df = spark.createDataFrame([("p", 0, "_1a"), ("p", 1, "Tarifa Região"), ("p", 2, "1A"), ("p", 3, "!!")],
                               "package_id string, table_index int, desc string")
    out = {r.table_index: (r.table_name, r.collides, r.empty) for r in T.normalize_table_names(df).collect()}
    assert out[0][0] == "1a"
    assert out[1][0] == "tarifa_regi_o"
    assert out[2][0] == "table_1a"
    assert out[3] == ("", False, True)


def test_match_tables_labels(spark):
    rt = _rt(spark)
    st = {r.table_index: r.status for r in T.match_tables(rt.index, rt.files).collect()}
    assert st == {0: "ok", 1: "missing_base", 2: "missing_base", 3: "unindexed"}


def test_rows_cells_and_counts(spark):
    rt = _rt(spark)
    files = {(r.table_index, r.part_no): r for r in rt.files.collect()}
    assert files[(0, 0)].row_count == 5 and files[(0, 0)].table_count == "99"
    rows = sorted((r for r in rt.rows.collect() if r.table_index == 0), key=lambda r: r.pos)
    assert [r.values_split for r in rows] == [
        ["007", "North", "1.10"], ["008", "", "0.95"], [" 009"], ["010", "A&B", "1.00", "surplus"], []]
    assert rows[4].row_id == ""
    assert rows[0].qualifier_data == "Z-1||" and rows[1].dlm_timestamp is None


def test_continuations_numeric_order(spark):
    rt = _rt(spark)
    merged = sorted((r for r in rt.merged.collect() if r.table_index == 3), key=lambda r: r.ordinal)
    assert [r.row_id for r in merged] == ["a", "b", "c", "d", "e", "f"]
    assert [r.ordinal for r in merged] == list(range(6))


def test_columns_from_first_row_and_catalog(spark):
    rt = _rt(spark)
    cols = sorted((r.column_index, r.column_name) for r in rt.columns.collect() if r.table_index == 0)
    assert cols == [(0, "Q0"), (1, "Q1"), (2, "Q2")]
    cat = {r.table_index: r for r in rt.catalog.collect()}
    assert list(cat) == [0]
    c = cat[0]
    assert (c.program_id, c.program_version, c.carrier_id, c.line_of_business) == ("611", "296.0000", "1", "118")
    assert c.row_count == 5 and c.column_count == 3 and c.dlm_hash == "44824.58750"


def test_serial_day_stamp(spark):
    rt = _rt(spark)
    r = [x for x in T.row_audit_fields(rt.rows).collect() if x.table_index == 0 and x.pos == 0][0]
    assert str(r.changed_at) == "2022-09-20 14:05:00"
    assert r.qualifiers == ["Z-1", "", ""]


def test_truncated_file_is_not_well_formed(spark):
    files = {"pkg/x": {"rtd/rtd.dt0": '<lkupvars><l p="1"/><r i="1" v="a"/><r i="2" v="b'}}
    rt = rate_tables(members_df(spark, files))
    f = rt.files.collect()[0]
    assert not f.well_formed and f.row_count is None
    assert rt.rows.count() == 0


def test_schema_rows_order(spark):
    rt = _rt(spark)
    s = sorted(T.table_schemas(rt.catalog, rt.columns).collect(), key=lambda r: r.position)
    assert [r.column_name for r in s] == ["Q0", "Q1", "Q2", "row_id", "dlm_timestamp", "qualifier_data", "program_id", "version"]
    assert s[-1].is_partition and s[0].table_comment == "RTD table: territorygroup_lt (dlm: 44824.58750)"


def test_changes_count_repeated_rows(spark):
    table = lambda *rows: '<lkupvars><l i="1"/>' + "".join(f'<r i="{i}" v="{r}"/>' for i, r in enumerate(rows)) + "</lkupvars>"
    index = '<rt_info><rtd><f name="rtd.dt0" desc="Base"/></rtd></rt_info>'
    versions = {
        "9.0000": {"rtd/rtd.dt0": table("a", "a", "a", "b", "x&amp;y")},
        "10.0000": {"rtd/rtd.dt0": table("c", "b"), "rtd/rtd.dt0.1": table("a", "x&amp;y", "")},
        "11.0000": {"rtd/rtd.dt0": table("", "a", "b", "c", "x&amp;y")},
        "12.0000": {"rtd/rtd.dt0": "<lkupvars><r"},
        "draft": {"rtd/rtd.dt0": table("z")},
    }
    rt = rate_tables(members_df(spark, {f"s/extracted_1_118_0_611_{v}": {"rt_summary.xml": index, **files} for v, files in versions.items()}))
    got = {(r.program_version, r.previous_version, r.row_text, r.change, r.copies) for r in rate_table_changes(rt.catalog, rt.merged).collect()}
    assert got == {("10.0000", "9.0000", "a", "removed", 2), ("10.0000", "9.0000", "c", "added", 1), ("10.0000", "9.0000", "", "added", 1)}


def test_losses_of_widening(spark):
    rt = _rt(spark)
    (row,) = T.widening_losses(rt.catalog, rt.files, rt.rows).collect()
    assert (row.table_index, row.column_count, row.row_count, row.surplus_rows, row.lost_cells, row.short_rows, row.malformed_files) == (0, 3, 5, 1, 1, 2, 0)


def test_usage_finds_the_readers_of_a_table(spark):
    files = package_files()[PACKAGE_ID]
    again = files["AB12000001.xml"].replace('<d t="8" i="30"', '<d t="9" i="040" d="Again"><q c="b"/><q/><q c="b"/><q c="a"/></d><d t="9"/><d t="8" i="30"')
    members = members_df(spark, {PACKAGE_ID: {**files, "AB12000001.xml": again}})
    rt, p = rate_tables(members), programs_of(members)
    got = T.table_usage(rt.catalog, rt.files, p.algorithms, p.dependencies, p.qualifiers).collect()
    assert {(r.table_index, r.node_path, r.reader_path, r.reader_kind, r.reader_name, tuple(r.criteria)) for r in got} == {
        (0, "0/0/0", "0/0", "dependency", "Roof Factor", ("territory",)),
        (0, "0/1", "0", "algorithm", "Base Premium", ("b", "b", "a")),
    }
