from ratebook.operators.analytics import release_review, table_signatures


def test_release_packages_against_the_version_before(spark):
    packages = spark.createDataFrame([("r!a", "r"), ("r!b", "r"), ("r!c", "r"), ("r!x", "r"), ("old1", None)], "package_id string, release_path string")
    programs = spark.createDataFrame([
        ("old1", "1", None, "611", "9.0"), ("old2", "1", None, "611", "9.0000"), ("new", "1", None, "611", "11"), ("other", "1", "5", "611", "9.5"),
        ("r!a", "1", None, "611", "10.0"), ("r!b", "1", None, "611", "8"), ("r!c", "1", None, "611", "draft"),
    ], "package_id string, subscriber string, line string, program_id string, version string")
    elements = {
        "old1": {}, "old2": {("algorithm", "0"): "a", ("algorithm", "1"): "b", ("dependency", "0/0"): "c", ("table", "t"): "1", ("table", "u"): "2", ("table", "v"): ""},
        "r!a": {("algorithm", "0"): "a", ("algorithm", "1"): "x", ("algorithm", "2"): "d", ("table", "t"): "1", ("table", "u"): "3", ("table", "w"): ""},
    }
    signatures = spark.createDataFrame([(p, *e, s) for p, own in elements.items() for e, s in own.items()], "package_id string, kind string, node_path string, sig string")
    got = {r.package_id: tuple(r)[4:] for r in release_review(packages, programs, signatures).collect()}
    assert got == {"r!a": ("9.0000", 1, 1, 1, 3), "r!b": (None,) * 5, "r!c": (None,) * 5}


def test_table_signatures_count_repeats_but_not_order(spark):
    names = [("a", 1, "t", True), ("a", 2, "t", True), ("b", 1, "t", True), ("c", 1, "t", True), ("d", 1, "t", True), ("d", 2, "", True), ("d", 3, "bad", False)]
    catalog = spark.createDataFrame(names, "package_id string, table_index int, table_name string, all_well_formed boolean")
    cells = {("a", 1): ["z"], ("a", 2): ["x", "y", None], ("b", 1): ["", "y", "x"], ("c", 1): ["x", "y", "", "y"]}
    rows = spark.createDataFrame([(*k, v) for k, texts in cells.items() for v in texts], "package_id string, table_index int, values_raw string")
    got = {r.package_id: r.sig for r in table_signatures(catalog, rows).collect()}
    assert got["a"] == got["b"] != got["c"] and got["d"] == ""
