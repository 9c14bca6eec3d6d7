"""The export and archive jobs: files at their keys, reruns and reprocessing. All packages are made up."""

import datetime as dt
import glob
import io
import json
import os
import zipfile

import pytest
from conftest import members_df
from fixtures import HEADER, PROGRAM

from ratebook.operators.headers import read_headers
from ratebook.plans import flows
from ratebook.plans.tables import rate_tables
from ratebook.sources.inbox import INBOX_SCHEMA, unpack_packages
from ratebook.sources.members import classify_members


def inbox(spark, files):
    rows = []
    for i, (path, program) in enumerate(files.items()):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as z:
            for name, text in {"header.xml": HEADER, "AB1.xml": program, "rtd/rtd.dt0": "<lkupvars/>"}.items():
                z.writestr(name, text)
        rows.append((i, path, path.split("/")[-1], dt.datetime(2025, 1, 1), len(data.getvalue()), data.getvalue()))
    return spark.createDataFrame(rows, INBOX_SCHEMA)


def manifest(root):
    lines = [json.loads(x) for f in glob.glob(f"{root}/version_manifest/day=*/*.json") for x in open(f, encoding="utf-8")]
    return {r["s3_key"]: r for r in lines} if len({r["s3_key"] for r in lines}) == len(lines) else lines


def test_export_files_each_document_and_replaces_it(spark, tmp_path):
    root, none = str(tmp_path / "export"), spark.createDataFrame([], "marker_path string")
    files = {"inbox/a/one.srp": PROGRAM, "inbox/b/one.srp": PROGRAM.replace('verName="Spring"', 'verName="Later"'), "inbox/a/two.srp": PROGRAM, "inbox/a/bad.srp": "<export"}
    first = flows.export_versions_job(spark, inbox(spark, files), none, root, "2026-01-01")
    assert first.count() == 3
    key = "versions/2025/03/31/one.json"
    document = json.load(open(os.path.join(root, key), encoding="utf-8"))
    assert document["version_name"] == "Later" and len(document["algorithms"][0]["steps"]) == 2 and document["rating_table_count"] == 1
    assert sorted(manifest(root)) == [key, "versions/2025/03/31/two.json"]

    before = {f: os.path.getmtime(f) for f in glob.glob(f"{root}/**/*.json", recursive=True)}
    assert flows.export_versions_job(spark, inbox(spark, files), none, root, "2026-01-01").count() == 0
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{root}/**/*.json", recursive=True)} == before

    # Reprocessing a corrected package replaces its document and its manifest record, and no other.
    again = {"inbox/b/one.srp": PROGRAM.replace('ver="296.0000"', 'ver="297.0000"')}
    rows, documents, rejected = flows.export_plan(inbox(spark, again).selectExpr("path AS package_id", "file_name", "content"), "2026-01-01")
    flows.run_export(spark, rows, documents, rejected, root)
    assert json.load(open(os.path.join(root, key), encoding="utf-8"))["version"] == "297.0000"
    assert {k: r["version"] for k, r in manifest(root).items()} == {key: "297.0000", "versions/2025/03/31/two.json": "296.0000"}
    assert spark.read.parquet(f"{root}/exports").count() == 3


def test_archive_twice_lists_packages_once(spark, tmp_path):
    root = str(tmp_path / "archive")
    files = inbox(spark, {"inbox/a/one.srp": PROGRAM, "inbox/a/two.srp": PROGRAM})
    for _ in range(2):
        assert flows.archive_packages_job(spark, files, root).count() == 2
    lines = [json.loads(x) for f in glob.glob(f"{root}/manifest/year=*/month=*/day=*/*.json") for x in open(f, encoding="utf-8")]
    assert sorted(r["package_id"] for r in lines) == ["inbox/a/one.srp", "inbox/a/two.srp"]


def test_one_failing_rate_table_leaves_the_others_published(spark, tmp_path):
    rows = lambda *values: '<lkupvars><l i="1"/>' + "".join(f'<r i="{v}" v="{v}~x"/>' for v in values) + "</lkupvars>"
    index = '<rt_info><rtd><f name="rtd.dt0" desc="good"/><f name="rtd.dt1" desc="bad"/></rtd></rt_info>'
    packages = {f"s/extracted_1_118_0_611_{v}": {"rt_summary.xml": index, "rtd/rtd.dt0": rows("a", v), "rtd/rtd.dt1": rows("b")} for v in ("1.0000", "2.0000")}
    (tmp_path / "tables").mkdir()
    (tmp_path / "tables" / "bad").write_text("a file stands where the table's folder should be")
    published = flows.publish_rate_tables(spark, rate_tables(members_df(spark, packages)), str(tmp_path), f"made_up_{tmp_path.name}".replace("-", "_"), "2026-01-01")
    assert {(r.table_name, r.status) for r in published.statused.collect()} == {("good", "published"), ("bad", "failed")}
    assert [(r.table_name, r.registered, r.error) for r in published.registered.collect()] == [("good", True, None)]
    (summary,) = published.summary.collect()
    assert (summary.tables_total, summary.tables_succeeded, summary.tables_failed, summary.tables_registered, summary.rows_written) == (4, 2, 2, 1, 4)
    back = spark.read.parquet(str(tmp_path / "tables" / "good")).orderBy("version", "ordinal").collect()
    assert [(r.version, r.ordinal, r.Q0, r.Q1, r.package_id[-6:]) for r in back] == [
        ("1.0000", 0, "a", "x", "1.0000"), ("1.0000", 1, "1.0000", "x", "1.0000"), ("2.0000", 0, "a", "x", "2.0000"), ("2.0000", 1, "2.0000", "x", "2.0000")]
