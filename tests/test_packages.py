import datetime as dt
import io
import zipfile

import pyarrow as pa

from ratebook.operators import headers as H
from ratebook.sources import inbox as I
from ratebook.sources.members import classify_members

from fixtures import HEADER, PROGRAM


def _zip(files: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in files.items():
            z.writestr(name, data)
    return buf.getvalue()


def _inbox(spark, files: dict[str, bytes]):
    rows = [(i, p, p.split("/")[-1], dt.datetime(2025, 1, 1), len(c), c) for i, (p, c) in enumerate(files.items())]
    return spark.createDataFrame(rows, I.INBOX_SCHEMA)


def test_unpack_releases_and_errors(spark):
    pkg = _zip({"header.xml": HEADER.encode(), "AB1.xml": PROGRAM.encode(), "rtd/rtd.dt0": b"<lkupvars/>", "x/": b""})
    rel = _zip({"1_118_0_611_1.0000.srp": pkg, "packages/2_1_0_600_1.0000.SRP": pkg, "readme.txt": b"x"})
    inbox = _inbox(spark, {
        "inbox/b/1_118_0_611_296.0000.srp": pkg,
        "inbox/b/X_REL_1.srp": rel,
        "inbox/b/broken.srp": b"not a zip",
        "inbox/b/notes.txt": b"hello",
    })
    pk = I.scan_packages(inbox)
    assert sorted(r.path for r in pk.collect()) == ["inbox/b/1_118_0_611_296.0000.srp", "inbox/b/X_REL_1.srp", "inbox/b/broken.srp"]
    ex = {r.package_id: r for r in I.explode_releases(pk).collect()}
    assert "inbox/b/X_REL_1.srp!packages/2_1_0_600_1.0000.SRP" in ex and "inbox/b/X_REL_1.srp" not in ex
    members = I.unpack_packages(I.explode_releases(pk)).collect()
    bad = [m for m in members if m.package_id == "inbox/b/broken.srp"]
    assert len(bad) == 1 and bad[0].member_path is None and bad[0].error
    good = sorted(m.member_path for m in members if m.package_id == "inbox/b/1_118_0_611_296.0000.srp")
    assert good == ["AB1.xml", "header.xml", "rtd/rtd.dt0"]


def test_headers_and_bucket_date(spark):
    m = classify_members(spark.createDataFrame(
        [("p1", "header.xml", HEADER),
         ("p2", "header.xml", '<env><module_request pk="X" date_created="2025-03-31"/></env>'),
         ("p3", "header.xml", '<env><module_request pk="Y" date_created="3/31/2025"/></env>'),
         ("p4", "header.xml", '<env><module_request pk="Z"'),
         ("p5", "header.xml", '<env><module_request pk="W" date_created="3/31/2025 13:11:55"/></env>')],
        "package_id string, member_path string, text string"))
    h = H.read_headers(m)
    rows = {r.package_id: r for r in h.collect()}
    assert "p4" not in rows
    assert rows["p1"].prog_key == "AB12000001" and rows["p1"].full_name == "Test Analyst"
    assert rows["p2"].carrier_id == "" and rows["p2"].schema is None
    b = {r.package_id: (str(r.bucket_date), r.source) for r in H.header_bucket_date(h).collect()}
    assert b["p1"] == ("2025-03-31", "date_created")
    assert b["p5"] == ("2025-03-31", "date_created")
    assert b["p2"] == ("2025-03-31", "fallback")
    assert b["p3"] == ("None", "none")


def test_flatten_and_tags(spark):
    m = classify_members(spark.createDataFrame([("p1", "header.xml", HEADER)], "package_id string, member_path string, text string"))
    rec = H.header_records(H.read_headers(m))
    flat = {r.path: r.value for r in H.flatten_metadata(rec).collect()}
    assert flat["srp_header.program_id"] == "611" and "srp_header.notes" in flat and flat["srp_header.notes"] is None
    tags = H.object_tags(rec, ["program_id", "srpuser.full_name", "missing", "srp_header.location"]).collect()[0].tags
    assert tags == "program_id=611&srpuser.full_name=Test+Analyst&missing=&srp_header.location=TEST"


def test_unique_names(spark):
    nested = spark.createDataFrame([("r1!a.srp", "a.srp"), ("r2!a.srp", "a.srp"), ("r3!a.srp", "a.srp")],
                                   "package_id string, file_name string")
    taken = spark.createDataFrame([("extracted_1_a.srp",)], "name string")
    out = {r.package_id: r.unique_name for r in I.assign_unique_names(nested, taken).collect()}
    assert out == {"r1!a.srp": "extracted_a.srp", "r2!a.srp": "extracted_2_a.srp", "r3!a.srp": "extracted_3_a.srp"}


def test_stale_markers(spark):
    inbox = _inbox(spark, {"inbox/b1/a.srp": b"x", "inbox/b1/b.srp": b"y"})
    marks = spark.createDataFrame(
        [
            (1, "inbox/b1/a.srp.version_processed", dt.datetime(2025, 1, 2)),
            (2, "inbox/b1/gone.srp.version_processed", dt.datetime(2025, 1, 2)),
            (3, "inbox/b1/b.srp.done", dt.datetime(2025, 1, 3)),
            (4, "inbox/b1/b.srp.version_processed", dt.datetime(2025, 1, 3)),
            (5, "inbox/b1/gone.srp.version_processed", dt.datetime(2025, 1, 4)),
        ],
        "mark_id long, marker_path string, created_at timestamp",
    )
    got = {(r.mark_id, r.package_path, r.reason) for r in I.stale_markers(inbox, marks).collect()}
    assert got == {(2, "inbox/b1/gone.srp", "missing_package"), (3, None, "bad_suffix"),
                   (5, "inbox/b1/gone.srp", "missing_package")}


def test_stale_markers_oracle(spark, data_dir):
    import os

    import oracle
    from ratebook.plans import packages as P

    for sub in ("sf0.01", "odd"):
        root = os.path.join(data_dir, sub)
        assert oracle.diff(P.stale_markers(spark, root), oracle.duck(root), P.STALE_MARKERS_SQL) == []


def test_unpacked_files_leave_in_small_batches():
    package = _zip({f"rtd/rtd.dt{i}": bytes(1 << 20) for i in range(12)})
    packages = pa.RecordBatch.from_pydict({"package_id": ["a.srp", "b.srp"], "content": [package] * 2})
    batches = list(I._unpacker(None, 1 << 30, True)(iter([packages])))
    assert sum(b.num_rows for b in batches) == 24 and max(b.nbytes for b in batches) < 6 << 20
