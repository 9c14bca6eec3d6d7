import datetime as dt
import io
import zipfile

import pytest

import oracle
from ratebook.plans import packages
from ratebook.sources import deliveries as D
from ratebook.sources.inbox import scan_packages


def at(hour, day=1):
    return dt.datetime(2025, 3, day, hour)


@pytest.fixture(scope="module")
def files(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as release:
        for name in ("a.srp", "packages/b.SRP", "notes.txt"):
            release.writestr(name, "x")
    rows = [  # made-up deliveries
        ("in/p/one.srp", at(1), b"one"), ("in/resend/one.srp", at(9), b"one"), ("in/retry/two.srp", at(2), b"broken"), ("in/retry", at(2), b"one"),
        ("in/p/retry.srp", at(3), b"three"), ("in/p/X_REL_1.srp", at(4, 2), buffer.getvalue()), ("in/p/Y_REL_2.srp", at(5, 2), b"no archive"), ("in/p/none.srp", at(6, 2), None),
    ]
    rows = [(p, p.split("/")[-1], t, c) for p, t, c in rows]
    return scan_packages(spark.createDataFrame(rows, "path string, file_name string, arrived_at timestamp_ntz, content binary")).cache()


@pytest.fixture(scope="module")
def log(spark):
    rows = [
        (1, "archived", "in/p/one.srp", at(2)), (2, "quarantined", "in/p/one.srp", at(3)), (3, "archived", "in/p/X_REL_1.srp", at(5, 2)),
        (4, "archived", "in/p/X_REL_1.srp!a.srp", at(5, 2)), (5, "started", "in/retry/two.srp", at(3)), (6, "archived", "IN/retry/two.srp", at(3)),
        (7, "archived", None, at(3)), (8, "quarantined", "in/resend/one.srp", at(10)), (9, "archived", "in/resend/one.srp", at(10)),
    ]
    return spark.createDataFrame(rows, "log_id long, outcome string, package_id string, logged_at timestamp_ntz")


def test_equal_and_resent_contents(files):
    got = sorted((r.deliveries, r.resent, r.first_arrived, r.last_arrived, r.paths) for r in D.duplicate_deliveries(files).collect())
    assert got == [(1, 1, at(2), at(2), ["in/retry/two.srp"]), (2, 1, at(1), at(9), ["in/p/one.srp", "in/resend/one.srp"])]


def test_packages_without_a_record(files, log):
    got = {tuple(r) for r in D.archive_reconcile(files, log).collect()}
    assert got == {("in/retry/two.srp", None, at(2)), ("in/p/retry.srp", None, at(3)), ("in/p/X_REL_1.srp!packages/b.SRP", "in/p/X_REL_1.srp", at(4, 2)),
                   ("in/p/Y_REL_2.srp", None, at(5, 2)), ("in/p/none.srp", None, at(6, 2))}


def test_days_add_up(spark, files, log):
    marks = spark.createDataFrame([("in/p/one.srp.version_processed",), ("in/p/gone.srp.version_processed",), (None,)], "marker_path string")
    got = {r.arrival_day.day: tuple(r)[1:] for r in D.daily_deliveries(files, log, marks).collect()}
    assert got == {1: (4, 1, 1, 2, 1, 3, 3600), 2: (4, 1, 0, 3, 0, 1, 3600)}


def test_duplicate_deliveries_match_reference_sql(spark, sf001):
    assert oracle.diff(packages.duplicate_deliveries(spark, sf001), oracle.duck(sf001), packages.DUPLICATE_DELIVERIES_SQL) == []
