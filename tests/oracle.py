"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "inbox_files", "staged_members", "policies", "policy_items", "rate_factors", "processed_marks", "manifest_lines", "archive_log",
]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) and isinstance(b, float):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)))
        except (TypeError, ValueError):
            return False
    return a == b


def diff(spark_df, con, sql: str, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between the two results as readable lines; empty when equal."""
    cols = spark_df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()), key=_key)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    idx = [names.index(c) for c in cols]
    want = sorted((tuple(_norm(r[i]) for i in idx) for r in rows), key=_key)
    out = []
    if len(got) != len(want):
        out.append(f"row count {len(got)} != {len(want)}")
    for g, w in zip(got, want):
        if not _close(g, w, rel):
            out.append(f"spark {g}\n  sql {w}")
            if len(out) >= limit:
                break
    return out
