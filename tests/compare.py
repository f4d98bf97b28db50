"""Compare a Spark report with a DuckDB statement of the same result."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["messages", "inbox", "classes", "students", "student_json", "price_lines"]


def duckdb_rows(sql: str, tables_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [dict(zip(cols, r)) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, sql: str, tables_dir: str, keys: list[str], tol: float = 1e-9):
    cols, expected = duckdb_rows(sql, tables_dir)
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    assert set(spark_df.columns) == set(cols), (spark_df.columns, cols)
    assert len(got) == len(expected), (len(got), len(expected))

    def key(r):
        return tuple((r[k] is None, _norm(r[k])) for k in keys)

    got.sort(key=key)
    expected.sort(key=key)
    bad = []
    for g, e in zip(got, expected):
        for c in cols:
            if not _close(g[c], e[c], tol):
                bad.append((c, {k: g[k] for k in keys}, g[c], e[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
