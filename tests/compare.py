"""Compare a Spark result with DuckDB SQL over the same stored tables."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_rows(sql: str, base_dir: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(base_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _close(a, b, rel, abs_tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return _norm(a, 9) == _norm(b, 9)


def assert_same_rows(spark_rows, sql_rows, rel=1e-9, abs_tol=1e-9, digits=6):
    """Multiset equality with float tolerance; rows are matched after sorting."""
    assert len(spark_rows) == len(sql_rows), f"{len(spark_rows)} Spark rows vs {len(sql_rows)} SQL rows"
    def key(r):
        return tuple(repr(_norm(v, digits)) for v in r)

    left = sorted((tuple(r) for r in spark_rows), key=key)
    right = sorted((tuple(r) for r in sql_rows), key=key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert _close(x, y, rel, abs_tol), f"Spark row {a} differs from SQL row {b}"
