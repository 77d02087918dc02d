"""Comparison of Spark results with reference statements run in DuckDB.

Rows are compared as Python values so that null and NaN stay distinct.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

import duckdb

from candlewick.plans.reference import reference_sql
from candlewick.sources.tables import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def reference_rows(tables_dir: str, name: str) -> tuple[list[str], list[tuple]]:
    rel = duck(tables_dir).sql(reference_sql(name))
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and math.isinf(a) or isinstance(b, float) and math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def _sort_key(row: tuple, idx: Sequence[int]):
    return tuple((row[i] is None, str(row[i])) for i in idx)


def assert_same_rows(
    actual_cols: Sequence[str],
    actual: list[tuple],
    expected_cols: Sequence[str],
    expected: list[tuple],
    keys: Sequence[str],
    rel: float = 1e-9,
    abs_: float = 1e-9,
) -> None:
    assert sorted(actual_cols) == sorted(expected_cols), (list(actual_cols), list(expected_cols))
    pick = [list(actual_cols).index(c) for c in expected_cols]
    a = [tuple(_norm(r[i]) for i in pick) for r in actual]
    e = [tuple(_norm(x) for x in r) for r in expected]
    idx = [list(expected_cols).index(k) for k in keys]
    a.sort(key=lambda r: _sort_key(r, idx))
    e.sort(key=lambda r: _sort_key(r, idx))
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs reference {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ; first: spark {bad[0][0]} vs reference {bad[0][1]}"


def assert_matches_reference(df, tables_dir: str, name: str, keys: Sequence[str], **tol) -> None:
    cols, rows = reference_rows(tables_dir, name)
    assert_same_rows(df.columns, [tuple(r) for r in df.collect()], cols, rows, keys, **tol)
