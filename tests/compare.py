"""Comparing Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import math
from datetime import date, datetime

import duckdb

from wreckon.sources.tables import TABLE_NAMES, table_path


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(root, name)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v.asDict(recursive=False).values())
    return v


def _coarse(v):
    if isinstance(v, float):
        return f"{v:.5g}"
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(_coarse(x))) for x in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql: str) -> int:
    """Spark's result equals the SQL result as a multiset of rows (floats to 1e-9)."""
    rel = con.sql(sql)
    assert list(spark_df.columns) == list(rel.columns), (spark_df.columns, rel.columns)
    got = normalized_rows(spark_df.collect())
    want = normalized_rows(rel.fetchall())
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    if len(got) != len(want) or bad:
        raise AssertionError(f"{len(got)} vs {len(want)} rows; first differences (got, want): {bad[:4]}")
    return len(got)
