"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

PROJECT_TABLES = ("venues", "assets", "feed_files", "price_lines", "interest_lines")


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    """Run ``sql`` with each landing table registered as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    """A comparable plain value: None for NULL/NaN/NaT, ISO text for dates and times."""
    if value is None:
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, float):
        return value
    if isinstance(value, (pd.Timestamp, datetime.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        if ts == ts.normalize():
            return ts.date().isoformat()
        return ts.isoformat(sep=" ")
    if isinstance(value, datetime.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return value.item()
    return value


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, columns, keys, rel=1e-9):
    """Assert both results hold the same rows, keyed by ``keys``."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(columns), (list(got.columns), list(columns))
    g = rows_of(got, columns)
    e = rows_of(expected, columns)
    assert len(g) == len(e), f"row count differs: spark {len(g)} vs expected {len(e)}"
    idx = [list(columns).index(k) for k in keys]

    def key(r):
        return tuple((v is None, str(v)) for v in (r[i] for i in idx))

    g.sort(key=key)
    e.sort(key=key)
    for a, b in zip(g, e):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row differs: spark {a} vs expected {b}"
