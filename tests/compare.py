"""Compare a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def _connect(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    return _connect(folder).execute(sql).df()


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows, with null and NaN kept apart (via Arrow)."""
    table = _connect(folder).execute(sql).to_arrow_table()
    return table.column_names, [tuple(r.values()) for r in table.to_pylist()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def _sorted(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def assert_same(spark_df, folder: str, sql: str, columns: list[str] | None = None) -> int:
    """Compare as multisets of rows; null and NaN are different values."""
    got_table = spark_df.toArrow()
    columns = columns or list(got_table.column_names)
    want_cols, want_records = duckdb_rows(folder, sql)
    assert set(want_cols) >= set(columns), (want_cols, columns)
    idx = [want_cols.index(c) for c in columns]
    a = _sorted(tuple(r[c] for c in columns) for r in got_table.to_pylist())
    b = _sorted(tuple(rec[i] for i in idx) for rec in want_records)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: spark {x} vs sql {y}"
    return len(a)
