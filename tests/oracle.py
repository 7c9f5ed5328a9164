"""Comparing a Spark job with its reference SQL run by DuckDB."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("ticks", "feed_lines", "stored_bars", "bar_snapshot", "tick_archive")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with the tables of ``root`` as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    return con.execute(sql).fetch_df()


def _normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = df[columns].copy()
    for c in columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s) and hasattr(s.dropna().iloc[0] if s.notna().any() else None, "year"):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def same_rows(spark_df, expected: pd.DataFrame, rtol: float = 0) -> tuple[bool, str]:
    """True when the Spark result and ``expected`` hold the same multiset of
    rows (NaN equals NaN, null equals null), whatever their order.  ``rtol`` is
    for sums of doubles, whose last digits depend on the order of adding."""
    got = spark_df.toPandas()
    columns = list(spark_df.columns)
    if list(expected.columns) != columns:
        return False, f"columns differ: {list(expected.columns)} vs {columns}"
    if len(got) != len(expected):
        return False, f"row counts differ: spark {len(got)} vs sql {len(expected)}"
    a = _normalise(got, columns)
    b = _normalise(expected, columns)
    key = [c for c in columns]
    a = a.sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)
    b = b.sort_values(key, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in columns:
        x, y = a[c], b[c]
        both_null = x.isna() & y.isna()
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            eq = np.isclose(x.astype(float), y.astype(float), rtol=rtol, atol=0, equal_nan=True)
            eq = eq | both_null.to_numpy()
        else:
            eq = (x == y).to_numpy() | both_null.to_numpy()
        if not eq.all():
            i = int(np.argmin(eq))
            return False, f"column {c} differs at row {i}: spark {a.iloc[i].to_dict()} sql {b.iloc[i].to_dict()}"
    return True, "ok"
