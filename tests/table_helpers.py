"""Landed test tables, their DuckDB views, and comparison of results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["restaurant_master", "food_orders", "order_events"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v.replace(tzinfo=None))
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (x is None, str(type(x)), float(f"{x:.6g}") if isinstance(x, float) else (x if x is not None else 0))
        for x in row
    )


def _same_value(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, (float, int)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v) for v in rec))
    return sorted(out, key=_sort_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = con.execute(sql).df()
    for c in pdf.columns:
        if str(pdf[c].dtype).startswith("datetime64"):
            pdf[c] = pdf[c].astype("datetime64[us]")
    return list(pdf.columns), rows_of(pdf)


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """The Spark result equals the SQL result as a multiset of rows; returns the row count."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    for a, b in zip(s_rows, d_rows):
        assert len(a) == len(b) and all(_same_value(x, y) for x, y in zip(a, b)), (a, b)
    return len(s_rows)
