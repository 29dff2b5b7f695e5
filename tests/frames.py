"""Helpers to compare Spark results with DuckDB results and with hand-built expectations."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("actions", "shoppers", "products", "product_comments", "action_csv_lines", "shopper_csv_bytes")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm(value):
    if isinstance(value, (list, np.ndarray)):
        return tuple(_norm(pd.Timestamp(x) if isinstance(x, (np.datetime64, dt.date)) else x) for x in value)
    if value is None or (not isinstance(value, (list, tuple, dict)) and pd.isna(value)):
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if hasattr(value, "item"):
        return _norm(value.item())
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    return value


def _sort_key(row):
    key = []
    for x in row:
        if x is None:
            key.append((1, 0, 0.0, ""))
        elif isinstance(x, (int, float)) and not isinstance(x, bool):
            key.append((0, 0, float(x), ""))
        else:
            key.append((0, 1, 0.0, str(x)))
    return key


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def assert_same_rows(spark_df, expected: pd.DataFrame, check_columns: bool = True) -> None:
    got = spark_df.toPandas()
    if check_columns:
        assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert (x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6)), (a, b)
            else:
                assert x == y, (a, b)
