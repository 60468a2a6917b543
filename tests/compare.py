"""Comparing a Spark result with a DuckDB reference result."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["product_reviews", "products", "rated_lines", "review_csv_files", "model_weights"]


def duckdb_result(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def normalize(df: pd.DataFrame, digits: int = 6) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        s = out[col]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(s):
            out[col] = s.round(digits)
        elif pd.api.types.is_integer_dtype(s) or str(s.dtype).startswith(("Int", "UInt")):
            out[col] = s.astype("Float64").round(0)
        else:
            out[col] = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else
                             (v.isoformat() if hasattr(v, "isoformat") else v))
    out = out.astype(object).where(out.notna(), None)
    keys = list(out.columns)
    return out.sort_values(keys, key=lambda c: c.map(lambda v: (v is None, str(v)))).reset_index(drop=True)


def differences(spark_df: pd.DataFrame, sql_df: pd.DataFrame) -> str | None:
    """None when equal (same columns, same rows as a multiset), else a description."""
    if list(spark_df.columns) != list(sql_df.columns):
        return f"columns differ: {list(spark_df.columns)} vs {list(sql_df.columns)}"
    a, b = normalize(spark_df), normalize(sql_df)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col], b[col])):
            if x is None and y is None:
                continue
            if isinstance(x, float) and isinstance(y, float) and abs(x - y) <= 1e-6 * max(1.0, abs(y)):
                continue
            if x != y:
                return f"column {col} row {i}: {x!r} vs {y!r}"
    return None
