"""Run a DuckDB statement over a data folder's tables and compare with Spark rows."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events",
          "scoring_requests", "model_runs"]


def duckdb_rows(data_dir: str, statement: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(statement).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return round(float(v), 6)
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    return v


def normalised(rows: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in columns) for _, r in rows.iterrows()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-6):
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert sorted(columns) == sorted(expected.columns), (columns, list(expected.columns))
    a = normalised(got, columns)
    b = normalised(expected, columns)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    for x, y in zip(a, b):
        for cx, cy, name in zip(x, y, columns):
            if isinstance(cx, float) and isinstance(cy, float):
                assert abs(cx - cy) <= float_tol * max(1.0, abs(cy)), (name, x, y)
            else:
                assert cx == cy, (name, x, y)
