"""Helpers to compare a Spark result with an expected pandas frame."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "candle_snapshots",
    "price_responses",
    "index_responses",
    "coin_responses",
    "feature_rows",
    "prediction_log",
    "training_runs",
    "metric_points",
)


def run_duckdb(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _seq_items(v):
    if v is None or (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)):
        return None
    return tuple(float(np.float32(x)) if isinstance(x, (float, np.floating)) else x for x in v)


def _map_items(v):
    if v is None:
        return None
    if set(v) == {"key", "value"} and isinstance(v["key"], (list, np.ndarray)):
        v = dict(zip(v["key"], v["value"]))
    return tuple(sorted((k, round(float(x), 9) if isinstance(x, float) else x) for k, x in v.items()))


def _normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year"):
            s = pd.to_datetime(s).astype("datetime64[us]").astype("int64")
        elif pd.api.types.is_float_dtype(s):
            s = s.astype("float64")
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], (list, np.ndarray)):
            s = s.map(_seq_items)
        elif s.dtype == object and len(s.dropna()) and isinstance(s.dropna().iloc[0], dict):
            s = s.map(_map_items)
        out[c] = s
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns and the same multiset of rows, floats within ``rel``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    if len(actual) == 0:
        return
    cols = list(actual.columns)
    a = _normalise(actual, cols)
    e = _normalise(expected, cols)
    float_cols = [c for c in cols if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c])]
    key_cols = [c for c in cols if c not in float_cols]

    def sort(df):
        tmp = df.copy()
        for c in float_cols:
            tmp[c] = pd.to_numeric(tmp[c], errors="coerce").astype("float64")
        order = key_cols + float_cols
        tmp["_k"] = tmp[order].astype(str).agg("|".join, axis=1) if key_cols else 0
        return tmp.sort_values(["_k", *float_cols], na_position="first").drop(columns="_k").reset_index(drop=True)

    a, e = sort(a), sort(e)
    for c in key_cols:
        left = a[c].astype(str).tolist()
        right = e[c].astype(str).tolist()
        assert left == right, f"column {c} differs"
    for c in float_cols:
        x = a[c].to_numpy(dtype="float64")
        y = e[c].to_numpy(dtype="float64")
        assert np.array_equal(np.isnan(x), np.isnan(y)), f"nulls differ in {c}"
        m = ~np.isnan(x)
        assert np.allclose(x[m], y[m], rtol=rel, atol=1e-12), f"values differ in {c}"
