"""Comparison of a Spark result with restating SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["train_days", "test_days", "search_trials", "feature_dictionary"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    res = duck(root).sql(sql)
    table = res.arrow() if hasattr(res, "arrow") else res.to_arrow_table()
    if hasattr(table, "read_all"):
        table = table.read_all()
    return table.to_pandas()


def _norm(v):
    if isinstance(v, np.ndarray) and v.ndim == 0:
        v = v.item()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp, dt.date, np.datetime64)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, np.generic):
        return v.item()
    return v


def _close(a, b, rtol: float, atol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return bool(np.isclose(a, b, rtol=rtol, atol=atol))
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str],
                        rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Same columns, same keys, values equal (numbers within tolerance, NULL equal to NULL)."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if key:
        got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
        want = want.sort_values(key, kind="mergesort").reset_index(drop=True)
        for k in key:
            g = got[k].map(_norm).tolist()
            w = want[k].map(_norm).tolist()
            assert [str(x) for x in g] == [str(x) for x in w], f"keys differ in {k}"
    for c in got.columns:
        g, w = got[c], want[c]
        if pd.api.types.is_numeric_dtype(g) and pd.api.types.is_numeric_dtype(w) \
                and not pd.api.types.is_bool_dtype(g):
            ga = g.to_numpy(dtype="float64", na_value=np.nan)
            wa = w.to_numpy(dtype="float64", na_value=np.nan)
            gn, wn = np.isnan(ga), np.isnan(wa)
            bad = np.flatnonzero(gn != wn)
            assert bad.size == 0, f"{c}: NULL differs at rows {bad[:5]}: {ga[bad[:5]]} vs {wa[bad[:5]]}"
            ok = np.isclose(ga[~gn], wa[~wn], rtol=rtol, atol=atol)
            bad = np.flatnonzero(~ok)
            assert bad.size == 0, (f"{c}: {bad.size} values differ, e.g. "
                                   f"{ga[~gn][bad[:3]]} vs {wa[~wn][bad[:3]]}")
        else:
            for i, (a, b) in enumerate(zip(map(_norm, g), map(_norm, w))):
                assert _close(a, b, rtol, atol), f"{c}: row {i}: {a!r} vs {b!r}"


def spark_pdf(df) -> pd.DataFrame:
    """Collect a small Spark result to pandas through Arrow."""
    return df.toPandas()
