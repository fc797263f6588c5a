"""Helpers for comparing Spark results with SQL statements of them run in DuckDB."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = [
    "observations", "entities", "series_catalog", "fetch_requests", "landed_payloads",
    "scenarios", "lineage_nodes", "lineage_edges", "release_vintages",
]


def data_root(name: str = "sf0.001") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PROJECT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v):
    """One comparable form per cell: None, float, bool, ISO text or list text."""
    if isinstance(v, (list, tuple, np.ndarray)):
        return str([_canon(x) for x in v])
    if isinstance(v, dict):
        return str(sorted((str(k), _canon(x)) for k, x in v.items()))
    if v is None or (not isinstance(v, str) and pd.isna(v)):
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        return float(v)
    if hasattr(v, "isoformat"):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.strftime("%Y-%m-%d %H:%M:%S.%f")
    return str(v)


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_numeric_dtype(s) and not pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(float)
            continue
        vals = s.astype(object).map(_canon)
        if vals.map(lambda x: x is None or isinstance(x, float)).all() and vals.notna().any():
            out[c] = vals.astype(float)
        else:
            out[c] = vals.astype(object)
    return out


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys=None,
                        rtol: float = 1e-6, atol: float = 1e-8) -> None:
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    want = want[list(got.columns)]
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    g, w = _norm(got), _norm(want)
    order = list(keys) if keys else list(g.columns)
    def sort_key(df):
        k = df[order].copy()
        for c in order:
            if k[c].dtype == float:
                k[c] = k[c].round(6)
        return k.astype(str)
    gi = sort_key(g).sort_values(order).index
    wi = sort_key(w).sort_values(order).index
    g = g.loc[gi].reset_index(drop=True)
    w = w.loc[wi].reset_index(drop=True)
    for c in g.columns:
        a, b = g[c], w[c]
        if a.dtype == float and b.dtype == float:
            ok = np.isclose(a.to_numpy(), b.to_numpy(), rtol=rtol, atol=atol, equal_nan=True)
        else:
            ok = (a.astype(str) == b.astype(str)).to_numpy()
        if not ok.all():
            bad = np.where(~ok)[0][:5]
            raise AssertionError(
                f"column {c} differs in {int((~ok).sum())} rows, e.g.\n"
                f"{g.loc[bad].to_string()}\nvs\n{w.loc[bad].to_string()}")


def check_against_sql(df, sql: str, root: str, keys=None, **tol) -> None:
    got = df.toPandas()
    want = duck(root).execute(sql).df()
    assert_frames_match(got, want, keys, **tol)
