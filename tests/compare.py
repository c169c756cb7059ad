"""Compare a Spark result with a DuckDB statement of the same result over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "minute_bars", "basket_requests", "basket_members", "daily_bars", "market_series", "run_equity",
    "train_progress", "switch_curves", "switch_actions", "switch_holdings", "trade_fills",
)


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(s.dtype):
            s = s.astype("datetime64[us]").astype(str).where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s.dtype) or pd.api.types.is_float_dtype(s.dtype) or pd.api.types.is_integer_dtype(s.dtype):
            s = s.astype("float64")
        else:
            s = s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
        out[c] = s
    return out


def compare_frames(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-6) -> list[str]:
    """Differences between two results taken as multisets of rows; empty when they agree."""
    problems = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} vs {len(expected)}")
        return problems
    a, e = _normalize(actual), _normalize(expected)
    text_cols = [c for c in a.columns if a[c].dtype == object]
    num_cols = [c for c in a.columns if c not in text_cols]
    order = text_cols + num_cols
    a = a.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    e = e.sort_values(order, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in text_cols:
        bad = ~((a[c] == e[c]) | (a[c].isna() & e[c].isna()))
        if bad.any():
            i = int(np.flatnonzero(bad.to_numpy())[0])
            problems.append(f"{c}: {int(bad.sum())} rows differ, first {a.loc[i].to_dict()} vs {e.loc[i].to_dict()}")
    for c in num_cols:
        x, y = a[c].to_numpy(), e[c].to_numpy()
        ok = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
        if not ok.all():
            i = int(np.flatnonzero(~ok)[0])
            problems.append(f"{c}: {int((~ok).sum())} rows differ, first {a.loc[i].to_dict()} vs {e.loc[i].to_dict()}")
    return problems
