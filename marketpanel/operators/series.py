"""Smoothed price series and the four price-variant datasets built from them.

Each variant replaces a ticker's close by a statistic of its *previous* closes (the current row
excluded), so a model trained on a variant never sees the bar it trades on.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

VARIANTS = ("min", "max", "mean", "ema")


def _frame(keys: Sequence[str], order: str, w: int, shift: bool):
    base = Window.partitionBy(*keys).orderBy(order)
    return base.rowsBetween(-w, -1) if shift else base.rowsBetween(-(w - 1), 0)


def rolling_min(df: DataFrame, keys, order: str, col: str = "close", w: int = 6, shift: bool = True):
    """Minimum of up to ``w`` rows; with ``shift`` the frame ends at the previous row."""
    return F.min(F.col(col)).over(_frame(keys, order, w, shift))


def rolling_max(df: DataFrame, keys, order: str, col: str = "close", w: int = 6, shift: bool = True):
    return F.max(F.col(col)).over(_frame(keys, order, w, shift))


def rolling_mean(df: DataFrame, keys, order: str, col: str = "close", w: int = 6, shift: bool = True):
    return F.avg(F.col(col)).over(_frame(keys, order, w, shift))


def recursive_ema(values: np.ndarray, beta: float) -> np.ndarray:
    """e[0] = x[0]; e[t] = (1 - beta) e[t-1] + beta x[t]."""
    return pd.Series(values).ewm(alpha=beta, adjust=False).mean().to_numpy()


def add_ema(df: DataFrame, keys: Sequence[str], order: str, col: str = "close", out: str = "close_ema",
            beta: float = 2 / 7, shift: bool = True) -> DataFrame:
    """Adds the recursive average of ``col`` per series (lagged one row with ``shift``).

    The recursion runs in one Arrow-batched pandas pass per series; the lag is a window
    expression afterwards, on the partitioning the pass already produced."""
    keys = list(keys)
    raw = f"__{out}_raw"
    schema = StructType(list(df.schema.fields) + [StructField(raw, DoubleType(), True)])

    def per_series(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        pdf[raw] = recursive_ema(pdf[col].to_numpy(dtype="float64"), beta)
        return pdf[[f.name for f in schema.fields]]

    staged = df.groupBy(*keys).applyInPandas(per_series, schema)
    if shift:
        value = F.lag(F.col(raw)).over(Window.partitionBy(*keys).orderBy(order))
    else:
        value = F.col(raw)
    return staged.withColumn(out, value).drop(raw)


def smoothed_closes(daily: DataFrame, keys=("tic",), order: str = "date", window: int = 6,
                    beta: float = 2 / 7, shift: bool = True) -> DataFrame:
    """Adds close_min, close_max, close_mean and close_ema to every row."""
    keys = list(keys)
    with_frames = daily.withColumns({
        "close_min": rolling_min(daily, keys, order, w=window, shift=shift),
        "close_max": rolling_max(daily, keys, order, w=window, shift=shift),
        "close_mean": rolling_mean(daily, keys, order, w=window, shift=shift),
    })
    return add_ema(with_frames, keys, order, beta=beta, shift=shift)


def price_variants(daily: DataFrame, keys=("tic",), order: str = "date", window: int = 6,
                   beta: float = 2 / 7, shift: bool = True) -> DataFrame:
    """``variant`` and the columns of ``daily`` for the four variants: close replaced by the smoothed
    value, all else copied; rows whose new close is null are dropped. One pass computes all four
    columns, then an unpivot fans them out."""
    smooth = smoothed_closes(daily, keys, order, window, beta, shift)
    cols = {f"close_{v}": v for v in VARIANTS}
    copied = [c for c in daily.columns if c != "close"]
    long = smooth.drop("close").unpivot(copied, list(cols), "__variant", "close")
    return long.where(F.col("close").isNotNull()).select(
        F.regexp_replace(F.col("__variant"), "^close_", "").alias("variant"), *daily.columns
    )
