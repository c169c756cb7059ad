"""Market turbulence: the squared Mahalanobis distance of a date's ticker returns from the mean
and covariance of the previous ``lookback`` dates (Kritzman & Li, 2010).

Each universe's dates are numbered and cut into blocks of ``lookback`` dates. A block needs its
own dates plus the ``lookback`` dates before it, so every return row is copied into at most two
blocks; each block is solved in one Arrow-batched pandas task, and blocks run in parallel. A task holds 2 × lookback dates × tickers returns, independent of history length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

LOOKBACK = 252
RELATIVE_CUTOFF = 1e-15  # variances below this share of the largest count as zero


def date_index(rows: DataFrame, by: str = "basket") -> DataFrame:
    """(by, date, i): the universe's distinct dates numbered from 0."""
    dates = rows.select(by, "date").distinct()
    return dates.withColumn("i", (F.row_number().over(Window.partitionBy(by).orderBy("date")) - 1).cast("long"))


def ticker_returns(rows: DataFrame, by: str = "basket") -> DataFrame:
    """(by, i, date, tic, ret): close_i / close_(i-1) - 1 over the universe's date index, only
    where the ticker has both closes."""
    idx = date_index(rows, by)
    closes = rows.select(by, "date", "tic", "close").join(idx, [by, "date"])
    prev = closes.select(by, "tic", (F.col("i") + 1).alias("i"), F.col("close").alias("__prev"))
    return closes.join(prev, [by, "tic", "i"]).select(
        by, "i", "date", "tic",
        F.try_divide(F.col("close"), F.when(F.col("__prev") != 0, F.col("__prev"))).alias("ret"),
    ).where(F.col("ret").isNotNull()).withColumn("ret", F.col("ret") - 1)


def squared_distance(centred: np.ndarray, diff: np.ndarray) -> float:
    """diff' Σ⁺ diff for the sample covariance Σ of the ``centred`` history (dates × tickers).

    Taken from the singular values of the history itself: Σ (tickers × tickers) is never formed, so
    the work is linear in tickers once they outnumber the dates."""
    _, s, directions = np.linalg.svd(centred, full_matrices=False)
    keep = s * s > RELATIVE_CUTOFF * s[0] * s[0]
    return float((len(centred) - 1) * np.sum((directions[keep] @ diff / s[keep]) ** 2))


def _solve_block(pdf: pd.DataFrame, by: str, lookback: int, out_cols: list[str]) -> pd.DataFrame:
    block = int(pdf["__block"].iloc[0])
    first, last = block * lookback, (block + 1) * lookback - 1
    wide = pdf.pivot_table(index="i", columns="tic", values="ret", aggfunc="first")
    dates = pdf.drop_duplicates("i").set_index("i")["date"]
    lo = max(first - lookback, 0)
    index = np.arange(lo, last + 1)
    wide = wide.reindex(index)
    mat = wide.to_numpy(dtype="float64")
    key = pdf[by].iloc[0]
    out = []
    for row, i in enumerate(index):
        if i < first or i not in dates.index:
            continue
        value = 0.0
        if i >= lookback + 1 and row >= lookback:
            hist = mat[row - lookback: row]
            today = mat[row]
            cols = ~np.isnan(today) & ~np.isnan(hist).any(axis=0)
            if cols.any():
                h = hist[:, cols]
                mu = h.mean(axis=0)
                value = squared_distance(h - mu, today[cols] - mu)
        out.append((key, dates.loc[i], value))
    return pd.DataFrame(out, columns=out_cols)


def turbulence(rows: DataFrame, by: str = "basket", lookback: int = LOOKBACK) -> DataFrame:
    """(by, date, turbulence) for every date of each universe in ``rows`` (by, date, tic, close,
    one row per key). Dates with index below lookback + 1, or with no ticker whose returns
    cover the lookback, get 0."""
    idx = date_index(rows, by)
    rets = ticker_returns(rows, by)
    # each return row serves its own block and, as history, the next one
    own = F.floor(F.col("i") / lookback).cast("long")
    copies = rets.withColumn("__block", F.explode(F.array(own, own + 1)))
    # blocks that contain dates must exist even when they have no returns
    anchors = idx.select(
        by, F.col("i"), "date", F.lit(None).cast("string").alias("tic"), F.lit(None).cast("double").alias("ret"),
        F.floor(F.col("i") / lookback).cast("long").alias("__block"),
    )
    staged = copies.select(by, "i", "date", "tic", "ret", "__block").unionByName(anchors)
    schema = StructType([
        StructField(by, StringType(), True), StructField("date", DateType(), True),
        StructField("turbulence", DoubleType(), True),
    ])
    names = [f.name for f in schema.fields]

    def per_block(pdf: pd.DataFrame) -> pd.DataFrame:
        dates_only = pdf[pdf["tic"].isna()]
        known = pdf[pdf["tic"].notna()]
        block = int(pdf["__block"].iloc[0])
        first, last = block * lookback, (block + 1) * lookback - 1
        mine = dates_only[(dates_only["i"] >= first) & (dates_only["i"] <= last)]
        if mine.empty:
            return pd.DataFrame(columns=names)
        if known.empty:
            return pd.DataFrame({by: mine[by].to_numpy(), "date": mine["date"].to_numpy(), "turbulence": 0.0})
        solved = _solve_block(pd.concat([known, mine]), by, lookback, names)
        return solved

    return staged.groupBy(by, "__block").applyInPandas(per_block, schema)

