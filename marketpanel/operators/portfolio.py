"""The mean-variance portfolio of a backtest's stocks, fitted on the history before the backtest."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.ledger import asof_close, trading_days

MOMENTS = "run string, tics array<string>, n long, total array<double>, products array<double>"
FITTED = "run string, tics array<string>, weights array<double>, ratio double"


def best_weights(mean: np.ndarray, covariance: np.ndarray) -> np.ndarray | None:
    """Weights, none negative and with sum 1, of the highest mean return per standard deviation.

    None if no mean is positive. Up to its scale, the answer is the w >= 0 that minimises
    w'Cw / 2 - mean'w. An active set finds it: the ticker that would help most enters, and those
    that would turn negative leave (Lawson & Hanson, 1974)."""
    if not (mean > 0).any():
        return None
    scale = np.sqrt(np.where(np.diag(covariance) > 0, np.diag(covariance), 1))
    c, m = covariance / np.outer(scale, scale), mean / scale
    w, used = np.zeros(len(m)), np.zeros(len(m), bool)
    tolerance = 1e-12 * np.abs(m).max()
    for _ in range(30 * len(m)):
        slope = np.where(used, -np.inf, m - c @ w)
        if slope.max() <= tolerance:
            break
        used[slope.argmax()] = True
        while True:
            target = np.zeros(len(m))
            target[used] = np.linalg.lstsq(c[np.ix_(used, used)], m[used], rcond=None)[0]
            leaving = used & (target <= 0)
            if not leaving.any():
                break
            step = (w[leaving] / (w[leaving] - target[leaving] + 1e-300)).min()
            w = w + step * (target - w)
            used &= w > 1e-14 * w.max(initial=0)
            w[~used] = 0
        w = target
    w = w / scale
    return w / w.sum()


def daily_returns(prices: DataFrame) -> DataFrame:
    """(tic, date, ret): close / close of the ticker's previous row - 1, where both are known."""
    before = F.lag("close").over(Window.partitionBy("tic").orderBy("date"))
    ret = F.try_divide(F.col("close"), before) - 1
    return prices.select("tic", "date", ret.alias("ret")).where("ret is not null")


def history_moments(fills: DataFrame, prices: DataFrame) -> DataFrame:
    """(run, tics, n, total, products): sums of the returns, and of their products by pairs of tickers,
    over a year of dates before the run's first fill on which all its tickers have a return.

    Summed year by year, so a long history is spread over tasks."""
    tickers = fills.groupBy("run").agg(F.min("date").alias("first"), F.array_sort(F.collect_set("tic")).alias("tics"))
    asked = tickers.select("run", "first", F.explode("tics").alias("tic"))
    rows = daily_returns(prices).join(asked, "tic").where(F.col("date") < F.col("first"))
    dates = rows.groupBy("run", "date").agg(F.array_sort(F.collect_list(F.struct("tic", "ret"))).alias("found"))
    whole = dates.join(tickers.select("run", "tics"), "run").where(F.size("found") == F.size("tics")).select(
        "run", F.year("date").alias("year"), "tics", F.col("found.ret").alias("returns")
    )

    def moments(rows: pd.DataFrame) -> pd.DataFrame:
        returns = np.stack(rows["returns"])
        products = returns.T @ returns
        return pd.DataFrame({
            "run": rows["run"].iloc[:1], "tics": [rows["tics"].iloc[0]], "n": len(rows),
            "total": [returns.sum(axis=0)], "products": [products.ravel()],
        })

    return whole.groupBy("run", "year").applyInPandas(moments, MOMENTS)


def fit_portfolios(moments: DataFrame) -> DataFrame:
    """(run, tics, weights, ratio) of the runs with more history dates than tickers and a ticker with
    a positive mean return; ratio is the mean daily return per standard deviation."""

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        tics, n = rows["tics"].iloc[0], int(rows["n"].sum())
        if n <= len(tics):
            return pd.DataFrame()
        mean = np.sum(np.stack(rows["total"]), axis=0) / n
        products = np.sum(np.stack(rows["products"]), axis=0).reshape(len(tics), len(tics))
        covariance = (products - n * np.outer(mean, mean)) / (n - 1)
        weights = best_weights(mean, covariance)
        if weights is None:
            return pd.DataFrame()
        deviation = np.sqrt(max(0.0, weights @ covariance @ weights))
        ratio = weights @ mean / deviation if deviation > 0 else None
        return pd.DataFrame({"run": rows["run"].iloc[:1], "tics": [tics], "weights": [weights], "ratio": [ratio]})

    return moments.groupBy("run").applyInPandas(fit, FITTED)


def held_values(fills: DataFrame, prices: DataFrame, portfolios: DataFrame) -> DataFrame:
    """(run, step, portfolio): what each portfolio, bought for 1 at the first day's prices and then held,
    is worth on each trading day of its run."""
    weighted = portfolios.select("run", F.explode(F.arrays_zip("tics", "weights")).alias("part")).select(
        "run", F.col("part.tics").alias("tic"), F.col("part.weights").alias("weight")
    )
    cells = trading_days(fills, prices).join(weighted, "run")
    priced = cells.join(asof_close(cells, prices), ["tic", "date"], "left")
    start = priced.where("step = 0").select("run", "tic", F.col("price").alias("start_price"))
    growth = F.try_divide(F.col("price"), F.col("start_price"))
    return priced.join(start, ["run", "tic"]).groupBy("run", "step").agg(F.sum(F.col("weight") * growth).alias("portfolio"))
