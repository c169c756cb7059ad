"""Technical indicators per series (a ticker's daily rows, or a basket ticker's bars).

Conventions: rows are taken in ``order`` within ``keys``; rolling frames accept partial
windows; ``ewm(x, a)[t] = Σ_k (1-a)^k x[t-k] / Σ_k (1-a)^k`` over all rows so far.

All are window expressions and stay in the JVM; the exponentially weighted ones (MACD, RSI, DX) are
running sums over segments of a series (:func:`decayed_sums`). A series is one ticker's rows (daily) or
one basket ticker's bars (about ten a day), so it is bounded by the calendar, not by data volume.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.schemas import INDICATORS

EWM_INDICATORS = ("macd", "rsi_30", "dx_30")
CCI_CONSTANT = 0.015
#: A weight that no longer changes a double.
NEGLIGIBLE = 1e-20


def _last_n(keys: Sequence[str], order: str, n: int):
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(-(n - 1), 0)


def sma_columns(keys, order, col="close", windows=(30, 60)) -> dict:
    return {f"{col}_{n}_sma": F.avg(F.col(col)).over(_last_n(keys, order, n)) for n in windows}


def bollinger_columns(keys, order, n: int = 20, k: float = 2.0) -> dict:
    w = _last_n(keys, order, n)
    m = F.avg("close").over(w)
    s = F.stddev_samp("close").over(w)
    return {"boll_ub": m + F.lit(k) * s, "boll_lb": m - F.lit(k) * s}


def add_cci(df: DataFrame, keys, order, n: int = 30, name: str = "cci_30") -> DataFrame:
    """Adds (tp - mean) / (0.015 × mean absolute deviation about the frame's own mean); null when
    the deviation is 0. The frame is the current row and up to ``n - 1`` earlier rows, read as
    ``lag(tp, k)`` (null outside the series, skipped like a null value; a frame without values
    gives null). Sums run oldest first,
    so the result is exactly the fold over the collected frame, without collecting; the mean is
    its own projection so the deviation terms reference it instead of repeating it."""
    tp = (F.col("high") + F.col("low") + F.col("close")) / F.lit(3.0)
    w = Window.partitionBy(*keys).orderBy(order)
    lags = {f"__cci_{k}": F.lag(tp, k).over(w) for k in range(n - 1, 0, -1)}
    lags["__cci_0"] = tp
    frame = [F.col(c) for c in lags]
    zero = F.lit(0.0)
    size = sum((F.when(x.isNotNull(), F.lit(1)).otherwise(F.lit(0)) for x in frame), F.lit(0))
    total = zero
    for x in frame:
        total = total + F.coalesce(x, zero)
    out = df.withColumns(lags).withColumns({"__cci_n": size, "__cci_mean": F.try_divide(total, size)})
    dev = zero
    for x in frame:
        dev = dev + F.coalesce(F.abs(x - F.col("__cci_mean")), zero)
    out = out.withColumn("__cci_mad", F.try_divide(dev, F.col("__cci_n")))
    cci = F.when(
        F.col("__cci_mad") != 0,
        (F.col("__cci_0") - F.col("__cci_mean")) / (F.lit(CCI_CONSTANT) * F.col("__cci_mad")),
    )
    return out.withColumn(name, cci).drop(*lags, "__cci_n", "__cci_mean", "__cci_mad")


def decayed_sums(df: DataFrame, keys: Sequence[str], order: str, sums: dict[str, tuple[Column, float]]) -> DataFrame:
    """Adds ``Σ_k d^k x[t-k]`` over all rows so far, for each name of ``sums`` with its x and d.

    A series is cut into segments so long that d to that power is below what a double resolves. Within a
    segment the terms are scaled by their place, which makes the recurrence a running sum; of what came
    before, only the previous segment's end still counts. Null and NaN values add nothing."""
    whole = Window.partitionBy(*keys).orderBy(order)
    out, results = df.withColumn("__place", F.row_number().over(whole) - 1), {}
    for d in sorted({d for _, d in sums.values()}):
        length = math.ceil(math.log(NEGLIGIBLE) / math.log(d))
        at, own = F.col("__place") % length, {f"__own_{name}": x for name, (x, decay) in sums.items() if decay == d}
        segment = Window.partitionBy(*keys, "__segment").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumns({"__segment": F.floor(F.col("__place") / length), "__growth": F.pow(F.lit(d), -at)})
        out = out.withColumns({c: F.sum(F.when(~F.isnan(x), x) * F.col("__growth")).over(segment) for c, x in own.items()})
        out = out.withColumns({c: F.coalesce(c, F.lit(0.0)) / F.col("__growth") for c in own})
        before = whole.rowsBetween(Window.unboundedPreceding, -1)
        for c in own:
            end = F.last(F.when(at == length - 1, F.col(c)), ignorenulls=True).over(before)
            results[c.removeprefix("__own_")] = F.col(c) + F.coalesce(end, F.lit(0.0)) * F.pow(F.lit(d), at + 1)
    return out.withColumns(results).drop("__place", "__segment", "__growth", *(f"__own_{name}" for name in sums))


def add_ewm_indicators(df: DataFrame, keys: Sequence[str], order: str, names: Sequence[str]) -> DataFrame:
    """Adds those of macd, rsi_30 and dx_30 that ``names`` has.

    The two averages that RSI and DX compare have the same weights, so their sums are compared."""
    w = Window.partitionBy(*keys).orderBy(order)
    change = {c: F.when(F.row_number().over(w) == 1, F.col(c) - F.col(c)).otherwise(F.col(c) - F.lag(c).over(w)) for c in ("high", "low", "close")}
    out = df.withColumns({f"__d_{c}": F.nullif(v, F.lit(float("nan"))) for c, v in change.items()})
    move, up, down = F.col("__d_close"), F.col("__d_high"), -F.col("__d_low")
    one = F.when(F.col("close").isNotNull() & ~F.isnan("close"), F.lit(1.0))
    slow, zero = 1 - 1 / 30, F.lit(0.0)
    sums, results = {}, {}
    if "macd" in names:
        for n in (12, 26):
            sums |= {f"__x{n}": (F.col("close"), 1 - 2 / (n + 1)), f"__n{n}": (one, 1 - 2 / (n + 1))}
        results["macd"] = F.try_divide("__x12", "__n12") - F.try_divide("__x26", "__n26")
    if "rsi_30" in names:
        sums |= {"__gain": (F.when(move > 0, move).otherwise(zero), slow), "__loss": (F.when(move < 0, -move).otherwise(zero), slow)}
        results["rsi_30"] = F.try_divide(100.0 * F.col("__gain"), F.col("__gain") + F.col("__loss"))
    if "dx_30" in names:
        sums |= {
            "__plus": (F.when((up > down) & (up > 0), up).otherwise(zero), slow),
            "__minus": (F.when((down > up) & (down > 0), down).otherwise(zero), slow),
        }
        results["dx_30"] = F.try_divide(100.0 * F.abs(F.col("__plus") - F.col("__minus")), F.col("__plus") + F.col("__minus"))
    return decayed_sums(out, keys, order, sums).withColumns(results).drop(*sums, *(f"__d_{c}" for c in change))


def add_indicators(df: DataFrame, keys: Sequence[str], order: str, names: Sequence[str] = INDICATORS) -> DataFrame:
    """Adds the named indicators to every row, per series ``keys`` in ``order``.

    Needs ``high``, ``low`` and ``close``. An unknown name raises instead of being skipped."""
    keys = list(keys)
    unknown = [n for n in names if n not in INDICATORS]
    if unknown:
        raise ValueError(f"unknown indicators: {unknown}")
    for c in ("high", "low", "close"):
        if c not in df.columns:
            raise ValueError(f"indicators need column {c!r}")
    cols: dict = {}
    if "close_30_sma" in names or "close_60_sma" in names:
        cols.update({k: v for k, v in sma_columns(keys, order).items() if k in names})
    if "boll_ub" in names or "boll_lb" in names:
        cols.update({k: v for k, v in bollinger_columns(keys, order).items() if k in names})
    out = df.withColumns(cols) if cols else df
    if "cci_30" in names:
        out = add_cci(out, keys, order)
    ewm_names = [n for n in EWM_INDICATORS if n in names]
    if ewm_names:
        out = add_ewm_indicators(out, keys, order, ewm_names)
    return out.select(*df.columns, *[n for n in INDICATORS if n in names])
