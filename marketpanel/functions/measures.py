"""Per-minute derived measures of a cleaned panel."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRESSURE_EPS = 0.00001


def vol_price(vwap: Column, volume: Column) -> Column:
    return vwap * volume


def tick_size(volume: Column, trade_count: Column) -> Column:
    """Mean trade size; null when there were no trades."""
    return F.when(trade_count != 0, volume / trade_count)


def dollar_vol(close: Column, volume: Column) -> Column:
    return close * volume


def minute_return(close: Column, open_: Column) -> Column:
    """close / open - 1; null when open is 0."""
    return F.when(open_ != 0, close / open_ - 1)


def price_pressure(open_: Column, high: Column, low: Column, close: Column) -> Column:
    return (close - open_) / (high - low + F.lit(PRESSURE_EPS))


def measure_columns() -> dict[str, Column]:
    o, h, l, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    v, n, w = F.col("volume"), F.col("trade_count"), F.col("vwap")
    return {
        "vol_price": vol_price(w, v),
        "tick_size": tick_size(v, n),
        "dollar_vol": dollar_vol(c, v),
        "ret": minute_return(c, o),
        "price_pressure": price_pressure(o, h, l, c),
    }
