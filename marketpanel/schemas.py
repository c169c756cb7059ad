"""Declared schemas of the landed tables. Every reader passes one of these, so a
scan never infers types and column pruning reaches the file format."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


D, S, L, I = DoubleType(), StringType(), LongType(), IntegerType()

PRICE_COLUMNS = ("open", "high", "low", "close", "volume", "trade_count", "vwap")

MINUTE_BARS = _schema(
    ("basket", S), ("chunk_start", DateType()), ("chunk_end", DateType()),
    ("fetched_at", TimestampType()), ("symbol", S), ("timestamp", TimestampType()),
    ("open", D), ("high", D), ("low", D), ("close", D), ("volume", D),
    ("trade_count", D), ("vwap", D),
)

BASKET_REQUESTS = _schema(
    ("basket", S), ("kind", S), ("start_date", S), ("end_date", S),
    ("months_per_chunk", I), ("num_bars_per_day", I), ("note", S),
)

BASKET_MEMBERS = _schema(("basket", S), ("tic", S), ("position", I))

DAILY_BARS = _schema(
    ("date", DateType()), ("tic", S), ("open", D), ("high", D), ("low", D),
    ("close", D), ("adj_close", D), ("volume", D),
)

MARKET_SERIES = _schema(("series", S), ("date", DateType()), ("value", D))

RUN_EQUITY = _schema(("path", S), ("line", L), ("date", S), ("account_value", D))

TRAIN_METRICS = (
    "train_reward_mean", "train_loss", "train_value_loss",
    "train_entropy_loss", "train_approx_kl", "train_explained_variance",
)

TRAIN_PROGRESS = _schema(
    ("path", S), ("row", L), ("time_total_timesteps", L), ("time_fps", D),
    *[(m, D) for m in TRAIN_METRICS],
)

SWITCH_CURVES = _schema(
    ("ensemble_id", S), ("candidate", I), ("step", L), ("date", DateType()), ("account_value", D),
)

SWITCH_ACTIONS = _schema(
    ("ensemble_id", S), ("candidate", I), ("step", L), ("tic", S), ("action", D),
)

SWITCH_HOLDINGS = _schema(("ensemble_id", S), ("step", L), ("tic", S), ("shares", D))

TRADE_FILLS = _schema(("run", S), ("step", L), ("date", DateType()), ("tic", S), ("shares", D))

TABLES: dict[str, StructType] = {
    "minute_bars": MINUTE_BARS,
    "basket_requests": BASKET_REQUESTS,
    "basket_members": BASKET_MEMBERS,
    "daily_bars": DAILY_BARS,
    "market_series": MARKET_SERIES,
    "run_equity": RUN_EQUITY,
    "train_progress": TRAIN_PROGRESS,
    "switch_curves": SWITCH_CURVES,
    "switch_actions": SWITCH_ACTIONS,
    "switch_holdings": SWITCH_HOLDINGS,
    "trade_fills": TRADE_FILLS,
}

INDICATORS = (
    "macd", "boll_ub", "boll_lb", "rsi_30", "cci_30", "dx_30", "close_30_sma", "close_60_sma",
)

DAILY_PANEL_COLUMNS = (
    "basket", "date", "tic", "close", "high", "low", "open", "volume", "day",
    *INDICATORS, "vix", "turbulence",
)
