"""Daily jobs: indicators and smoothed variants of the vendor daily bars, and each daily
universe's model dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from marketpanel.operators import panel as P
from marketpanel.operators.indicators import INDICATORS, add_indicators
from marketpanel.operators.series import add_ema, price_variants, rolling_max, rolling_mean, rolling_min
from marketpanel.operators.turbulence import turbulence
from marketpanel.schemas import DAILY_BARS
from marketpanel.session import scratch_path
from marketpanel.sources.files import read_panel, stage, write_panel
from marketpanel.sources.tables import read_table

TRADE_START = "2022-09-01"
TRADE_END = "2023-02-31"
PANEL_SCHEMA = StructType(
    [StructField("date", DateType(), True), StructField("tic", StringType(), True)]
    + [StructField(c, DoubleType(), True) for c in P.PANEL_VALUES]
)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "daily_bars")


def unique_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.unique_daily(_daily(spark, tables_dir))


def _indicator_job(spark: SparkSession, tables_dir: str, names) -> DataFrame:
    rows = unique_daily(spark, tables_dir).select("tic", "date", "high", "low", "close")
    return add_indicators(rows, keys=["tic"], order="date", names=names).select("tic", "date", *names)


def macd_job(spark, tables_dir):
    return _indicator_job(spark, tables_dir, ["macd"])


def bollinger_job(spark, tables_dir):
    return _indicator_job(spark, tables_dir, ["boll_ub", "boll_lb"])


def rsi_job(spark, tables_dir):
    return _indicator_job(spark, tables_dir, ["rsi_30"])


def cci_job(spark, tables_dir):
    return _indicator_job(spark, tables_dir, ["cci_30"])


def dx_job(spark, tables_dir):
    return _indicator_job(spark, tables_dir, ["dx_30"])


def sma_job(spark, tables_dir):
    return _indicator_job(spark, tables_dir, ["close_30_sma", "close_60_sma"])


def daily_indicators_job(spark, tables_dir):
    return _indicator_job(spark, tables_dir, list(INDICATORS))


def _rolling_close(spark, tables_dir, name: str, series) -> DataFrame:
    rows = unique_daily(spark, tables_dir)
    return rows.select("tic", "date", series(rows, ["tic"], "date").alias(name))


def rolling_close_min_job(spark, tables_dir):
    return _rolling_close(spark, tables_dir, "close_min", rolling_min)


def rolling_close_max_job(spark, tables_dir):
    return _rolling_close(spark, tables_dir, "close_max", rolling_max)


def rolling_close_mean_job(spark, tables_dir):
    return _rolling_close(spark, tables_dir, "close_mean", rolling_mean)


def ema_close_job(spark, tables_dir):
    rows = unique_daily(spark, tables_dir).select("tic", "date", "close")
    return add_ema(rows, ["tic"], "date").select("tic", "date", "close_ema")


def price_variant_datasets_job(spark, tables_dir, out: str | None = None) -> DataFrame:
    """The four variants, written as one CSV dataset per variant in (date, tic) order."""
    rows = unique_daily(spark, tables_dir).select("tic", "date", "open", "high", "low", "close", "volume")
    variants = stage(price_variants(rows), spark, "price-variants")
    write_panel(variants, out or scratch_path(spark, "price-variants-csv"), keys=["date", "tic"], partition_by=["variant"])
    return variants


def dataset_profile_job(spark, tables_dir):
    return P.dataset_profile(_daily(spark, tables_dir))


def panel_head_tail_job(spark, tables_dir):
    return P.head_tail(unique_daily(spark, tables_dir))


def _universe(spark, tables_dir, dedup: bool = True) -> DataFrame:
    return P.universe_rows(
        _daily(spark, tables_dir),
        read_table(spark, tables_dir, "basket_requests"),
        read_table(spark, tables_dir, "basket_members"),
        dedup=dedup,
    )


def read_daily_bars_job(spark, tables_dir):
    return _universe(spark, tables_dir, dedup=False).select("basket", *DAILY_BARS.names)


def turbulence_job(spark, tables_dir):
    rows = _universe(spark, tables_dir).select("basket", "date", "tic", "close")
    return turbulence(rows, by="basket")


def attach_vix_job(spark, tables_dir):
    rows = _universe(spark, tables_dir).select("basket", "date", "tic")
    market = read_table(spark, tables_dir, "market_series")
    return P.attach_market_series(rows, market, "vix").select("basket", "date", "tic", "vix")


def densify_daily_panel_job(spark, tables_dir):
    return P.densify_daily_panel(_universe(spark, tables_dir))


def daily_panel_frame(spark, tables_dir) -> DataFrame:
    return P.daily_panel_dataset(_universe(spark, tables_dir), read_table(spark, tables_dir, "market_series"))


def daily_panel_dataset_job(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Build, write one CSV dataset per universe (header, (date, tic) order, ISO dates) and
    return the written rows."""
    dataset = stage(daily_panel_frame(spark, tables_dir), spark, "daily-panel")
    write_panel(dataset, out or scratch_path(spark, "daily-panel-csv"), keys=["date", "tic"], partition_by=["basket"])
    return dataset


def panel_csv_round_trip_job(spark, tables_dir, out: str | None = None) -> DataFrame:
    path = out or scratch_path(spark, "daily-panel-csv")
    dataset = daily_panel_frame(spark, tables_dir)
    write_panel(dataset, path, keys=["date", "tic"], partition_by=["basket"])
    back = read_panel(spark, path, PANEL_SCHEMA, partition_columns=[StructField("basket", StringType(), True)])
    return back.select("basket", "date", "tic", *P.PANEL_VALUES)


def panel_variant_datasets_job(spark, tables_dir, out: str | None = None) -> DataFrame:
    """The finished panel of each universe in four variants of its close, zero rows included,
    written as one CSV dataset per universe and variant in (date, tic) order."""
    panel = daily_panel_frame(spark, tables_dir)
    variants = stage(price_variants(panel, keys=["basket", "tic"]), spark, "panel-variants")
    path = out or scratch_path(spark, "panel-variants-csv")
    write_panel(variants, path, keys=["date", "tic"], partition_by=["basket", "variant"])
    return variants


def train_test_split_job(spark, tables_dir, start: str = TRADE_START, end: str = TRADE_END):
    """The trading slice of each universe's panel; only prices are needed, so no feature is built."""
    prices = P.densify_daily_panel(_universe(spark, tables_dir))
    return P.date_split(prices, start, end).select("basket", "step", "date", "tic", "close")


def wide_panel_export_job(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Export each universe's rows as a date × (field, ticker) matrix, then read it back long."""
    wide = P.to_wide(P.densify_daily_panel(_universe(spark, tables_dir)), P.PRICE_FIELDS)
    path = out or scratch_path(spark, "wide-panel")
    wide.write.mode("overwrite").parquet(path)
    back = spark.read.schema(wide.schema).parquet(path)
    return P.to_long(back, P.PRICE_FIELDS).select("basket", "date", "tic", *P.PRICE_FIELDS)
