"""Requests and their ticker lists.

A *basket* is one request: a minute basket (kind ``minute``) is cut into dollar bars, a daily
universe (kind ``daily``) becomes a daily model dataset. Members are typed by hand, so tickers
are trimmed and upper-cased and each counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BARS_PER_DAY = 10


def normalized_members(members: DataFrame) -> DataFrame:
    """(basket, tic) with tic trimmed and upper-cased, each pair once; blanks dropped."""
    tic = F.upper(F.trim(F.col("tic")))
    return (
        members.select("basket", tic.alias("tic"))
        .where(F.col("tic").isNotNull() & (F.col("tic") != ""))
        .dropDuplicates(["basket", "tic"])
    )


def requests_of_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where(F.col("kind") == F.lit(kind))


def daily_universe_members(requests: DataFrame, members: DataFrame) -> DataFrame:
    """(basket, tic, start_date, end_date) of every daily universe; bounds stay ISO text."""
    daily = requests_of_kind(requests, "daily").select("basket", "start_date", "end_date")
    return normalized_members(members).join(daily, "basket")


def in_text_range(date_col: str, start: str = "start_date", end: str = "end_date"):
    """``start <= date < end`` compared as ISO text, so an impossible bound such as
    2025-04-31 still orders correctly and is never cast."""
    text = F.date_format(F.col(date_col), "yyyy-MM-dd")
    return (text >= F.col(start)) & (text < F.col(end))


def bars_per_day(requests: DataFrame) -> DataFrame:
    """(basket, num_bars_per_day) of minute baskets; a null target means the default of 10."""
    return requests_of_kind(requests, "minute").select(
        "basket",
        F.coalesce(F.col("num_bars_per_day"), F.lit(DEFAULT_BARS_PER_DAY)).cast("int").alias("num_bars_per_day"),
    )
