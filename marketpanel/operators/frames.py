"""The date × ticker frame of a basket or universe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A frame is made in so many parts, each with its share of the dates.
DATE_BLOCKS = 32


def date_ticker_frame(dates: DataFrame, tickers: DataFrame, by: str, date: str) -> DataFrame:
    """Every row of ``dates`` (by, date) with every row of ``tickers`` (by, tic, ...) of the same ``by``.

    The dates are dealt into blocks that are part of the join key. Each ticker goes to all
    blocks, which costs little next to the frame, and no task makes the frame of a whole basket."""
    block = F.pmod(F.xxhash64(date), F.lit(DATE_BLOCKS).cast("long"))
    blocks = F.sequence(F.lit(0).cast("long"), F.lit(DATE_BLOCKS - 1).cast("long"))
    return dates.withColumn("__block", block).join(
        tickers.withColumn("__block", F.explode(blocks)), [by, "__block"]
    ).drop("__block")
