"""Daily universes and their model datasets.

A daily universe is a request of kind ``daily``: its members' vendor daily bars within
[start_date, end_date), compared as ISO text. :func:`daily_panel_dataset` adds the weekday,
eight indicators, the volatility series and turbulence, fills indicator gaps per ticker and
densifies to every seen date × delivered ticker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.fill import fill_gaps, null_cells
from marketpanel.operators.frames import date_ticker_frame
from marketpanel.operators.indicators import INDICATORS, add_indicators
from marketpanel.operators.turbulence import turbulence
from marketpanel.sources.universe import daily_universe_members, in_text_range

PRICE_FIELDS = ("open", "high", "low", "close", "volume")
PANEL_VALUES = ("close", "high", "low", "open", "volume", "day", *INDICATORS, "vix", "turbulence")


def unique_daily(daily: DataFrame) -> DataFrame:
    """Vendor daily bars with verbatim repeats counted once (rows equal in (date, tic) are copies)."""
    return daily.dropDuplicates(["date", "tic"])


def universe_rows(daily: DataFrame, requests: DataFrame, members: DataFrame, dedup: bool = True) -> DataFrame:
    """(basket, date, tic, open, high, low, close, adj_close, volume) of every daily universe.

    Joined on ticker and month, so that a ticker that every universe asks for is spread over many
    tasks instead of meeting all of them in one. The months are those of the data; as text, a month lies
    in a universe's range if any day of it can."""
    bars = unique_daily(daily) if dedup else daily
    span = [F.trunc(f("date"), "month") for f in (F.min, F.max)]
    months = F.sequence(*(daily.agg(d.alias("month")).scalar() for d in span), F.expr("interval 1 month"))
    asked = daily_universe_members(requests, members).withColumn("__month", F.explode(months))
    first, last = F.date_format("__month", "yyyy-MM-01"), F.date_format("__month", "yyyy-MM-31")
    asked = asked.where((last >= F.col("start_date")) & (first < F.col("end_date")))
    return bars.withColumn("__month", F.trunc("date", "month")).join(asked, ["tic", "__month"]).where(in_text_range("date")).select(
        "basket", *bars.columns
    )


def vix_series(market: DataFrame, name: str = "vix") -> DataFrame:
    return market.where((F.col("series") == F.lit(name)) & F.col("value").isNotNull()).select("date", "value")


def attach_market_series(rows: DataFrame, market: DataFrame, name: str = "vix",
                         dates: DataFrame | None = None) -> DataFrame:
    """Adds ``name``: the series' value at the row's date, else the latest earlier known value,
    else the earliest later one.

    The as-of lookup runs on a date table (the rows' distinct dates and the series' dates),
    bounded by the calendar, then joins back on date. ``dates``, when given, is a cheaper frame
    with the same dates as ``rows`` to take them from."""
    series = vix_series(market, name)
    needed = (dates if dates is not None else rows).select("date").distinct()
    dates = needed.join(series, "date", "full_outer").withColumn("__s", F.lit(name))
    filled = fill_gaps(dates, keys=["__s"], order="date", carry=["value"], segment=None)
    lookup = filled.join(needed, "date", "left_semi").select("date", F.col("value").alias(name))
    return rows.join(F.broadcast(lookup), "date", "left")


def densify(rows: DataFrame, values: Sequence[str], by: str = "basket", fill: float = 0.0,
            keys: DataFrame | None = None) -> DataFrame:
    """Every seen date × every delivered ticker per universe; missing values become ``fill``.

    ``keys`` (by, date, tic), when given, supplies the dates and tickers instead of ``rows``: a
    frame with the same keys that is cheaper to read, so the values' own stages (pandas passes
    Spark cannot prune) run once."""
    source = keys if keys is not None else rows
    dates = source.select(by, "date").distinct()
    tickers = source.select(by, "tic").distinct()
    frame = date_ticker_frame(dates, tickers, by, "date")
    out = frame.join(rows.select(by, "date", "tic", *values), [by, "date", "tic"], "left")
    return out.fillna(fill, subset=list(values))


def densify_daily_panel(rows: DataFrame) -> DataFrame:
    return densify(rows, PRICE_FIELDS).select("basket", "date", "tic", *PRICE_FIELDS)


def daily_panel_dataset(rows: DataFrame, market: DataFrame, lookback: int = 252) -> DataFrame:
    """Model dataset of each universe in ``rows`` (basket, date, tic, open, high, low, close,
    volume; one row per key): weekday, indicators per ticker on its delivered rows, vix as of
    the date, turbulence, indicator gaps filled per ticker in date order, then densified with 0.
    """
    base = rows.select("basket", "date", "tic", "open", "high", "low", "close", "volume")
    ind = add_indicators(base, keys=["basket", "tic"], order="date")
    ind = fill_gaps(ind, keys=["basket", "tic"], order="date", carry=list(INDICATORS), segment=None)
    ind = attach_market_series(ind, market, "vix", dates=base)
    turb = turbulence(base.select("basket", "date", "tic", "close"), by="basket", lookback=lookback)
    delivered = ind.join(turb, ["basket", "date"], "left").withColumns({
        "day": F.weekday(F.col("date")).cast("double"),
        "volume": F.coalesce(F.col("volume"), F.lit(0.0)),
    })
    values = ["close", "high", "low", "open", "volume", "day", *INDICATORS, "vix", "turbulence"]
    return densify(delivered, values, keys=base).select("basket", "date", "tic", *values)


def date_split(df: DataFrame, start: str, end: str, by: str = "basket", date_col: str = "date") -> DataFrame:
    """Rows with start <= date text < end (bounds never cast), with ``step``: the 0-based rank
    of the date within ``by`` among kept rows. Ranks come from the distinct dates only."""
    text = F.date_format(F.col(date_col), "yyyy-MM-dd") if dict(df.dtypes)[date_col] == "date" else F.col(date_col)
    kept = df.where((text >= F.lit(start)) & (text < F.lit(end)))
    return with_step(kept, by, date_col)


def with_step(df: DataFrame, by: str, date_col: str) -> DataFrame:
    """Adds ``step`` = dense rank of ``date_col`` within ``by``, from 0, shared by all rows of a
    date. Ranked on the distinct dates, so no task sorts a universe's full rows."""
    dates = df.select(by, date_col).distinct()
    ranked = dates.withColumn(
        "step", (F.row_number().over(Window.partitionBy(by).orderBy(date_col)) - 1).cast("long")
    )
    return df.join(ranked, [by, date_col])


def dataset_profile(df: DataFrame, tic: str = "tic", date: str = "date") -> DataFrame:
    """One row: rows, columns, distinct tickers and dates, first and last date, null cells."""
    return df.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.lit(len(df.columns)).cast("long").alias("columns"),
        F.countDistinct(tic).cast("long").alias("tickers"),
        F.countDistinct(date).cast("long").alias("dates"),
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        null_cells(df).cast("long").alias("null_cells"),
    )


def head_tail(df: DataFrame, n: int = 5, order: Sequence[str] = ("date", "tic"), cols: Sequence[str] = ("date", "tic", "close")) -> DataFrame:
    """The first and last ``n`` rows in key order, as (part, rank, *cols). Both ends are top-k
    selections, so each task keeps only ``n`` rows."""
    order = list(order)
    head = df.orderBy(*order).limit(n).withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int")
    ).withColumn("part", F.lit("head"))
    tail = df.orderBy(*[F.col(c).desc() for c in order]).limit(n)
    tail = tail.withColumn(
        "rank", F.row_number().over(Window.orderBy(*order)).cast("int")
    ).withColumn("part", F.lit("tail"))
    return head.unionByName(tail).select("part", "rank", *cols)


def to_wide(df: DataFrame, fields: Sequence[str], by: str = "basket", time: str = "date") -> DataFrame:
    """Long panel → one row per (by, time): ``tickers`` in name order and, for each field, an array
    with the tickers' values. A densified panel has the same tickers at every time, so a field's
    arrays are the rows of its time × ticker matrix, however many tickers there are."""
    cells = F.sort_array(F.collect_list(F.struct("tic", *fields)))
    return df.groupBy(by, time).agg(cells.alias("__cells")).select(
        by, time, F.col("__cells.tic").alias("tickers"), *[F.col(f"__cells.{f}").alias(f) for f in fields]
    )


def to_long(wide: DataFrame, fields: Sequence[str], by: str = "basket", time: str = "date") -> DataFrame:
    """Inverse of :func:`to_wide`: (by, time, tic, *fields)."""
    cells = wide.select(by, time, F.explode(F.arrays_zip("tickers", *fields)).alias("__c"))
    return cells.select(by, time, F.col("__c.tickers").alias("tic"), *[F.col(f"__c.{f}").alias(f) for f in fields])
