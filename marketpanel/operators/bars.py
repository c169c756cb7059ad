"""Dollar basket bars: a bar closes for every ticker of a basket at once, each time the basket's
running traded value passes another multiple of a threshold.

:func:`basket_dollar` → :func:`bar_threshold` → :func:`bar_ids` assign every grid minute to a
bar; :func:`attach_bar_ids` labels the panel's cells; :func:`bar_cell_stats` aggregates cells to
(bar, ticker) rows, carrying the partial sums that :func:`bar_features` rolls up to whole bars
without a second pass over the minutes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.measures import measure_columns
from marketpanel.functions.timecols import bar_date_text, weekday_embedding
from marketpanel.operators.clean import every_minute
from marketpanel.sources.universe import DEFAULT_BARS_PER_DAY

BAR_COLUMNS = (
    "start_time", "end_time", "duration", "open", "high", "low", "close",
    "volume", "trade_count", "avg_tick_size", "vwap",
)
SESSION_PERIOD = 390


def basket_dollar(panel: DataFrame) -> DataFrame:
    """(basket, exchange_time, exchange_date, dollar): Σ vwap × volume over the basket's tickers."""
    return panel.groupBy("basket", "exchange_time", "exchange_date").agg(
        F.coalesce(F.sum(F.col("vwap") * F.col("volume")), F.lit(0.0)).alias("dollar")
    )


def bar_threshold(dollar: DataFrame, targets: DataFrame | None = None, default_bars: int = DEFAULT_BARS_PER_DAY) -> DataFrame:
    """(basket, num_bars_per_day, days, threshold): floor(mean daily basket value / target).

    ``targets`` holds (basket, num_bars_per_day); a missing basket or null target takes the
    default. The mean covers the whole range. Baskets whose threshold is not positive are
    rejected and give no row.
    """
    daily = dollar.groupBy("basket", "exchange_date").agg(F.sum("dollar").alias("total"))
    per_basket = daily.groupBy("basket").agg(F.avg("total").alias("mean_total"), F.count("*").alias("days"))
    if targets is not None:
        per_basket = per_basket.join(targets, "basket", "left")
    else:
        per_basket = per_basket.withColumn("num_bars_per_day", F.lit(None).cast("int"))
    n = F.coalesce(F.col("num_bars_per_day"), F.lit(default_bars)).cast("int")
    out = per_basket.select(
        "basket",
        n.alias("num_bars_per_day"),
        F.col("days").cast("long").alias("days"),
        F.floor(F.try_divide(F.col("mean_total"), n)).cast("double").alias("threshold"),
    )
    return out.where(F.col("threshold") > 0)


def fixed_threshold(dollar: DataFrame, threshold: float) -> DataFrame:
    """A caller-chosen threshold for every basket, to opt out of the look-ahead of the mean."""
    if not threshold > 0:
        raise ValueError("threshold must be positive")
    return dollar.select("basket").distinct().select(
        "basket", F.lit(None).cast("int").alias("num_bars_per_day"),
        F.lit(None).cast("long").alias("days"), F.lit(float(threshold)).alias("threshold"),
    )


def bar_ids(dollar: DataFrame, thresholds: DataFrame) -> DataFrame:
    """(basket, exchange_time, exchange_date, running, bar_id), bar_id = floor(running / threshold).

    The running total never resets. It is computed without a window over a whole basket: each
    date's minutes are summed in their own partition and offset by the total of all earlier
    dates, taken from a one-row-per-date table.
    """
    daily = dollar.groupBy("basket", "exchange_date").agg(F.sum("dollar").alias("day_total"))
    before = Window.partitionBy("basket").orderBy("exchange_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select(
        "basket", "exchange_date", F.coalesce(F.sum("day_total").over(before), F.lit(0.0)).alias("offset")
    )
    within = Window.partitionBy("basket", "exchange_date").orderBy("exchange_time").rowsBetween(
        Window.unboundedPreceding, 0
    )
    running = (
        dollar.join(F.broadcast(thresholds.select("basket", "threshold")), "basket")  # one row for each basket
        .withColumn("__in_day", F.sum("dollar").over(within))
        .join(offsets, ["basket", "exchange_date"])
        .withColumn("running", F.col("offset") + F.col("__in_day"))
    )
    return running.select(
        "basket", "exchange_time", "exchange_date", "running",
        F.floor(F.col("running") / F.col("threshold")).cast("long").alias("bar_id"),
    )


def minute_measures(panel: DataFrame) -> DataFrame:
    """Adds vol_price, tick_size, dollar_vol, ret and price_pressure per row."""
    return panel.withColumns(measure_columns())


def attach_bar_ids(panel: DataFrame, ids: DataFrame) -> DataFrame:
    """The panel's cells of accepted baskets, each with its minute's bar_id."""
    return panel.join(ids.select("basket", "exchange_time", "bar_id"), ["basket", "exchange_time"])


def attach_to_runs(runs: DataFrame, minutes: DataFrame, columns: Sequence[str] = ("bar_id",)) -> DataFrame:
    """:func:`attach_bar_ids` for a panel in runs of minutes (:func:`minute_runs`): its cells with ``columns``
    of ``minutes``, which has every session minute of the accepted baskets.

    A basket's day meets its minutes before they are made, so the cells are neither shuffled nor sorted.
    The hint keeps the ids, which grow with the dates, from being sent to every machine."""
    sorted_minutes = F.sort_array(F.collect_list(F.struct("exchange_time", *columns))).alias("__minutes")
    days = minutes.groupBy("basket", "exchange_date").agg(sorted_minutes).select(
        "basket", "exchange_date", *[F.col(f"__minutes.{c}").alias(c) for c in columns]
    )
    return every_minute(runs.join(days.hint("shuffle_hash"), ["basket", "exchange_date"]), by_minute=columns)


def bar_cell_stats(cells: DataFrame) -> DataFrame:
    """One row per (basket, bar_id, tic): the bar's OHLCV columns plus partial sums
    (``__sd``, ``__sd2``, ``__spd``, ``__n``, ``__mean``, ``__m2``) for the pooled bar features."""
    m = measure_columns()
    d = m["dollar_vol"]
    ret = m["ret"]
    cells = cells.withColumns({"__d": d, "__ret": ret, "__p": m["price_pressure"], "__tick": m["tick_size"]})
    ts = F.col("exchange_time")
    return cells.groupBy("basket", "bar_id", "tic").agg(
        F.min(ts).alias("start_time"),
        F.max(ts).alias("end_time"),
        F.count("*").cast("long").alias("duration"),
        F.min_by(F.col("open"), F.when(F.col("open").isNotNull(), ts)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by(F.col("close"), F.when(F.col("close").isNotNull(), ts)).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
        F.avg(F.when(F.col("trade_count") > 0, F.col("__tick"))).alias("avg_tick_size"),
        F.try_divide(F.sum(F.col("vwap") * F.col("volume")), F.when(F.sum("volume") != 0, F.sum("volume"))).alias("vwap"),
        F.sum("__d").alias("__sd"),
        F.sum(F.col("__d") * F.col("__d")).alias("__sd2"),
        F.sum(F.col("__p") * F.col("__d")).alias("__spd"),
        F.count("__ret").alias("__n"),
        F.avg("__ret").alias("__mean"),
        (F.var_pop("__ret") * F.count("__ret")).alias("__m2"),
    )


def bars_only(stats: DataFrame) -> DataFrame:
    return stats.select("basket", "bar_id", "tic", *BAR_COLUMNS)


def bar_features(stats: DataFrame) -> DataFrame:
    """(basket, bar_id, hhi, cs_vol, agg_imbalance), pooled over all minute × ticker cells.

    hhi = Σd² / (Σd)², agg_imbalance = Σ pressure·d / Σd (both 0 when Σd = 0) with d = close ×
    volume; cs_vol is the sample standard deviation of the cells' returns, merged exactly from
    per-ticker counts, means and squared deviations (Chan et al.)."""
    bar = Window.partitionBy("basket", "bar_id")
    n_all = F.sum("__n").over(bar)
    grand = F.try_divide(F.sum(F.col("__n") * F.col("__mean")).over(bar), n_all)
    s = stats.withColumn("__grand", grand)
    agg = s.groupBy("basket", "bar_id").agg(
        F.sum("__sd").alias("sd"),
        F.sum("__sd2").alias("sd2"),
        F.sum("__spd").alias("spd"),
        F.sum("__n").alias("n"),
        F.sum(
            F.coalesce(F.col("__m2"), F.lit(0.0))
            + F.when(F.col("__n") > 0, F.col("__n") * (F.col("__mean") - F.col("__grand")) ** 2).otherwise(0.0)
        ).alias("m2"),
    )
    nonzero = F.col("sd") != 0
    return agg.select(
        "basket",
        "bar_id",
        F.when(nonzero, F.col("sd2") / (F.col("sd") * F.col("sd"))).otherwise(F.lit(0.0)).alias("hhi"),
        F.when(F.col("n") >= 2, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (F.col("n") - 1))).alias("cs_vol"),
        F.when(nonzero, F.col("spd") / F.col("sd")).otherwise(F.lit(0.0)).alias("agg_imbalance"),
    )


def bar_totals(cells: DataFrame) -> DataFrame:
    """(basket, bar_id, bar_total): close × volume summed over each bar's cells."""
    return cells.groupBy("basket", "bar_id").agg(F.sum(F.col("close") * F.col("volume")).alias("bar_total"))


def participation_rate(cells: DataFrame) -> DataFrame:
    """(basket, exchange_time, tic, bar_id, dollar_vol, rate): the cell's close × volume over its
    ``bar_total`` (null when that total is 0)."""
    d = cells.withColumn("dollar_vol", F.col("close") * F.col("volume"))
    return d.select(
        "basket", "exchange_time", "tic", "bar_id", "dollar_vol",
        F.try_divide(F.col("dollar_vol"), F.when(F.col("bar_total") != 0, F.col("bar_total"))).alias("rate"),
    )


def time_embedding(bars: DataFrame, period: int = SESSION_PERIOD) -> DataFrame:
    """Adds time_sin, time_cos of 2π·(running minutes mod period)/period per (basket, tic)."""
    past = Window.partitionBy("basket", "tic").orderBy("bar_id").rowsBetween(Window.unboundedPreceding, 0)
    cum = F.sum("duration").over(past)
    phase = F.lit(2 * math.pi) * F.pmod(cum, F.lit(period)).cast("double") / F.lit(float(period))
    return bars.withColumns({"time_sin": F.sin(phase), "time_cos": F.cos(phase)})


def day_embedding(bars: DataFrame) -> DataFrame:
    """Adds day_sin, day_cos (weekday of end_time, Monday 0, period 5) and ``date`` text."""
    s, c = weekday_embedding(F.col("end_time"))
    return bars.withColumns({"day_sin": s, "day_cos": c, "date": bar_date_text(F.col("end_time"))})
