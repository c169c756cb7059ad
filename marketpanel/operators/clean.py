"""Landed minute bars to a dense, gap-filled regular-session panel per basket.

Pipeline: :func:`chunk_dedup` (earlier chunk wins, latest landing within a chunk) →
:func:`regular_session_rows` (New York 09:30-16:00, both ends) → :func:`session_grid` (391
minutes of every traded date) → :func:`align_to_grid` (every traded member at every grid
minute) → :func:`fill_minutes`. :func:`null_audit` reports what the fill had to cover.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.functions.timecols import in_session, session_minute, to_exchange_time
from marketpanel.operators.fill import fill_gaps, first_present, last_present
from marketpanel.operators.frames import date_ticker_frame
from marketpanel.schemas import PRICE_COLUMNS
from marketpanel.sources.universe import normalized_members

SESSION_OPEN = "09:30"
SESSION_CLOSE = "16:00"
SESSION_MINUTES = 391
CARRY_COLUMNS = ("open", "high", "low", "close", "vwap")
ZERO_COLUMNS = ("volume", "trade_count")
DEDUP_KEY = ("basket", "symbol", "timestamp")
#: A file of the written panel holds a month of about so many tickers (half a million minutes).
TICKERS_PER_FILE = 64


def select_members(bars: DataFrame, members: DataFrame, symbol: str = "symbol") -> DataFrame:
    """Keep landed rows whose symbol is a (normalized) member of their basket; adds ``tic``."""
    m = normalized_members(members).withColumnRenamed("tic", "__member")
    return bars.join(m, (bars["basket"] == m["basket"]) & (bars[symbol] == m["__member"]), "left_semi")


def read_window(bars: DataFrame, members: DataFrame, start, end) -> DataFrame:
    """Landed rows of requested tickers with ``start <= timestamp < end`` (UTC instants), ticker
    column named ``tic``. Repeats stay; nothing is cleaned."""
    in_range = (F.col("timestamp") >= F.lit(start).cast("timestamp")) & (
        F.col("timestamp") < F.lit(end).cast("timestamp")
    )
    rows = bars.where(in_range)
    return select_members(rows, members).select(
        "basket", F.col("symbol").alias("tic"), "timestamp", *PRICE_COLUMNS
    )


def chunk_dedup(bars: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per (basket, symbol, timestamp): the row of the earliest chunk_start, and among
    those the latest fetched_at. An aggregate with map-side combine, not a window.

    ``keep`` names columns to return that follow from the key. Rows that were brought together by
    columns of both are not shuffled again."""
    rank = F.struct(F.col("chunk_start"), (-F.unix_micros(F.col("fetched_at"))).alias("f"))
    chosen = F.min_by(F.struct(*[F.col(c) for c in PRICE_COLUMNS]), rank)
    return (
        bars.groupBy(*DEDUP_KEY, *keep)
        .agg(chosen.alias("__row"))
        .select(*DEDUP_KEY, *keep, *[F.col(f"__row.{c}").alias(c) for c in PRICE_COLUMNS])
    )


def with_exchange_time(df: DataFrame, instant: str = "timestamp") -> DataFrame:
    """Adds ``exchange_time`` (New York wall clock, no zone) and ``exchange_date``."""
    et = to_exchange_time(F.col(instant))
    return df.withColumn("exchange_time", et).withColumn("exchange_date", F.to_date(F.col("exchange_time")))


def session_filter(df: DataFrame, open_: str = SESSION_OPEN, close: str = SESSION_CLOSE) -> DataFrame:
    return df.where(in_session(F.col("exchange_time"), open_, close))


def regular_session_rows(bars: DataFrame, open_: str = SESSION_OPEN, close: str = SESSION_CLOSE) -> DataFrame:
    """Deduplicated bars inside regular hours, keyed (basket, tic, exchange_time).

    The session test depends only on the key's timestamp, so it runs before the dedup
    aggregate and pre/after-market rows are never shuffled."""
    in_hours = session_filter(with_exchange_time(bars), open_, close).drop("exchange_time", "exchange_date")
    deduped = with_exchange_time(chunk_dedup(in_hours))
    return deduped.select(
        "basket", F.col("symbol").alias("tic"), "exchange_time", "exchange_date", *PRICE_COLUMNS
    )


def grid_values(rows: DataFrame) -> DataFrame:
    """``rows`` with null values where a bar does not start on a full minute, and so belongs to no
    minute of the grid. The rows stay, as they count for the grid's dates and tickers."""
    on_grid = F.date_trunc("minute", "exchange_time") == F.col("exchange_time")
    return rows.withColumns({c: F.when(on_grid, F.col(c)) for c in PRICE_COLUMNS})


def session_grid(session_rows: DataFrame, open_: str = SESSION_OPEN, minutes: int = SESSION_MINUTES) -> DataFrame:
    """Every session minute of each exchange date on which a basket has any in-session bar."""
    dates = session_rows.select("basket", "exchange_date").distinct()
    return dates.select(
        "basket",
        "exchange_date",
        F.explode(F.sequence(F.lit(0), F.lit(minutes - 1))).alias("minute_index"),
    ).select(
        "basket",
        session_minute(F.col("exchange_date"), F.col("minute_index"), open_).alias("exchange_time"),
        "exchange_date",
        "minute_index",
    )


def traded_members(session_rows: DataFrame, members: DataFrame) -> DataFrame:
    """(basket, tic) of members with at least one in-session row."""
    m = normalized_members(members)
    return session_rows.select("basket", "tic").distinct().join(m, ["basket", "tic"], "left_semi")


def align_to_grid(
    session_rows: DataFrame, members: DataFrame, open_: str = SESSION_OPEN, minutes: int = SESSION_MINUTES
) -> DataFrame:
    """One row per (basket, grid minute, traded member), prices null where nothing traded.

    Grid dates come from any landed symbol of the basket. The date × ticker frame per basket
    is built first, in blocks of dates, then exploded to minutes, so no task expands a whole basket; the
    left join to the traded rows is an equi-join on the full key.
    """
    member_rows = session_rows.join(normalized_members(members), ["basket", "tic"], "left_semi")
    dates = session_rows.select("basket", "exchange_date").distinct()
    tickers = member_rows.select("basket", "tic").distinct()
    frame = date_ticker_frame(dates, tickers, "basket", "exchange_date").select(
        "basket", "exchange_date", "tic",
        F.explode(F.sequence(F.lit(0), F.lit(minutes - 1))).alias("minute_index"),
    ).select(
        "basket", "exchange_date", "tic",
        session_minute(F.col("exchange_date"), F.col("minute_index"), open_).alias("exchange_time"),
    )
    values = member_rows.select("basket", "tic", "exchange_time", *PRICE_COLUMNS)
    return frame.join(values, ["basket", "tic", "exchange_time"], "left").select(
        "basket", "exchange_time", "exchange_date", "tic", *PRICE_COLUMNS
    )


def fill_minutes(aligned: DataFrame, backfill: bool = True) -> DataFrame:
    """Carry prices and vwap forward (then backward) per (basket, tic) over the whole range,
    one exchange date per segment; missing volume and trade_count become 0."""
    return fill_gaps(
        aligned,
        keys=["basket", "tic"],
        order="exchange_time",
        carry=CARRY_COLUMNS,
        zero=ZERO_COLUMNS,
        segment="exchange_date",
        backfill=backfill,
    )


def day_carry(member_rows: DataFrame, frame: DataFrame, backfill: bool = True, keep: Sequence[str] = ()) -> DataFrame:
    """The value each carried column takes before the first bar of a (basket, tic, exchange_date).

    That is the last value of an earlier date of the series, else (with ``backfill``) the first
    value of the whole series, which then lies on or after the date. Computed from one
    first/last row per traded day (combined map-side), completed to every date of ``frame`` and
    windowed per series over dates only, so it is small next to the minutes. ``keep`` names further
    columns of ``frame`` to return.
    """
    seg_keys = ["basket", "tic", "exchange_date"]
    traded_days = member_rows.groupBy(*seg_keys).agg(
        *[last_present(c, "exchange_time").alias(f"__last_{c}") for c in CARRY_COLUMNS],
        *[first_present(c, "exchange_time").alias(f"__first_{c}") for c in CARRY_COLUMNS],
    )
    days = frame.join(traded_days, seg_keys, "left")
    series = Window.partitionBy("basket", "tic").orderBy("exchange_date")
    before = series.rowsBetween(Window.unboundedPreceding, -1)
    whole = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carried = {}
    for c in CARRY_COLUMNS:
        prior = F.last(F.col(f"__last_{c}"), ignorenulls=True).over(before)
        head = F.first(F.col(f"__first_{c}"), ignorenulls=True).over(whole)
        carried[f"__carry_{c}"] = F.coalesce(prior, head) if backfill else prior
    return days.select(*seg_keys, *keep, *[v.alias(k) for k, v in carried.items()])


def members_in_parts(members: DataFrame) -> DataFrame:
    """(basket, tic, part): each basket's members dealt into parts of about TICKERS_PER_FILE."""
    size = F.count("*").over(Window.partitionBy("basket"))
    parts = F.ceil(size / TICKERS_PER_FILE)
    return normalized_members(members).select("basket", "tic", F.pmod(F.xxhash64("tic"), parts).alias("part"))


def minute_runs(bars: DataFrame, members: DataFrame, backfill: bool = True,
                open_: str = SESSION_OPEN, minutes: int = SESSION_MINUTES, by_basket: bool = False,
                choose: Callable[[DataFrame, list[str]], DataFrame] = chunk_dedup) -> DataFrame:
    """The panel of :func:`clean_minutes` in short: (basket, exchange_date, tic, first_minute, last_minute,
    prices), one row for each run of grid minutes whose prices are carried from its first one.

    volume and trade_count belong to the first minute, the others have none. A day starts with the
    values of :func:`day_carry`, and each bar on a grid minute begins a new run. Rows are shuffled once, by
    basket and date, and only landed bars are sorted, not the minutes between them. ``choose`` takes one
    of the rows that were landed for a minute.
    """
    landed = session_filter(with_exchange_time(bars)).withColumnRenamed("symbol", "tic")
    asked = members_in_parts(members) if by_basket else normalized_members(members)
    asked_rows = landed.join(asked, ["basket", "tic"], "inner" if by_basket else "left_semi")
    # The date is never null, as the timestamp is not. With both conditions stated here, the runs and the
    # per-day carry table plan the same scan and shuffle, which Spark then runs once.
    on_grid = asked_rows.where(F.col("exchange_date").isNotNull() & (F.date_trunc("minute", "exchange_time") == F.col("exchange_time")))
    part = ["part"] if by_basket else []
    dates = landed.select("basket", "exchange_date").distinct()
    tickers = asked_rows.select("basket", "tic", *part).distinct()
    keys = ["basket", "tic", "exchange_date"]
    together = ["basket", "part", "month"] if by_basket else ["basket", "exchange_date"]
    kept = [*keys, *(c for c in together if c not in keys)]

    def spread(df: DataFrame) -> DataFrame:
        return df.withColumn("month", F.trunc("exchange_date", "month")).repartition(*together)

    one_each = choose(spread(on_grid.drop("exchange_time")).withColumnRenamed("tic", "symbol"), [c for c in kept if c not in ("basket", "tic")])
    member_rows = one_each.withColumnRenamed("symbol", "tic").withColumn("exchange_time", to_exchange_time(F.col("timestamp")))
    days = spread(day_carry(member_rows, date_ticker_frame(dates, tickers, "basket", "exchange_date"), backfill, part))
    minute = F.timestamp_diff("MINUTE", session_minute(F.col("exchange_date"), F.lit(0), open_), F.col("exchange_time")).cast("int")
    traded = member_rows.select(*kept, minute.alias("minute"), *PRICE_COLUMNS)
    null = F.lit(None)
    carried = days.select(*kept, null.cast("int").alias("minute"), *[
        (F.col(f"__carry_{c}") if c in CARRY_COLUMNS else null.cast("double")).alias(c) for c in PRICE_COLUMNS
    ])
    w = Window.partitionBy(*kept).orderBy("minute")  # the carried values, without a minute, come first
    inside = w.rowsBetween(Window.unboundedPreceding, 0)
    until = F.least(F.lead("minute").over(w), F.lit(minutes))
    runs = carried.unionByName(traded).select(
        "basket", "exchange_date", "tic",
        F.greatest("minute", F.lit(0)).alias("first_minute"), (until - 1).alias("last_minute"),
        *[F.last(c, ignorenulls=True).over(inside).alias(c) if c in CARRY_COLUMNS
          else F.coalesce(F.when(F.col("minute") >= 0, F.col(c)), F.lit(0.0)).alias(c) for c in PRICE_COLUMNS],
    )
    return runs.where("first_minute <= last_minute")


def as_runs(panel: DataFrame, open_: str = SESSION_OPEN) -> DataFrame:
    """A panel of :func:`clean_minutes` in the form of :func:`minute_runs`, each minute a run of its own.

    Runs are returned as they are."""
    if "first_minute" in panel.columns:
        return panel
    minute = F.timestamp_diff("MINUTE", session_minute(F.col("exchange_date"), F.lit(0), open_), F.col("exchange_time")).cast("int")
    return panel.select(
        "basket", "exchange_date", "tic", minute.alias("first_minute"), minute.alias("last_minute"), *PRICE_COLUMNS
    )


def every_minute(runs: DataFrame, open_: str = SESSION_OPEN, by_minute: Sequence[str] = ()) -> DataFrame:
    """The panel that :func:`minute_runs` describes: (basket, exchange_time, exchange_date, tic, prices).

    ``by_minute`` names columns of ``runs`` with an array over the session's minutes; each minute gets its value."""
    each = runs.withColumn("minute_index", F.explode(F.sequence("first_minute", "last_minute")))
    first = F.col("minute_index") == F.col("first_minute")
    return each.select(
        "basket", session_minute(F.col("exchange_date"), F.col("minute_index"), open_).alias("exchange_time"), "exchange_date", "tic",
        *[F.when(first, F.col(c)).otherwise(0.0).alias(c) if c in ZERO_COLUMNS else c for c in PRICE_COLUMNS],
        *[F.get(c, "minute_index").alias(c) for c in by_minute],
    )


def clean_minutes(bars: DataFrame, members: DataFrame, backfill: bool = True,
                  open_: str = SESSION_OPEN, minutes: int = SESSION_MINUTES, by_basket: bool = False) -> DataFrame:
    """Landed bars → dense regular-session panel (basket, exchange_time, exchange_date, tic, prices).

    The same result as :func:`fill_minutes` of :func:`align_to_grid`, but the minutes are made last, from
    :func:`minute_runs`, and stay in the task that makes them.

    ``by_basket`` keeps a month of up to about TICKERS_PER_FILE tickers of a basket together, instead of a
    basket's day, for a writer that makes one folder per basket: small baskets get few files, large ones many.
    """
    return every_minute(minute_runs(bars, members, backfill, open_, minutes, by_basket), open_)


def null_audit(session_rows: DataFrame, members: DataFrame, minutes: int = SESSION_MINUTES) -> DataFrame:
    """Missing values per (basket, tic, column) of the grid-aligned panel before filling.

    Counted without building the grid: a traded member's nulls in a column are the basket's
    grid minutes minus its in-session rows with a value there. A member that never traded in a
    basket with grid minutes counts every minute in all seven columns.
    """
    m = normalized_members(members)
    rows = grid_values(session_rows.join(m, ["basket", "tic"], "left_semi"))
    grid = session_rows.groupBy("basket").agg((F.countDistinct("exchange_date") * F.lit(minutes)).alias("grid_minutes"))
    present = rows.groupBy("basket", "tic").agg(*[F.count(F.col(c)).alias(c) for c in PRICE_COLUMNS])
    per_member = m.join(grid, "basket").join(present, ["basket", "tic"], "left")
    counts = per_member.select(
        "basket", "tic",
        *[(F.col("grid_minutes") - F.coalesce(F.col(c), F.lit(0))).alias(c) for c in PRICE_COLUMNS],
    )
    long = counts.unpivot(["basket", "tic"], list(PRICE_COLUMNS), "column_name", "nulls")
    return long.where(F.col("nulls") > 0).select(
        "basket", "tic", "column_name", F.col("nulls").cast("long").alias("nulls")
    )
