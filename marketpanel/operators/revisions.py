"""Finding landed chunks, and bars built from them, whose values the vendor has revised since.

Vendors adjust past prices, after a split for example, so a chunk that was landed earlier can hold
stale values. A later landing of the same minutes, in any chunk, shows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.bars import BAR_COLUMNS
from marketpanel.schemas import PRICE_COLUMNS


def revision_audit(bars: DataFrame) -> DataFrame:
    """(basket, chunk_start, symbol, minutes, relanded, revised, close_ratio) per landed chunk and symbol.

    Each minute's first landing in the chunk is compared with the basket's latest landing of that
    minute. relanded counts the minutes landed again later, revised those of them with another value
    in any column, and close_ratio is the mean of latest / first close over the relanded ones (null
    if there are none or a first close is 0). The rows are shuffled once, by minute, so a symbol
    that every chunk holds is spread over all tasks."""
    minute = ["basket", "symbol", "timestamp"]
    values = F.struct(*PRICE_COLUMNS)
    landings = bars.select(*minute, "chunk_start", "fetched_at", values.alias("__values")).repartition(*minute)
    per_chunk = landings.groupBy(*minute, "chunk_start").agg(
        F.min("fetched_at").alias("__first_at"),
        F.min_by("__values", "fetched_at").alias("__first"),
        F.max("fetched_at").alias("__last_at"),
        F.max_by("__values", "fetched_at").alias("__last"),
    )
    latest = F.max_by(F.struct("__last_at", "__last"), F.struct("__last_at", "chunk_start")).over(
        Window.partitionBy(*minute)
    )
    pairs = per_chunk.withColumn("__latest", latest)
    again = F.col("__latest.__last_at") > F.col("__first_at")
    differs = F.lit(False)
    for c in PRICE_COLUMNS:
        differs = differs | ~F.col(f"__first.{c}").eqNullSafe(F.col(f"__latest.__last.{c}"))
    first_close = F.when(again, F.col("__first.close"))
    ratio = F.try_divide(F.col("__latest.__last.close"), first_close)
    return pairs.groupBy("basket", "chunk_start", "symbol").agg(
        F.count(F.lit(1)).alias("minutes"),
        F.count_if(again).alias("relanded"),
        F.count_if(again & differs).alias("revised"),
        F.when(F.count_if(first_close == 0) == 0, F.avg(ratio)).alias("close_ratio"),
    )


def one_landing(bars: DataFrame, latest: bool, keep: Sequence[str] = ()) -> DataFrame:
    """Each (basket, symbol, timestamp) as it was landed first, or as it was landed last.

    Rows that were landed together are taken by their chunk_start in the same direction. ``keep`` is
    that of :func:`chunk_dedup`, in whose place this can stand."""
    key = ["basket", "symbol", "timestamp", *keep]
    pick = F.max_by if latest else F.min_by
    chosen = pick(F.struct(*PRICE_COLUMNS), F.struct("fetched_at", "chunk_start"))
    return bars.groupBy(*key).agg(chosen.alias("__row")).select(*key, "__row.*")


def compare_bars(first: DataFrame, revised: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """(basket, bar_id, tic, status, first_end, revised_end, first_close, revised_close) of every bar in
    either build; status is removed, added, changed or same.

    Numbers differ from a relative distance of ``tolerance`` on; two nulls are equal."""
    key = ["basket", "bar_id", "tic"]
    columns = [c for c in BAR_COLUMNS if c != "duration"]
    old, new = (df.select(*key, F.struct(*columns).alias(name)) for df, name in ((first, "old"), (revised, "new")))
    differs = F.lit(False)
    for c in columns:
        a, b = F.col(f"old.{c}"), F.col(f"new.{c}")
        if c in ("start_time", "end_time"):
            differs = differs | ~a.eqNullSafe(b)
        else:
            far = F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b))
            differs = differs | F.coalesce(far, a.isNull() != b.isNull())
    status = (
        F.when(F.col("new").isNull(), "removed").when(F.col("old").isNull(), "added").when(differs, "changed").otherwise("same")
    )
    return old.join(new, key, "full").select(
        *key, status.alias("status"), F.col("old.end_time").alias("first_end"), F.col("new.end_time").alias("revised_end"),
        F.col("old.close").alias("first_close"), F.col("new.close").alias("revised_close"),
    )
