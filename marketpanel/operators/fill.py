"""Gap filling along ordered series, in segments so no single task sorts a whole series.

A series (one ticker of one basket, say) may span years of minutes. Forward fill is done
inside each segment (one exchange date, for example) with an ordinary window; a small table of
per-segment first and last values then supplies what comes before each segment (the carry) and
the first value of the whole series (for leading nulls). Only that small table is windowed over
the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


def last_present(c: str, order: str) -> Column:
    """Aggregate: the non-null value of ``c`` that comes last by ``order`` (null if none)."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def first_present(c: str, order: str) -> Column:
    """Aggregate: the non-null value of ``c`` that comes first by ``order`` (null if none)."""
    return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    carry: Sequence[str],
    zero: Sequence[str] = (),
    segment: str | None = None,
    backfill: bool = True,
) -> DataFrame:
    """Fill each ``carry`` column with the latest earlier non-null value of its series, else
    (with ``backfill``) the earliest later one; set null ``zero`` columns to 0.

    ``keys`` identify a series, ``order`` orders it. With ``segment`` (a column that is
    constant on runs of consecutive rows, such as the date of a minute), the work is split as
    described in the module docstring; without it one window per series is used.
    """
    keys = list(keys)
    carry = [c for c in carry]
    out = df
    if carry:
        if segment is None:
            past = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
            whole = Window.partitionBy(*keys).orderBy(order).rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            filled = {}
            for c in carry:
                ff = F.last(F.col(c), ignorenulls=True).over(past)
                filled[c] = F.coalesce(ff, F.first(F.col(c), ignorenulls=True).over(whole)) if backfill else ff
            out = out.withColumns(filled)
        else:
            seg_keys = keys + [segment]
            # force hash partitioning on every segment key: a child partitioned by the series
            # keys alone would also satisfy the window and sort a whole series in one task
            base = df.repartition(*seg_keys)
            inside = Window.partitionBy(*seg_keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
            out = base.withColumns({f"__ff_{c}": F.last(F.col(c), ignorenulls=True).over(inside) for c in carry})
            out = carry_across_segments(out.drop(*carry), keys, segment, order, carry, backfill)
    if zero:
        out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in zero})
    return out.select(*df.columns)


def carry_across_segments(
    windowed: DataFrame,
    keys: Sequence[str],
    segment: str,
    order: str,
    carry: Sequence[str],
    backfill: bool = True,
) -> DataFrame:
    """Complete a within-segment forward fill (columns ``__ff_<c>``, partitioned by keys +
    segment) across segments: what is still null takes the last value of an earlier segment,
    else (with ``backfill``) the first value of the series.

    The per-segment table is aggregated on the windowed frame's own partitioning and joined
    back on the same keys, so the large side is not shuffled again."""
    keys = list(keys)
    seg_keys = keys + [segment]
    # the first and last non-null forward-filled values of a segment are its first and last
    # non-null values
    seg = windowed.groupBy(*seg_keys).agg(
        *[last_present(f"__ff_{c}", order).alias(f"__last_{c}") for c in carry],
        *[first_present(f"__ff_{c}", order).alias(f"__first_{c}") for c in carry],
    )
    before = Window.partitionBy(*keys).orderBy(segment).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys).orderBy(segment).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bounds = {}
    for c in carry:
        bounds[f"__carry_{c}"] = F.last(F.col(f"__last_{c}"), ignorenulls=True).over(before)
        if backfill:
            bounds[f"__head_{c}"] = F.first(F.col(f"__first_{c}"), ignorenulls=True).over(whole)
    seg = seg.withColumns(bounds).drop(*[f"__last_{c}" for c in carry], *[f"__first_{c}" for c in carry])
    out = windowed.join(seg, seg_keys, "left")
    filled = {}
    for c in carry:
        parts = [F.col(f"__ff_{c}"), F.col(f"__carry_{c}")]
        if backfill:
            parts.append(F.col(f"__head_{c}"))
        filled[c] = F.coalesce(*parts)
    return out.withColumns(filled).drop(
        *[f"__ff_{c}" for c in carry],
        *[f"__carry_{c}" for c in carry],
        *([f"__head_{c}" for c in carry] if backfill else []),
    )


def null_cells(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """An aggregate expression counting the null cells of ``columns``."""
    columns = list(columns or df.columns)
    total = F.lit(0)
    for c in columns:
        total = total + F.count_if(F.col(c).isNull())
    return total


def counting_nulls(df: DataFrame, columns: Sequence[str], times: Column | None = None) -> tuple[DataFrame, Observation]:
    """``df``, and the number of its null cells in ``columns``, which is known once ``df`` was written.

    With ``times``, each row counts as so many."""
    seen = Observation()
    nulls = null_cells(df, columns) if times is None else F.sum(times * sum(F.col(c).isNull().cast("long") for c in columns))
    return df.observe(seen, nulls.alias("nulls")), seen


def assert_none_counted(seen: Observation, what: str) -> None:
    """Raise when the written rows held a null; they aren't read again. No rows hold none."""
    n = seen.get.get("nulls")
    if n:
        raise ValueError(f"{what}: {n} null cells remain after filling")
