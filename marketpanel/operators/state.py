"""Model-input state vectors: one row per step of a dataset slice.

Layout: cash, then every ticker's close, then its holdings, then each feature across the
tickers, tickers sorted by name: length 1 + 2N + K·N. A step's rows (its N tickers) are
gathered into one sorted array, so the vector is built from one group of N rows, never more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INITIAL_CASH = 1_000_000.0


def _field(name: str):
    return lambda c: c[name]


def state_vectors(
    rows: DataFrame,
    features: Sequence[str],
    by: str = "basket",
    holdings: DataFrame | None = None,
    cash: float | str = INITIAL_CASH,
    arrays: Sequence[str] = (),
) -> DataFrame:
    """(by, step, tickers, state, *arrays). ``rows`` has (by, step, tic, close, *features) and may
    have ``shares``, the holdings, as may ``holdings`` (by, step, tic, shares); else every holding
    is 0. ``cash`` is an amount or the column of ``rows`` that holds each step's cash. Each column
    named in ``arrays`` is returned beside the state as an array across the tickers."""
    if holdings is not None:
        rows = rows.join(holdings.select(by, "step", "tic", "shares"), [by, "step", "tic"], "left")
    shares = F.coalesce(F.col("shares"), F.lit(0.0)) if "shares" in rows.columns else F.lit(0.0)
    amount = F.max(cash) if isinstance(cash, str) else F.max(F.lit(float(cash)))
    cells = F.struct(
        F.col("tic").alias("tic"),
        F.col("close").cast("double").alias("close"),
        shares.cast("double").alias("shares"),
        *[F.col(f).cast("double").alias(f) for f in (*features, *arrays)],
    )
    grouped = rows.groupBy(by, "step").agg(
        F.sort_array(F.collect_list(cells)).alias("__cells"), amount.alias("__cash")
    )
    parts = [
        F.array("__cash"),
        F.transform("__cells", lambda c: c["close"]),
        F.transform("__cells", lambda c: c["shares"]),
        *[F.transform("__cells", _field(f)) for f in features],
    ]
    return grouped.select(
        by, "step",
        F.transform("__cells", lambda c: c["tic"]).alias("tickers"),
        F.concat(*parts).alias("state"),
        *[F.transform("__cells", _field(a)).alias(a) for a in arrays],
    )
