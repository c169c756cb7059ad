"""How evenly two ways of cutting a session into bars sample a basket, and what features tell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.clean import SESSION_MINUTES


def clock_bars(dollar: DataFrame, thresholds: DataFrame) -> DataFrame:
    """(basket, exchange_time, bar, dollar): each session cut into num_bars_per_day bars of equal time.

    ``bar`` rises with time over all dates; the numbers of days without a session are left out."""
    open_minute = F.min("exchange_time").over(Window.partitionBy("basket", "exchange_date"))
    minute = F.timestamp_diff("MINUTE", open_minute, F.col("exchange_time"))
    n = F.col("num_bars_per_day")
    return dollar.join(thresholds.select("basket", "num_bars_per_day"), "basket").select(
        "basket", "exchange_time",
        (F.unix_date("exchange_date").cast("long") * n + F.floor(minute * n / SESSION_MINUTES)).alias("bar"), "dollar",
    )


def correlation(x: str, y: str):
    """Pearson correlation of two columns over the rows that have both; null where one never varies."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    a, b = F.when(both, F.col(x)), F.when(both, F.col(y))
    found = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when((F.min(a) < F.max(a)) & (F.min(b) < F.max(b)), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), found)))


def sampling_quality(minutes: DataFrame, panel: DataFrame) -> DataFrame:
    """(basket, scheme, bars, value_cv, kurtosis, autocorrelation) of each scheme's bars.

    ``minutes`` holds (basket, scheme, exchange_time, bar, dollar), ``panel`` the closes. value_cv is
    the spread of the bars' traded value over its mean; the other two are about the tickers' returns
    from bar to bar, all tickers together. Only the closes of each bar's last minute leave the panel."""
    bars = minutes.groupBy("basket", "scheme", "bar").agg(
        F.sum("dollar").alias("value"), F.max("exchange_time").alias("exchange_time")
    )
    values = bars.groupBy("basket", "scheme").agg(
        F.count(F.lit(1)).alias("bars"), F.try_divide(F.stddev_samp("value"), F.avg("value")).alias("value_cv")
    )
    closes = panel.select("basket", "exchange_time", "tic", "close").join(bars.drop("value"), ["basket", "exchange_time"])
    series = Window.partitionBy("basket", "scheme", "tic").orderBy("bar")
    returns = closes.withColumn("ret", F.try_divide(F.col("close"), F.lag("close").over(series)) - 1)
    shape = returns.withColumn("before", F.lag("ret").over(series)).groupBy("basket", "scheme").agg(
        F.when(F.min("ret") < F.max("ret"), F.kurtosis("ret")).alias("kurtosis"), correlation("ret", "before").alias("autocorrelation")
    )
    return values.join(shape, ["basket", "scheme"]).select("basket", "scheme", "bars", "value_cv", "kurtosis", "autocorrelation")


def feature_correlations(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """(basket, feature, other, n, correlation) for each two features, and for each feature with the
    ticker's return up to the next bar (``next_return``).

    ``rows`` holds (basket, bar_id, tic, close) and the features. Each pair is one group, whose sums are
    combined before the shuffle; the pair the other way round copies its result."""
    following = F.lead("close").over(Window.partitionBy("basket", "tic").orderBy("bar_id"))
    known = rows.withColumn("next_return", F.try_divide(following, F.col("close")) - 1)
    names = [*features, "next_return"]
    pairs = F.array(*(
        F.struct(F.lit(a).alias("feature"), F.lit(b).alias("other"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for i, a in enumerate(names) for b in names[i + 1 :]
    ))
    once = known.select("basket", F.inline(pairs)).groupBy("basket", "feature", "other").agg(
        F.count_if(F.col("x").isNotNull() & F.col("y").isNotNull()).alias("n"), correlation("x", "y").alias("correlation")
    )
    directions = F.array(F.struct("feature", "other"), F.struct(F.col("other").alias("feature"), F.col("feature").alias("other")))
    return once.select("basket", F.inline(directions), "n", "correlation").where("feature <> 'next_return'")
