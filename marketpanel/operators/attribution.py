"""Where a backtest's profit comes from: each month's gain on each ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.ledger import asof_close


def gain_attribution(fills: DataFrame, prices: DataFrame, cost: float = 0.001) -> DataFrame:
    """(run, month, tic, traded, cost, holding, gain) for every month from a run's first to its last
    fill and every ticker it trades, months without fills included.

    A month's gain is what the holding is worth at its end (in the last month, on the day of the last
    fill), less its worth a month before and what was paid for shares and costs. A run's gains
    add up to its profit. ``fills`` and ``prices`` are those of
    :func:`~marketpanel.operators.ledger.value_ledger`; a value that needs a missing price is null.

    Month ends are rows among the fills, so that one as-of lookup prices both."""
    spans = fills.groupBy("run").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    first_month, last_month = F.trunc("first", "month"), F.trunc("last", "month")
    months = spans.select("run", "last", F.explode(F.sequence(first_month, last_month, F.expr("interval 1 month"))).alias("start"))
    ends = months.join(fills.select("run", "tic").distinct(), "run").select(
        "run", "tic", F.least(F.last_day("start"), "last").alias("date"), F.lit(0.0).alias("shares"), F.lit(True).alias("is_end")
    )
    rows = fills.select("run", "tic", "date", "shares", F.lit(False).alias("is_end")).unionByName(ends)
    priced = rows.join(asof_close(rows, prices), ["tic", "date"], "left")
    paid = F.when(~F.col("is_end"), F.col("shares") * F.col("price"))
    complete = F.count_if(~F.col("is_end") & F.col("price").isNull()) == 0
    cells = priced.groupBy("run", F.date_format("date", "yyyy-MM").alias("month"), "tic").agg(
        F.when(complete, F.coalesce(F.sum(F.abs(paid)), F.lit(0.0))).alias("traded"),
        F.when(complete, F.coalesce(F.sum(paid), F.lit(0.0))).alias("paid"),
        F.sum("shares").alias("bought"),
        F.max(F.when(F.col("is_end"), F.col("price"))).alias("price"),
    )
    series = Window.partitionBy("run", "tic").orderBy("month")
    held = cells.withColumn("holding", F.sum("bought").over(series.rowsBetween(Window.unboundedPreceding, 0)))
    worth = held.withColumn("worth", F.when(F.col("holding") == 0, 0.0).otherwise(F.col("holding") * F.col("price")))
    before = F.lag("worth", 1, 0.0).over(series)
    return worth.withColumn("cost", F.lit(cost) * F.col("traded")).select(
        "run", "month", "tic", "traded", "cost", "holding",
        (F.col("worth") - before - F.col("paid") - F.col("cost")).alias("gain"),
    )
