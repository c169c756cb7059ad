"""Valuing a given table of executed trades (no order is decided or clipped here).

Holdings are running shares per ticker; cash is the initial amount minus the running signed
notional and proportional costs; account value adds holdings at the latest known close.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.indicators import INDICATORS
from marketpanel.operators.runs import performance_stats
from marketpanel.operators.state import state_vectors


def asof_row(points: DataFrame, series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(tic, date, *columns) for each distinct (tic, date) of ``points``: the values of the ticker's
    latest ``series`` row dated on or before the date, null if there is none.

    An as-of join written as a union and a forward fill per ticker, so the price history is
    scanned once whatever the number of runs asking for it."""
    row = F.struct(*columns)
    known = series.select("tic", "date", row.alias("__row"), F.lit(0).alias("__ask"))
    asked = points.select("tic", "date").distinct().withColumn("__ask", F.lit(1))
    w = Window.partitionBy("tic").orderBy("date", "__ask").rowsBetween(Window.unboundedPreceding, 0)
    tagged = known.unionByName(asked, allowMissingColumns=True)
    return tagged.withColumn("__row", F.last("__row", ignorenulls=True).over(w)).where("__ask = 1").select(
        "tic", "date", *[F.col(f"__row.{c}").alias(c) for c in columns]
    )


def asof_close(points: DataFrame, prices: DataFrame) -> DataFrame:
    """(tic, date, price) for each distinct (tic, date) of ``points``: the latest known close."""
    known = prices.where(F.col("close").isNotNull())
    return asof_row(points, known, ["close"]).withColumnRenamed("close", "price")


def value_ledger(
    fills: DataFrame,
    prices: DataFrame,
    initial: float = 1_000_000.0,
    cost: float = 0.001,
    reward_scaling: float = 1e-4,
    steps: DataFrame | None = None,
) -> DataFrame:
    """(run, step, date, cash, account_value, reward) per step that has fills, or per row of
    ``steps`` (run, step, date), which must hold every step of the fills.

    ``fills``: (run, step, date, tic, shares), where costs are due for each row; ``prices``: (date,
    tic, close), one row per key. A missing price needed by a fill makes cash null from then on;
    one needed to value a holding makes that step's account value null."""
    steps = steps if steps is not None else fills.select("run", "step", "date").distinct()
    tickers = fills.select("run", "tic").distinct()
    traded = fills.groupBy("run", "step", "tic").agg(F.sum("shares").alias("__fill"), F.sum(F.abs("shares")).alias("__turnover"))
    grid = steps.join(tickers, "run").join(traded, ["run", "step", "tic"], "left")
    held = F.sum(F.coalesce(F.col("__fill"), F.lit(0.0))).over(
        Window.partitionBy("run", "tic").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    )
    grid = grid.withColumn("__held", held)
    priced = grid.join(asof_close(grid, prices), ["tic", "date"], "left")
    spent_on_fills = (F.col("__fill") + F.lit(cost) * F.col("__turnover")) * F.col("price")
    per_step = priced.groupBy("run", "step", "date").agg(
        F.sum(spent_on_fills).alias("__flow"),
        F.count_if(F.col("__fill").isNotNull() & F.col("price").isNull()).alias("__flow_missing"),
        F.sum(F.when(F.col("__held") != 0, F.col("__held") * F.col("price"))).alias("__value"),
        F.count_if((F.col("__held") != 0) & F.col("price").isNull()).alias("__value_missing"),
    )
    past = Window.partitionBy("run").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    spent = F.sum(F.coalesce(F.col("__flow"), F.lit(0.0))).over(past)
    broken = F.sum("__flow_missing").over(past) > 0
    cash = F.when(~broken, F.lit(initial) - spent)
    valued = per_step.withColumn("cash", cash).withColumn(
        "account_value",
        F.when(F.col("__value_missing") == 0, F.col("cash") + F.coalesce(F.col("__value"), F.lit(0.0))),
    )
    prev = F.lag("account_value").over(Window.partitionBy("run").orderBy("step"))
    return valued.select(
        "run", "step", "date", "cash", "account_value",
        ((F.col("account_value") - prev) * F.lit(reward_scaling)).alias("reward"),
    )


def trading_days(fills: DataFrame, prices: DataFrame) -> DataFrame:
    """(run, step, date): a run's fill dates and every price date of its tickers between its first
    and last fill, numbered from 0."""
    spans = fills.groupBy("run").agg(F.min("date").alias("__first"), F.max("date").alias("__last"))
    tickers = fills.select("run", "tic").distinct().join(spans, "run")
    quoted = prices.select("tic", "date").join(tickers, "tic").where(F.col("date").between(F.col("__first"), F.col("__last")))
    days = quoted.select("run", "date").unionByName(fills.select("run", "date")).distinct()
    order = Window.partitionBy("run").orderBy("date")
    return days.select("run", (F.row_number().over(order) - 1).cast("long").alias("step"), "date")


def strategy_values(fills: DataFrame, prices: DataFrame) -> DataFrame:
    """(run, step, date, strategy): each run's account value on each of its :func:`trading_days`."""
    days = trading_days(fills, prices)
    dated = fills.select("run", "date", "tic", "shares").join(days, ["run", "date"])
    return value_ledger(dated, prices, steps=days).select("run", "step", "date", F.col("account_value").alias("strategy"))


def strategy_and_index(fills: DataFrame, prices: DataFrame) -> DataFrame:
    """(run, step, date, strategy, index) per trading day: the run's account value, and the sum of the
    latest closes of those of its tickers that have one on the first day."""
    cells = trading_days(fills, prices).join(fills.select("run", "tic").distinct(), "run")
    priced = cells.join(asof_close(cells, prices), ["tic", "date"]).where(F.col("price").isNotNull())
    members = priced.where("step = 0").select("run", "tic")
    index = priced.join(members, ["run", "tic"], "left_semi").groupBy("run", "step").agg(F.sum("price").alias("index"))
    return strategy_values(fills, prices).join(index, ["run", "step"], "left")


def series_statistics(values: DataFrame, name: str) -> DataFrame:
    """(run, {name}_return, {name}_sharpe, {name}_max_drawdown) of a column of values by run and step."""
    series = values.select(F.col("run").alias("path"), F.col("step").alias("line"), F.col(name).alias("account_value"))
    return performance_stats(series).select(
        F.col("path").alias("run"), F.col("cumulative_return").alias(f"{name}_return"),
        F.col("sharpe").alias(f"{name}_sharpe"), F.col("max_drawdown").alias(f"{name}_max_drawdown"),
    )


def index_comparison(values: DataFrame) -> DataFrame:
    """Return, Sharpe ratio and maximum drawdown of each run of :func:`strategy_and_index` beside
    those of its index, as fractions: (run, days, {strategy, index}_return, excess_return, {strategy,
    index}_sharpe, {strategy, index}_max_drawdown). Pass a written table, as it is read several times."""
    out = values.groupBy("run").agg(F.count(F.lit(1)).cast("long").alias("days"))
    for name in ("strategy", "index"):
        out = out.join(series_statistics(values, name), "run", "left")
    return out.select(
        "run", "days", "strategy_return", "index_return",
        (F.col("strategy_return") - F.col("index_return")).alias("excess_return"),
        "strategy_sharpe", "index_sharpe", "strategy_max_drawdown", "index_max_drawdown",
    )


def backtest_states(
    fills: DataFrame, indicators: DataFrame, initial: float = 1_000_000.0, cost: float = 0.001
) -> DataFrame:
    """(run, step, date, state, trades): what a policy saw before each step's fills, and the shares
    it then traded, across the run's tickers in name order.

    ``indicators`` holds (tic, date, close, *INDICATORS), one row per key. ``state`` is laid out as
    in :func:`state_vectors`: cash, closes, holdings, then each indicator, all taken from the
    ticker's latest row on or before the date. A value that is not known is null in its place, and
    a fill without a price makes later cash null."""
    steps = fills.select("run", "step", "date").distinct()
    cells = steps.join(fills.select("run", "tic").distinct(), "run").join(
        fills.select("run", "step", "tic", F.col("shares").alias("__fill")), ["run", "step", "tic"], "left"
    )
    rows = cells.join(asof_row(cells, indicators, ["close", *INDICATORS]), ["tic", "date"], "left")
    notional = F.col("__fill") * F.col("close")
    flows = rows.where(F.col("__fill").isNotNull()).groupBy("run", "step").agg(
        F.sum(notional + F.lit(cost) * F.abs(notional)).alias("__flow"),
        F.count_if(notional.isNull()).alias("__missing"),
    )
    earlier = Window.partitionBy("run").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("__flow").over(earlier), F.lit(0.0))
    known = F.coalesce(F.sum("__missing").over(earlier), F.lit(0)) == 0
    cash = flows.select("run", "step", F.when(known, F.lit(initial) - spent).alias("cash"))
    past = Window.partitionBy("run", "tic").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    held = rows.withColumns({
        "shares": F.coalesce(F.sum("__fill").over(past), F.lit(0.0)),
        "trades": F.coalesce("__fill", F.lit(0.0)),
    })
    vectors = state_vectors(held.join(cash, ["run", "step"]), INDICATORS, by="run", cash="cash", arrays=["trades"])
    return vectors.join(steps, ["run", "step"]).select("run", "step", "date", "state", "trades")
