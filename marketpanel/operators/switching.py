"""Switching between candidate strategies from their equity curves.

Each candidate trades its own account, so the switching decisions depend only on the curves:
``W[j, i]`` is candidate j's account value at step i of an ensemble. Everything is table work
keyed by ensemble; only the schedule's recurrence (leader, baselines and window depend on earlier
decisions) is a sequential scan, one Arrow-batched pandas task per ensemble. An ensemble's rows
are its steps × candidates, bounded by the backtest length, not by the number of ensembles.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from marketpanel.operators.ledger import asof_close

ALPHA = 0.3
WINDOWS = (2, 5, 7)
WARMUP = 10
SCORE_INTERVAL = 5
HMAX = 100
BUY_ALL = 1_000_000.0


def unique_curves(curves: DataFrame) -> DataFrame:
    """Curves with verbatim repeats once (rows equal in (ensemble, candidate, step) are copies)."""
    return curves.dropDuplicates(["ensemble_id", "candidate", "step"])


def _lagged(curves: DataFrame, k: int, name: str) -> DataFrame:
    w = Window.partitionBy("ensemble_id", "candidate").orderBy("step")
    return curves.withColumn(name, F.col("account_value") - F.lag("account_value", k).over(w))


def trailing_reward(curves: DataFrame, intervals: Sequence[int] = WINDOWS) -> DataFrame:
    """(ensemble_id, candidate, step, interval, reward) = W[j, i] - W[j, i - k]; null for i < k."""
    w = Window.partitionBy("ensemble_id", "candidate").orderBy("step")
    cols = {f"__r{k}": F.col("account_value") - F.lag("account_value", k).over(w) for k in intervals}
    wide = curves.withColumns(cols)
    pairs = F.array(*[F.struct(F.lit(k).cast("int").alias("interval"), F.col(f"__r{k}").alias("reward")) for k in intervals])
    return wide.select("ensemble_id", "candidate", "step", F.explode(pairs).alias("__p")).select(
        "ensemble_id", "candidate", "step", "__p.interval", "__p.reward"
    )


def switch_scores(curves: DataFrame, alpha: float = ALPHA, interval: int = SCORE_INTERVAL) -> DataFrame:
    """(ensemble_id, step, candidate, score, leader) for steps >= interval with zero baselines."""
    scored = _lagged(curves, interval, "__r").where(F.col("step") >= interval).withColumn(
        "score",
        F.lit(alpha) * F.col("__r") / F.lit(float(interval)) + F.lit(1 - alpha) * F.col("account_value"),
    )
    top = F.max_by(F.col("candidate"), F.struct(F.col("score"), -F.col("candidate"))).over(
        Window.partitionBy("ensemble_id", "step")
    )
    return scored.select("ensemble_id", "step", "candidate", "score", (F.col("candidate") == top).alias("leader"))


def best_window(curves: DataFrame, windows: Sequence[int] = WINDOWS) -> DataFrame:
    """(ensemble_id, step, best_window, best_total) for steps >= max(windows): the window whose
    reward summed over candidates is largest, the first listed on ties."""
    w = Window.partitionBy("ensemble_id", "candidate").orderBy("step")
    rewards = curves.withColumns(
        {f"__r{k}": F.col("account_value") - F.lag("account_value", k).over(w) for k in windows}
    )
    totals = rewards.where(F.col("step") >= max(windows)).groupBy("ensemble_id", "step").agg(
        *[F.sum(f"__r{k}").alias(f"__t{k}") for k in windows]
    )
    options = F.array(*[
        F.struct(F.col(f"__t{k}").alias("total"), F.lit(-pos).alias("neg_pos"), F.lit(k).alias("window"))
        for pos, k in enumerate(windows)
    ])
    best = F.array_max(options)
    return totals.select(
        "ensemble_id", "step",
        best["window"].cast("int").alias("best_window"),
        best["total"].alias("best_total"),
    )


def _schedule_inputs(curves: DataFrame, windows: Sequence[int], interval: int) -> DataFrame:
    """One row per (ensemble, step, candidate): W, the score reward and the step's best window."""
    lagged = _lagged(curves, interval, "__r")
    bw = best_window(curves, windows).select("ensemble_id", "step", "best_window")
    return lagged.join(bw, ["ensemble_id", "step"], "left").select(
        "ensemble_id", "step", "candidate", "account_value", "__r", "best_window"
    )


def _replay(pdf: pd.DataFrame, alpha: float, windows: Sequence[int], warmup: int, interval: int) -> pd.DataFrame:
    pdf = pdf.sort_values(["step", "candidate"], kind="mergesort")
    steps = np.sort(pdf["step"].unique())
    cands = np.sort(pdf["candidate"].unique())
    wealth = pdf.pivot(index="step", columns="candidate", values="account_value").reindex(index=steps, columns=cands)
    reward = pdf.pivot(index="step", columns="candidate", values="__r").reindex(index=steps, columns=cands)
    best = pdf.drop_duplicates("step").set_index("step")["best_window"].reindex(steps)
    w_mat, r_mat = wealth.to_numpy(dtype="float64"), reward.to_numpy(dtype="float64")
    leader_pos = 0
    baseline = np.zeros(len(cands))
    window = int(windows[0])
    out_phase, out_leader, out_window = [], [], []
    for row, step in enumerate(steps):
        tested = window
        if step < warmup:
            phase = "warmup"
        elif step % window == 0:
            phase = "rebalance"
            scores = alpha * r_mat[row] / float(interval) + (1 - alpha) * (w_mat[row] - baseline)
            scores = np.where(np.isnan(scores), -np.inf, scores)
            top = int(np.argmax(scores))
            if top != leader_pos:
                leader_pos = top
                baseline = w_mat[row].copy()
            bw = best.iloc[row]
            if pd.notna(bw):
                window = int(bw)
        else:
            phase = "hold"
        out_phase.append(phase)
        out_leader.append(int(cands[leader_pos]))
        out_window.append(tested)
    return pd.DataFrame({
        "ensemble_id": pdf["ensemble_id"].iloc[0],
        "step": steps.astype("int64"),
        "phase": out_phase,
        "leader": np.array(out_leader, dtype="int32"),
        "window": np.array(out_window, dtype="int32"),
    })


SCHEDULE_SCHEMA = StructType([
    StructField("ensemble_id", StringType(), True),
    StructField("step", LongType(), True),
    StructField("phase", StringType(), True),
    StructField("leader", IntegerType(), True),
    StructField("window", IntegerType(), True),
])


def switch_schedule(
    curves: DataFrame,
    windows: Sequence[int] = WINDOWS,
    alpha: float = ALPHA,
    warmup: int = WARMUP,
    interval: int = SCORE_INTERVAL,
) -> DataFrame:
    """(ensemble_id, step, phase, leader, window): the switching rule replayed per ensemble.

    Steps below ``warmup`` are warm-up; later a step is a rebalance when step mod window is 0,
    else a hold. A rebalance adopts the top score (lowest candidate on ties), resets baselines
    to current wealth only when the leader changes, then takes the step's best window."""
    if max(windows) > warmup or interval > warmup:
        raise ValueError("every window and the score interval must fit in the warm-up")
    inputs = _schedule_inputs(curves, windows, interval)

    def per_ensemble(pdf: pd.DataFrame) -> pd.DataFrame:
        return _replay(pdf, alpha, windows, warmup, interval)

    return inputs.groupBy("ensemble_id").applyInPandas(per_ensemble, SCHEDULE_SCHEMA)


def sparse_action(actions: DataFrame, holdings: DataFrame, hmax: int = HMAX) -> DataFrame:
    """(ensemble_id, candidate, step, tic, sparse): sell every holding (-held / hmax); the ticker
    with the largest action (first by tic on ties) instead buys ``BUY_ALL`` if that action >= 0."""
    held = holdings.select("ensemble_id", "step", "tic", F.col("shares").alias("__held"))
    joined = actions.join(held, ["ensemble_id", "step", "tic"], "left")
    rank = F.row_number().over(
        Window.partitionBy("ensemble_id", "candidate", "step").orderBy(F.col("action").desc(), F.col("tic"))
    )
    sell = F.lit(0.0) - F.coalesce(F.col("__held"), F.lit(0.0)) / F.lit(float(hmax))  # not -0.0
    return joined.select(
        "ensemble_id", "candidate", "step", "tic",
        F.when((rank == 1) & (F.col("action") >= 0), F.lit(BUY_ALL)).otherwise(sell).alias("sparse"),
    )


def route_actions(schedule: DataFrame, actions: DataFrame, holdings: DataFrame, hmax: int = HMAX) -> DataFrame:
    """(ensemble_id, step, tic, phase, candidate, final_action): candidate 0's action in warm-up,
    the leader's sparse action on a rebalance, 0 on a hold. Only the actions that are used are
    joined, and the sparse rule runs only on rebalance steps."""
    used = schedule.select(
        "ensemble_id", "step", "phase",
        F.when(F.col("phase") == "warmup", F.lit(0))
        .when(F.col("phase") == "rebalance", F.col("leader"))
        .cast("int").alias("candidate"),
    )
    tickers = actions.select("ensemble_id", "step", "tic").distinct()
    rows = tickers.join(used, ["ensemble_id", "step"])
    picked = actions.join(
        used.where(F.col("candidate").isNotNull()).select("ensemble_id", "step", "candidate"),
        ["ensemble_id", "step", "candidate"], "left_semi",
    )
    rebalance_steps = used.where(F.col("phase") == "rebalance").select("ensemble_id", "step")
    sparse = sparse_action(picked.join(rebalance_steps, ["ensemble_id", "step"], "left_semi"), holdings, hmax)
    out = (
        rows.join(picked.select("ensemble_id", "step", "candidate", "tic", "action"),
                  ["ensemble_id", "step", "candidate", "tic"], "left")
        .join(sparse, ["ensemble_id", "step", "candidate", "tic"], "left")
    )
    final = (
        F.when(F.col("phase") == "warmup", F.col("action"))
        .when(F.col("phase") == "rebalance", F.col("sparse"))
        .otherwise(F.lit(0.0))
    )
    return out.select("ensemble_id", "step", "tic", "phase", "candidate", final.alias("final_action"))


def selection_counts(schedule: DataFrame, ensembles: DataFrame, n_candidates: int = 5) -> DataFrame:
    """(ensemble_id, candidate, selections, total): rebalances won by each of the candidates from 0 to
    ``n_candidates`` - 1, zeros kept, for every ensemble_id of ``ensembles``."""
    rebalances = schedule.where(F.col("phase") == "rebalance")
    won = rebalances.groupBy("ensemble_id", F.col("leader").alias("candidate")).agg(
        F.count(F.lit(1)).alias("selections")
    )
    totals = rebalances.groupBy("ensemble_id").agg(F.count(F.lit(1)).alias("total"))
    return (
        ensembles.select("ensemble_id").distinct()
        .withColumn("candidate", F.explode(F.sequence(F.lit(0), F.lit(n_candidates - 1))))
        .join(won, ["ensemble_id", "candidate"], "left")
        .join(totals, "ensemble_id", "left")
        .select(
            "ensemble_id", "candidate",
            F.coalesce("selections", F.lit(0)).cast("long").alias("selections"),
            F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        )
    )


def executing_account(
    holdings: DataFrame,
    curves: DataFrame,
    prices: DataFrame,
    initial: float = 1_000_000.0,
    cost: float = 0.001,
) -> DataFrame:
    """(ensemble_id, step, date, cash, account_value) of the account that executes the routed
    orders, valued from its recorded holdings.

    The account starts with ``initial`` cash and no shares: holdings recorded before step 0 do not
    count, nor do those of a ticker that had no price yet at the step before, where they would have
    been bought.
    The trade at step i is the change from the holdings before step i to those before step i + 1
    (absent holdings are 0), executed at the close of the step's date with a proportional ``cost``.
    cash is the amount before the step's trades; account_value adds the holdings before the step at
    its close. Prices are (date, tic, close), taken as of the date (the latest close on or before it).
    """
    keys = ["ensemble_id", "step", "tic"]
    steps = curves.select("ensemble_id", "step", "date").dropDuplicates(["ensemble_id", "step"])
    bought_on = steps.select("ensemble_id", (F.col("step") + 1).alias("step"), "date")
    recorded = holdings.join(bought_on, ["ensemble_id", "step"])
    bought = recorded.join(asof_close(recorded, prices), ["tic", "date"]).where(F.col("price").isNotNull())
    held = bought.select(*keys, F.col("shares").alias("__held"))
    upcoming = held.select("ensemble_id", (F.col("step") - 1).alias("step"), "tic", F.col("__held").alias("__next"))
    cells = held.join(upcoming, keys, "full").join(steps, ["ensemble_id", "step"]).select(
        *keys, "date",
        F.coalesce("__held", F.lit(0.0)).alias("__held"),
        (F.coalesce("__next", F.lit(0.0)) - F.coalesce("__held", F.lit(0.0))).alias("__trade"),
    )
    notional = F.col("__trade") * F.col("price")
    # every share held was bought at a known price, so none is missing here
    per_step = cells.join(asof_close(cells, prices), ["tic", "date"]).groupBy("ensemble_id", "step").agg(
        F.sum(F.when(F.col("__trade") != 0, notional + F.lit(cost) * F.abs(notional))).alias("__flow"),
        F.sum(F.when(F.col("__held") != 0, F.col("__held") * F.col("price"))).alias("__value"),
    )
    earlier = Window.partitionBy("ensemble_id").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    spent = F.coalesce(F.sum("__flow").over(earlier), F.lit(0.0))
    return steps.join(per_step, ["ensemble_id", "step"], "left").withColumn("cash", F.lit(initial) - spent).select(
        "ensemble_id", "step", "date", "cash",
        (F.col("cash") + F.coalesce("__value", F.lit(0.0))).alias("account_value"),
    )
