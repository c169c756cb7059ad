"""Strategy-switching jobs over the recorded candidate curves, actions and holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import switching as S
from marketpanel.operators.panel import unique_daily
from marketpanel.operators.runs import performance_stats
from marketpanel.session import scratch_path
from marketpanel.sources.files import stage, write_panel
from marketpanel.sources.tables import read_table


def _curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.unique_curves(read_table(spark, tables_dir, "switch_curves"))


def _schedule(spark, tables_dir) -> DataFrame:
    return S.switch_schedule(_curves(spark, tables_dir))


def _staged_schedule(spark: SparkSession, curves: DataFrame) -> DataFrame:
    """The replayed schedule written once to the shared folder, for jobs that read it in several
    branches: each branch would otherwise replay the per-ensemble recurrence again."""
    return stage(S.switch_schedule(curves), spark, "switch-schedule")


def trailing_reward_job(spark, tables_dir):
    return S.trailing_reward(_curves(spark, tables_dir))


def switch_scores_job(spark, tables_dir):
    return S.switch_scores(_curves(spark, tables_dir))


def best_window_job(spark, tables_dir):
    return S.best_window(_curves(spark, tables_dir))


def switch_schedule_job(spark, tables_dir):
    return _schedule(spark, tables_dir)


def sparse_action_job(spark, tables_dir):
    return S.sparse_action(read_table(spark, tables_dir, "switch_actions"), read_table(spark, tables_dir, "switch_holdings"))


def route_actions_job(spark, tables_dir):
    return S.route_actions(
        _staged_schedule(spark, _curves(spark, tables_dir)),
        read_table(spark, tables_dir, "switch_actions"),
        read_table(spark, tables_dir, "switch_holdings"),
    )


def selection_counts_job(spark, tables_dir):
    curves = _curves(spark, tables_dir)
    return S.selection_counts(_staged_schedule(spark, curves), curves)


def strategy_switch_backtest_job(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Run the switching ensembles: per (ensemble, step) the replayed schedule, the routed actions in
    ticker order and the executing account's cash and value.

    Written below ``out`` (or a new folder in the shared one): ``results``, each ensemble's (date,
    account_value); ``selections``, the rebalances each candidate won; ``statistics``, the return,
    volatility, Sharpe ratio and maximum drawdown of each ensemble."""
    curves = _curves(spark, tables_dir)
    actions = read_table(spark, tables_dir, "switch_actions")
    holdings = read_table(spark, tables_dir, "switch_holdings")
    prices = unique_daily(read_table(spark, tables_dir, "daily_bars")).select("date", "tic", "close")
    schedule = _staged_schedule(spark, curves)
    account = stage(S.executing_account(holdings, curves, prices), spark, "switch-account")

    out = out or scratch_path(spark, "switch-backtest")
    write_panel(account.select("ensemble_id", "date", "account_value"), f"{out}/results", ["date"], ["ensemble_id"])
    write_panel(S.selection_counts(schedule, curves), f"{out}/selections", ["ensemble_id", "candidate"])
    stats = performance_stats(account.withColumnsRenamed({"ensemble_id": "path", "step": "line"}))
    write_panel(stats.withColumnRenamed("path", "ensemble_id"), f"{out}/statistics", ["ensemble_id"])

    routed = S.route_actions(schedule, actions, holdings).groupBy("ensemble_id", "step").agg(
        F.sort_array(F.collect_list(F.struct("tic", "final_action"))).alias("__cells")
    )
    return (
        schedule.join(account, ["ensemble_id", "step"])
        .join(routed, ["ensemble_id", "step"], "left")
        .select(
            "ensemble_id", "step", "date", "phase", "leader", "window",
            F.col("__cells.final_action").alias("actions"), "cash", "account_value",
        )
    )
