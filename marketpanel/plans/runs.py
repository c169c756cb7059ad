"""Backtest, training-log and ledger jobs over the recorded run tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import runs as R
from marketpanel.operators.attribution import gain_attribution
from marketpanel.operators.indicators import INDICATORS, add_indicators
from marketpanel.operators.ledger import (
    backtest_states, index_comparison, series_statistics, strategy_and_index, strategy_values, value_ledger,
)
from marketpanel.operators.panel import unique_daily
from marketpanel.operators.portfolio import fit_portfolios, held_values, history_moments
from marketpanel.session import scratch_path
from marketpanel.sources.files import stage, write_panel
from marketpanel.sources.runfiles import read_equity_files, read_progress_logs
from marketpanel.sources.tables import read_table


def _equity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_equity")


def _chosen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.chosen_points(_equity(spark, tables_dir))


def discover_equity_runs_job(spark, tables_dir):
    return R.discover_equity_runs(_equity(spark, tables_dir))


def run_labels_job(spark, tables_dir):
    return R.run_labels(R.discover_equity_runs(_equity(spark, tables_dir)))


def progress_axis_job(spark, tables_dir):
    return R.progress_axis(_chosen(spark, tables_dir))


def cumulative_return_job(spark, tables_dir):
    return R.cumulative_return(_chosen(spark, tables_dir))


def drawdown_job(spark, tables_dir):
    return R.drawdown(_chosen(spark, tables_dir))


def backtest_run_comparison_job(spark, tables_dir):
    return R.run_comparison(_equity(spark, tables_dir))


def backtest_comparison_curves_job(spark, tables_dir, labels: list[str] | None = None):
    return R.comparison_curves(_equity(spark, tables_dir), labels)


def experiment_overview_job(spark, tables_dir):
    return R.experiment_overview(_equity(spark, tables_dir), read_table(spark, tables_dir, "train_progress"))


def _closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_daily(read_table(spark, tables_dir, "daily_bars")).select("date", "tic", "close")


def backtest_gain_attribution_job(spark, tables_dir):
    """Each backtest's profit by month and ticker."""
    return gain_attribution(read_table(spark, tables_dir, "trade_fills"), _closes(spark, tables_dir))


def mean_variance_comparison_job(spark, tables_dir):
    """Each backtest beside the mean-variance portfolio of its stocks, which is fitted on the history
    before the first fill and then held: its weights in ticker order, and return, Sharpe ratio and
    maximum drawdown of both as fractions."""
    fills, prices = read_table(spark, tables_dir, "trade_fills"), _closes(spark, tables_dir)
    portfolios = stage(fit_portfolios(history_moments(fills, prices)), spark, "portfolios")
    strategy = series_statistics(strategy_values(fills, prices), "strategy").select("run", "strategy_return")
    held = series_statistics(held_values(fills, prices, portfolios), "portfolio")
    fitted = portfolios.select("run", "weights", (F.col("ratio") * 252**0.5).alias("fitted_sharpe"))
    runs = fills.select("run").distinct()
    return runs.join(fitted, "run", "left").join(strategy, "run", "left").join(held, "run", "left").select(
        "run", "weights", "fitted_sharpe", "strategy_return", "portfolio_return", "portfolio_sharpe", "portfolio_max_drawdown"
    )


def backtest_index_comparison_job(spark, tables_dir):
    prices = _closes(spark, tables_dir)
    values = strategy_and_index(read_table(spark, tables_dir, "trade_fills"), prices)
    return index_comparison(stage(values, spark, "strategy-and-index"))


def backtest_state_vectors_job(spark, tables_dir):
    bars = unique_daily(read_table(spark, tables_dir, "daily_bars")).select("date", "tic", "high", "low", "close")
    indicators = add_indicators(bars, keys=["tic"], order="date").select("date", "tic", "close", *INDICATORS)
    return backtest_states(read_table(spark, tables_dir, "trade_fills"), indicators)


def backtest_performance_report_job(spark, tables_dir):
    return R.performance_stats(_equity(spark, tables_dir))


def metric_log_long_job(spark, tables_dir):
    return R.metric_log_long(read_table(spark, tables_dir, "train_progress"))


def training_log_curves_job(spark, tables_dir, smooth: int = 1):
    return R.metric_curves(R.metric_log_long(read_table(spark, tables_dir, "train_progress")), smooth)


def ledger_valuation_job(spark, tables_dir, out: str | None = None) -> DataFrame:
    """Value every run's fills and write (date, account_value) per run with a header, to ``out`` or
    a new folder below the shared one."""
    fills = read_table(spark, tables_dir, "trade_fills")
    prices = _closes(spark, tables_dir)
    ledger = stage(value_ledger(fills, prices), spark, "ledger")
    results = ledger.select("run", "date", "account_value")
    write_panel(results, out or scratch_path(spark, "ledger-results"), keys=["date"], partition_by=["run"])
    return ledger


def write_ledger_results(spark, tables_dir) -> str:
    path = scratch_path(spark, "ledger-results")
    ledger_valuation_job(spark, tables_dir, out=path)
    return path


def compare_result_files(spark: SparkSession, root: str) -> DataFrame:
    """The run comparison of the ``results.csv`` files found under ``root`` on disk."""
    return R.run_comparison(read_equity_files(spark, root))


def report_result_files(spark: SparkSession, root: str) -> DataFrame:
    """Performance statistics of every ``results.csv`` file found under ``root`` on disk."""
    return R.performance_stats(read_equity_files(spark, root))


def curves_of_log_files(spark: SparkSession, root: str, smooth: int = 1) -> DataFrame:
    """Smoothed training curves of the ``progress.csv`` logs found under ``root`` on disk."""
    return R.metric_curves(R.metric_log_long(read_progress_logs(spark, root)), smooth)
