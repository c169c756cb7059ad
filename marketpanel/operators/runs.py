"""Backtest and training-run analytics over many runs at once.

Equity rows are (path, line, date, account_value): one backtest result file per path, points in
line order. Training logs are (path, row, time_total_timesteps, metrics...). Every operator is
keyed by path, so runs are independent and partition cleanly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpanel.operators.fill import last_present
from marketpanel.schemas import TRAIN_METRICS

PREFERRED_SUFFIX = "/results/results.csv"
FALLBACK_NAME = "results.csv"


def discover_equity_runs(equity: DataFrame) -> DataFrame:
    """(path, exp_dir, points, chosen) per distinct file.

    Candidates are the ``…/results/results.csv`` files if any exist, else every file named
    ``results.csv``; a candidate is chosen unless all its account values are null."""
    files = equity.groupBy("path").agg(
        F.count(F.lit(1)).cast("long").alias("points"),
        F.count("account_value").alias("__values"),
    )
    preferred = F.col("path").endswith(PREFERRED_SUFFIX)
    named = F.element_at(F.split(F.col("path"), "/"), -1) == F.lit(FALLBACK_NAME)
    any_preferred = files.agg(F.max(preferred.cast("int"))).scalar() > 0
    parent = F.regexp_replace(F.col("path"), "/[^/]*$", "")
    exp_dir = F.when(parent.endswith("/results"), F.regexp_replace(parent, "/results$", "")).when(
        parent == "results", F.lit("")
    ).otherwise(parent)
    candidate = F.when(any_preferred, preferred).otherwise(named)
    return files.select(
        "path",
        exp_dir.alias("exp_dir"),
        "points",
        (candidate & (F.col("__values") > 0)).alias("chosen"),
    )


def chosen_points(equity: DataFrame, runs: DataFrame | None = None) -> DataFrame:
    """The equity rows of chosen files."""
    runs = runs if runs is not None else discover_equity_runs(equity)
    return equity.join(runs.where("chosen").select("path"), "path", "left_semi")


def run_labels(runs: DataFrame) -> DataFrame:
    """(path, label): the shortest trailing part of exp_dir that no other chosen run shares, else
    the whole exp_dir. Suffixes of every depth are counted with one aggregate, so runs are never
    compared pairwise."""
    chosen = runs.where("chosen").select("path", "exp_dir", F.split("exp_dir", "/").alias("__parts"))
    depth = F.size("__parts")
    max_depth = chosen.agg(F.max(depth)).scalar()
    with_k = chosen.withColumn("__k", F.explode(F.sequence(F.lit(1), F.greatest(max_depth, F.lit(1)))))
    k = F.col("__k")
    suffix = F.array_join(F.slice("__parts", -F.least(k, depth), F.least(k, depth)), "/")
    suffixes = with_k.withColumn("__suffix", suffix)
    # one map-side-combined aggregate finds the suffixes that a single run has, and that run: runs
    # that share a suffix (a common experiment name) never meet in one task
    single = suffixes.groupBy("__k", "__suffix").agg(
        F.count(F.lit(1)).alias("__n"), F.min("path").alias("path"), F.min(F.size("__parts")).alias("__depth")
    ).where((F.col("__n") == 1) & (F.col("__k") < F.col("__depth")))
    best = single.groupBy("path").agg(F.min_by("__suffix", "__k").alias("__label"))
    return chosen.join(best, "path", "left").select("path", F.coalesce("__label", "exp_dir").alias("label"))


def given_labels(runs: DataFrame, labels: Sequence[str]) -> DataFrame:
    """(path, label): the caller's ``labels``, one per chosen run in path order, exactly as given.
    A list that does not have one label per run raises ``ValueError``."""
    chosen = runs.where("chosen").select("path")
    count = chosen.count()
    if count != len(labels):
        raise ValueError(f"{len(labels)} labels given for {count} runs")
    numbered = chosen.select("path", F.row_number().over(Window.orderBy("path")).alias("__position"))
    given = runs.sparkSession.createDataFrame(list(enumerate(labels, 1)), "__position int, label string")
    return numbered.join(given, "__position").select("path", "label")


SEGMENT_LINES = 1 << 16


# Running values along a run are computed per segment of ``segment_lines`` consecutive lines and
# completed from a one-row-per-segment table windowed over the run's segments, so no task sorts
# a whole result file however long it is.

def _segmented(points: DataFrame, segment_lines: int) -> DataFrame:
    return points.withColumn("__seg", F.floor(F.col("line") / F.lit(segment_lines)).cast("long"))


def _in_segment():
    return Window.partitionBy("path", "__seg").orderBy("line")


def _earlier_segments():
    return Window.partitionBy("path").orderBy("__seg").rowsBetween(Window.unboundedPreceding, -1)


def with_running_peak(points: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """Adds ``__peak``: the largest non-null account_value at lines up to and including the row."""
    s = _segmented(points, segment_lines)
    inside = F.max("account_value").over(_in_segment().rowsBetween(Window.unboundedPreceding, 0))
    segs = s.groupBy("path", "__seg").agg(F.max("account_value").alias("__seg_max"))
    prior = segs.select("path", "__seg", F.max("__seg_max").over(_earlier_segments()).alias("__prior"))
    return (
        s.withColumn("__inside", inside).join(prior, ["path", "__seg"])
        .withColumn("__peak", F.greatest("__inside", "__prior"))
        .drop("__inside", "__prior", "__seg")
    )


def with_point_index(points: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """Adds ``__i``: the row's position in its run in line order, from 0."""
    s = _segmented(points, segment_lines)
    segs = s.groupBy("path", "__seg").agg(F.count(F.lit(1)).alias("__n"))
    prior = segs.select("path", "__seg", F.coalesce(F.sum("__n").over(_earlier_segments()), F.lit(0)).alias("__prior"))
    return (
        s.withColumn("__inside", F.row_number().over(_in_segment()))
        .join(prior, ["path", "__seg"])
        .withColumn("__i", (F.col("__prior") + F.col("__inside") - 1).cast("long"))
        .drop("__inside", "__prior", "__seg")
    )


def with_previous_value(values: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """Adds ``__prev``: the account_value of the run's previous row in line order (rows with a
    value only, so it is the previous non-null value); null on the first row."""
    s = _segmented(values, segment_lines)
    segs = s.groupBy("path", "__seg").agg(F.max_by("account_value", "line").alias("__seg_last"))
    prior = segs.select("path", "__seg", F.last("__seg_last", ignorenulls=True).over(_earlier_segments()).alias("__prior"))
    return (
        s.withColumn("__inside", F.lag("account_value").over(_in_segment()))
        .join(prior, ["path", "__seg"])
        .withColumn("__prev", F.coalesce("__inside", "__prior"))
        .drop("__inside", "__prior", "__seg")
    )


def wall_clock(text: str = "date"):
    """The date text as wall-clock time ('yyyy-MM-dd HH:mm:ss' or 'yyyy-MM-dd'); any other text and
    an impossible date give null."""
    well_formed = F.col(text).rlike(r"^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?$")
    return F.when(well_formed, F.col(text).try_cast("timestamp_ntz"))


def _position_share(i: str, n: str):
    return F.when(F.col(n) > 1, F.col(i) / (F.col(n) - 1)).otherwise(F.lit(0.0)).cast("double")


def _percent_change(value, base):
    """(value / base - 1) × 100, null where the base is 0."""
    return (F.try_divide(value, F.when(base != 0, base)) - 1) * 100


def progress_axis(points: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """(path, line, x_date, x_frac): the point's :func:`wall_clock` time and its position
    i / (n - 1), 0 for a one-point run."""
    # the point count is a map-side-combined aggregate, not a window buffering the whole run
    sizes = points.groupBy("path").agg(F.count(F.lit(1)).alias("__n"))
    return with_point_index(points, segment_lines).join(sizes, "path").select(
        "path", "line", wall_clock().alias("x_date"), _position_share("__i", "__n").alias("x_frac")
    )


def comparison_curves(equity: DataFrame, labels: Sequence[str] | None = None,
                      segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """(path, line, label, x_date, x_frac, cum_return, drawdown) of every point of the chosen runs,
    ready to plot on a common axis. ``labels`` replace the automatic ones (:func:`given_labels`).
    Points without a value or a valid date stay, with null where nothing can be known."""
    runs = discover_equity_runs(equity)
    points = chosen_points(equity, runs)
    per_run = points.groupBy("path").agg(
        F.count(F.lit(1)).alias("__n"), F.min_by("account_value", "line").alias("__first")
    )
    names = run_labels(runs) if labels is None else given_labels(runs, labels)
    value = F.col("account_value")
    return (
        with_running_peak(with_point_index(points, segment_lines), segment_lines)
        .join(per_run.join(names, "path"), "path")
        .select(
            "path", "line", "label", wall_clock().alias("x_date"), _position_share("__i", "__n").alias("x_frac"),
            _percent_change(value, F.col("__first")).alias("cum_return"),
            _percent_change(value, F.col("__peak")).alias("drawdown"),
        )
    )


def cumulative_return(points: DataFrame) -> DataFrame:
    """(path, line, cum_return) = (value / value at the first line - 1) × 100."""
    # the value at the smallest line, as a map-side-combined aggregate joined back
    firsts = points.groupBy("path").agg(F.min_by("account_value", "line").alias("__first"))
    return points.join(firsts, "path").select(
        "path", "line", _percent_change(F.col("account_value"), F.col("__first")).alias("cum_return")
    )


def drawdown(points: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """(path, line, drawdown) = (value / running peak - 1) × 100, nulls skipped by the peak."""
    return with_running_peak(points, segment_lines).select(
        "path", "line", _percent_change(F.col("account_value"), F.col("__peak")).alias("drawdown")
    )


def run_returns(points: DataFrame, segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """(path, final_return, max_drawdown, points) per run, in percent: one pass over the points."""
    value = F.col("account_value")
    return with_running_peak(points, segment_lines).groupBy("path").agg(
        _percent_change(F.max_by("account_value", "line"), F.min_by("account_value", "line")).alias("final_return"),
        F.min(_percent_change(value, F.col("__peak"))).alias("max_drawdown"),
        F.count(F.lit(1)).cast("long").alias("points"),
    )


def run_comparison(equity: DataFrame) -> DataFrame:
    """(path, label, final_return, max_drawdown, points) per chosen run."""
    runs = discover_equity_runs(equity)
    summary = run_returns(chosen_points(equity, runs))
    return summary.join(run_labels(runs), "path").select("path", "label", "final_return", "max_drawdown", "points")


def experiment_overview(equity: DataFrame, logs: DataFrame) -> DataFrame:
    """(exp_dir, final_return, max_drawdown, sharpe, training_runs, timesteps, reward_mean) of every
    experiment directory that has a chosen backtest, training logs or both.

    A log lies at ``<exp_dir>/results/<run>/progress.csv``. timesteps adds up the logs' largest step
    counts; reward_mean averages the last known reward of the logs that have one."""
    runs = discover_equity_runs(equity)
    points = chosen_points(equity, runs)
    backtests = (
        runs.where("chosen").select("path", "exp_dir")
        .join(run_returns(points), "path", "left")
        .join(performance_stats(points).select("path", "sharpe"), "path", "left")
        .select("exp_dir", "final_return", "max_drawdown", "sharpe")
    )
    per_log = logs.groupBy("path").agg(
        F.max("time_total_timesteps").alias("__steps"), last_present("train_reward_mean", "row").alias("__reward")
    )
    training = per_log.groupBy(F.regexp_replace("path", "/results/[^/]*/[^/]*$", "").alias("exp_dir")).agg(
        F.count(F.lit(1)).alias("training_runs"),
        F.sum("__steps").cast("long").alias("timesteps"),
        F.avg("__reward").alias("reward_mean"),
    )
    return backtests.join(training, "exp_dir", "full").select(
        "exp_dir", "final_return", "max_drawdown", "sharpe",
        F.coalesce("training_runs", F.lit(0)).cast("long").alias("training_runs"), "timesteps", "reward_mean",
    )


def performance_stats(equity: DataFrame, periods_per_year: int = 252, risk_free: float = 0.0,
                      segment_lines: int = SEGMENT_LINES) -> DataFrame:
    """(path, cumulative_return, annual_return, annual_volatility, sharpe, max_drawdown) per file
    with any account value; step returns over consecutive non-null values, fractions not percent."""
    vals = equity.where(F.col("account_value").isNotNull()).select("path", "line", "account_value")
    prev = F.col("__prev")
    peak = F.col("__peak")
    running = with_running_peak(with_previous_value(vals, segment_lines), segment_lines)
    steps = running.select(
        "path", "line", "account_value",
        (F.try_divide(F.col("account_value"), F.when(prev != 0, prev)) - 1).alias("r"),
        (F.try_divide(F.col("account_value"), F.when(peak != 0, peak)) - 1).alias("dd"),
    )
    excess = F.col("r") - F.lit(risk_free / periods_per_year)
    agg = steps.groupBy("path").agg(
        F.min_by("account_value", "line").alias("first"),
        F.max_by("account_value", "line").alias("last"),
        F.count("r").alias("R"),
        F.stddev_samp("r").alias("sd"),
        F.avg(excess).alias("mean_excess"),
        F.stddev_samp(excess).alias("sd_excess"),
        F.min("dd").alias("max_drawdown"),
    )
    cum = F.try_divide(F.col("last"), F.when(F.col("first") != 0, F.col("first"))) - 1
    p = float(periods_per_year)
    return agg.select(
        "path",
        cum.alias("cumulative_return"),
        F.when(F.col("R") > 0, F.pow(1 + cum, F.lit(p) / F.col("R")) - 1).alias("annual_return"),
        (F.col("sd") * F.lit(p ** 0.5)).alias("annual_volatility"),
        F.when(
            (F.col("R") >= 2) & (F.col("sd_excess") != 0),
            F.col("mean_excess") / F.col("sd_excess") * F.lit(p ** 0.5),
        ).alias("sharpe"),
        "max_drawdown",
    )


def log_label(path: str = "path"):
    """'<exp>/<run>' of a path …/<exp>/results/<run>/progress.csv."""
    parts = F.split(F.col(path), "/")
    return F.concat_ws("/", F.element_at(parts, -4), F.element_at(parts, -2))


def metric_log_long(logs: DataFrame, metrics: Sequence[str] = TRAIN_METRICS) -> DataFrame:
    """(path, row, label, timesteps, metric, value): non-null metric values in long form; metric
    names use the logger's 'train/…' spelling."""
    present = [m for m in metrics if m in logs.columns]
    long = logs.select("path", "row", "time_total_timesteps", *present).unpivot(
        ["path", "row", "time_total_timesteps"], present, "__col", "value"
    )
    return long.where(F.col("value").isNotNull()).select(
        "path", "row", log_label().alias("label"),
        F.col("time_total_timesteps").cast("long").alias("timesteps"),
        F.regexp_replace("__col", "^train_", "train/").alias("metric"),
        F.col("value").cast("double").alias("value"),
    )


def metric_curves(long: DataFrame, smooth: int = 1) -> DataFrame:
    """(path, label, metric, timesteps, smoothed): trailing mean of up to ``smooth`` non-null
    points per (path, metric) in timesteps order (row order on ties)."""
    if smooth < 1:
        raise ValueError("smooth must be at least 1")
    w = Window.partitionBy("path", "metric").orderBy("timesteps", "row").rowsBetween(-(smooth - 1), 0)
    return long.select("path", "label", "metric", "timesteps", F.avg("value").over(w).alias("smoothed"))
