"""Minute-basket jobs: from landed minute bars to the dollar-bar dataset.

Every job takes ``(spark, tables_dir)``, reads the landed tables there and returns a lazy
DataFrame. Bar jobs need the cleaned panel several times, so they write it once to the shared folder, as
runs of minutes (:func:`staged_runs`), and make the minutes anew where they are used: most are carried
values, which would be the bulk of all that is written and shuffled.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.operators import bars as B
from marketpanel.operators import clean as C
from marketpanel.operators.fill import assert_none_counted, counting_nulls, fill_gaps, null_cells
from marketpanel.operators.indicators import INDICATORS, add_indicators
from marketpanel.operators.panel import with_step
from marketpanel.operators.revisions import compare_bars, one_landing, revision_audit
from marketpanel.operators.sampling import clock_bars, feature_correlations, sampling_quality
from marketpanel.operators.state import state_vectors
from marketpanel.schemas import PRICE_COLUMNS
from marketpanel.sources.files import stage, write_panel
from marketpanel.sources.tables import read_table
from marketpanel.sources.universe import bars_per_day
from marketpanel.session import scratch_path

DEFAULT_START = datetime(2025, 2, 15, tzinfo=timezone.utc)
DEFAULT_END = datetime(2025, 3, 10, tzinfo=timezone.utc)
PANEL_COLUMNS = ("basket", "exchange_time", "tic", *PRICE_COLUMNS)
BAR_FEATURES = ("hhi", "cs_vol", "agg_imbalance", "time_sin", "time_cos", "day_sin", "day_cos")
STATE_FEATURES = (*INDICATORS, "duration", "avg_tick_size", *BAR_FEATURES)
DATASET_COLUMNS = (
    "basket", "bar_id", "tic", *B.BAR_COLUMNS, *BAR_FEATURES[:3], *BAR_FEATURES[3:], *INDICATORS, "date",
)


def _minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "minute_bars")


def _members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "basket_members")


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "basket_requests")


def read_minute_bars_job(spark: SparkSession, tables_dir: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Landed rows of each basket's requested tickers in [start, end) UTC."""
    return C.read_window(_minutes(spark, tables_dir), _members(spark, tables_dir), start, end)


def chunk_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.chunk_dedup(_minutes(spark, tables_dir))


def exchange_time_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = _minutes(spark, tables_dir).select("basket", "symbol", "timestamp")
    return C.with_exchange_time(rows)


def regular_session_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.regular_session_rows(_minutes(spark, tables_dir)).drop("exchange_date")


def landing_revision_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revision_audit(_minutes(spark, tables_dir))


def session_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.session_grid(C.regular_session_rows(_minutes(spark, tables_dir)))


def align_to_grid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = C.regular_session_rows(_minutes(spark, tables_dir))
    return C.align_to_grid(rows, _members(spark, tables_dir)).drop("exchange_date")


def null_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = C.regular_session_rows(_minutes(spark, tables_dir))
    return C.null_audit(rows, _members(spark, tables_dir))


def clean_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-filled panel (basket, exchange_time, exchange_date, tic, prices), lazily."""
    return C.clean_minutes(_minutes(spark, tables_dir), _members(spark, tables_dir))


def staged_runs(minutes: DataFrame, members: DataFrame, checked: bool = False) -> DataFrame:
    """The clean panel's :func:`C.minute_runs`, written once to the shared folder and read back.

    That cuts the lineage, so a lost executor recomputes from the table and the cleaning shuffles run
    once. ``checked`` raises if a null is left; they are counted while writing."""
    length = F.col("last_minute") - F.col("first_minute") + 1
    runs, nulls = counting_nulls(C.minute_runs(minutes, members), PRICE_COLUMNS, length)
    written = stage(runs, minutes.sparkSession, "minute-runs")
    if checked:
        assert_none_counted(nulls, "minute panel")
    return written


def _runs(spark: SparkSession, tables_dir: str, checked: bool = False) -> DataFrame:
    return staged_runs(_minutes(spark, tables_dir), _members(spark, tables_dir), checked)


def clean_minute_panel_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean, check that no null remains, write partitioned by basket and return the written panel."""
    panel = C.clean_minutes(_minutes(spark, tables_dir), _members(spark, tables_dir), by_basket=True)
    panel, nulls = counting_nulls(panel, PRICE_COLUMNS)
    path = out or scratch_path(spark, "minute-panel")
    panel.write.mode("overwrite").partitionBy("basket").parquet(path)
    assert_none_counted(nulls, "minute panel")
    return spark.read.schema(panel.schema).parquet(path).select(*PANEL_COLUMNS)


def minute_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    panel = clean_panel(spark, tables_dir)
    return B.minute_measures(panel).select(
        "basket", "exchange_time", "tic", "vol_price", "tick_size", "dollar_vol", "ret", "price_pressure"
    )


def basket_dollar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.basket_dollar(clean_panel(spark, tables_dir)).select("basket", "exchange_time", "dollar")


def _thresholds(spark: SparkSession, tables_dir: str, dollar: DataFrame) -> DataFrame:
    return B.bar_threshold(dollar, bars_per_day(_requests(spark, tables_dir)))


def bar_threshold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dollar = B.basket_dollar(clean_panel(spark, tables_dir))
    return _thresholds(spark, tables_dir, dollar)


def staged_dollar(runs: DataFrame) -> DataFrame:
    """The baskets' value per minute, written to the shared folder: thresholds and bar ids both start from it."""
    return stage(B.basket_dollar(C.every_minute(runs)), runs.sparkSession, "basket-dollar")


def _ids(spark: SparkSession, tables_dir: str, panel: DataFrame) -> DataFrame:
    """Bar id of every grid minute of the accepted baskets, written to the shared folder. ``panel`` holds
    the minutes or their runs.

    From a written table, the join to the panel's cells (and the runtime filter Spark derives from it)
    reads a small scan instead of re-planning the threshold and running-total stages in every branch."""
    dollar = staged_dollar(C.as_runs(panel))
    return stage(B.bar_ids(dollar, _thresholds(spark, tables_dir, dollar)), spark, "bar-ids")


def bar_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ids(spark, tables_dir, _runs(spark, tables_dir)).select("basket", "exchange_time", "running", "bar_id")


def _stats(spark: SparkSession, tables_dir: str, panel: DataFrame | None = None) -> DataFrame:
    """Per (basket, bar_id, tic) bar columns and partial sums, aggregated from the cells once and
    written, since bars, pooled features and indicators all start from them. ``panel`` holds the minutes
    or their runs."""
    runs = _runs(spark, tables_dir) if panel is None else C.as_runs(panel)
    cells = B.attach_to_runs(runs, _ids(spark, tables_dir, runs))
    return stage(B.bar_cell_stats(cells), spark, "bar-stats")


def aggregate_bars_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bars_only(_stats(spark, tables_dir))


def participation_rate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = _runs(spark, tables_dir)
    ids = _ids(spark, tables_dir, runs)
    totals = stage(B.bar_totals(B.attach_to_runs(runs, ids)), spark, "bar-totals")
    return B.participation_rate(B.attach_to_runs(runs, ids.join(totals, ["basket", "bar_id"]), ["bar_id", "bar_total"]))


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bar_features(_stats(spark, tables_dir))


def bar_hhi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir).select("basket", "bar_id", "hhi")


def bar_cs_vol_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir).select("basket", "bar_id", "cs_vol")


def bar_imbalance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _features(spark, tables_dir).select("basket", "bar_id", "agg_imbalance")


def time_embedding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = B.bars_only(_stats(spark, tables_dir))
    return B.time_embedding(bars).select("basket", "bar_id", "tic", "time_sin", "time_cos")


def day_embedding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = B.bars_only(_stats(spark, tables_dir))
    return B.day_embedding(bars).select("basket", "bar_id", "tic", "day_sin", "day_cos", "date")


def bar_indicators_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = B.bars_only(_stats(spark, tables_dir)).select("basket", "bar_id", "tic", "high", "low", "close")
    return add_indicators(bars, keys=["basket", "tic"], order="bar_id").select(
        "basket", "bar_id", "tic", *INDICATORS
    )


def bar_frame(stats: DataFrame) -> DataFrame:
    """Bars, pooled features, embeddings and indicators from the bar cell stats, then filled
    per (basket, tic) in bar order.

    The features are joined first, so that all steps along a ticker's series share one shuffle."""
    bars = B.bars_only(stats).join(B.bar_features(stats), ["basket", "bar_id"], "left")
    frame = B.day_embedding(B.time_embedding(bars))
    frame = add_indicators(frame, keys=["basket", "tic"], order="bar_id")
    fill_cols = [c for c in DATASET_COLUMNS if c not in ("basket", "bar_id", "tic")]
    filled = fill_gaps(frame, keys=["basket", "tic"], order="bar_id", carry=fill_cols, segment=None)
    return filled.select(*DATASET_COLUMNS)


def basket_bar_dataset_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean (written once to the shared folder, null-checked), cut bars, add the nine custom
    features and eight indicators, fill, and write one CSV dataset per basket in (bar_id, tic)
    order, and their profile (:func:`dataset_report`) beside them. Returns the written dataset."""
    dataset = stage(bar_frame(_stats(spark, tables_dir, _runs(spark, tables_dir, checked=True))), spark, "bar-dataset")
    out = out or scratch_path(spark, "bar-dataset-csv")
    write_panel(dataset, out, keys=["bar_id", "tic"], partition_by=["basket"])
    write_panel(dataset_report(dataset), f"{out}-report", keys=["basket"])
    return dataset


def dataset_report(dataset: DataFrame) -> DataFrame:
    """(basket, rows, columns, tickers, dates, first_date, last_date, null_cells) of each basket's
    bar dataset; one aggregate per basket."""
    cols = [c for c in dataset.columns if c != "basket"]
    return dataset.groupBy("basket").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.lit(len(cols)).cast("long").alias("columns"),
        F.countDistinct("tic").cast("long").alias("tickers"),
        F.countDistinct("date").cast("long").alias("dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        null_cells(dataset, cols).cast("long").alias("null_cells"),
    )


def bar_dataset_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every basket's finished bar dataset, as printed after a dataset build."""
    return dataset_report(bar_frame(_stats(spark, tables_dir)))


def step_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rank of each bar's date in its basket, from the bars' end times alone."""
    bars = B.day_embedding(B.bars_only(_stats(spark, tables_dir)))
    return with_step(bars.select("basket", "bar_id", "tic", "date"), "basket", "date").select(
        "basket", "bar_id", "tic", "date", "step"
    )


def training_slice(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The rows of each basket's bar dataset that a policy is trained on.

    Unless ``start``/``end`` (ISO text) are given, the slice runs from the request's start up to the
    first day of the month its end date names: that last month is kept for trading."""
    dataset = stage(bar_frame(_stats(spark, tables_dir)), spark, "bar-dataset")
    req = _requests(spark, tables_dir).select("basket", "start_date", "end_date")
    lo = F.lit(start) if start else F.col("start_date")
    hi = F.lit(end) if end else F.concat(F.substring("end_date", 1, 7), F.lit("-01"))
    return dataset.join(req, "basket").where((F.col("date") >= lo) & (F.col("date") < hi)).drop("start_date", "end_date")


def training_state_vectors_job(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """One model-input vector per (basket, step) of each basket's :func:`training_slice`."""
    stepped = with_step(training_slice(spark, tables_dir, start, end), "basket", "date")
    return state_vectors(stepped, list(STATE_FEATURES), by="basket")


def feature_correlations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which bar features foretell the next bar's return, and which repeat each other, in the
    :func:`training_slice` alone: the month kept for trading plays no part in choosing features."""
    return feature_correlations(training_slice(spark, tables_dir), STATE_FEATURES)


def bar_sampling_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dollar bars beside bars of equal time: evenness of traded value, tails of the returns and their
    correlation from bar to bar."""
    runs = _runs(spark, tables_dir)
    dollar = staged_dollar(runs)
    thresholds = _thresholds(spark, tables_dir, dollar)
    by_value = B.bar_ids(dollar, thresholds).join(dollar.select("basket", "exchange_time", "dollar"), ["basket", "exchange_time"])
    minutes = by_value.select("basket", F.lit("dollar").alias("scheme"), "exchange_time", F.col("bar_id").alias("bar"), "dollar")
    by_time = clock_bars(dollar, thresholds).select("basket", F.lit("clock").alias("scheme"), "exchange_time", "bar", "dollar")
    return sampling_quality(minutes.unionByName(by_time), C.every_minute(runs))


def bar_revision_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finished dollar bars that differ between the vendor's first and latest values.

    Each build makes its runs of minutes twice, for the bar ids and for the cells. That shuffles less than
    writing them, as they already lie by basket and date when the ids are attached."""

    def built(latest: bool) -> DataFrame:
        runs = C.minute_runs(_minutes(spark, tables_dir), _members(spark, tables_dir), choose=lambda rows, keep: one_landing(rows, latest, keep))
        return B.bars_only(_stats(spark, tables_dir, runs))

    return compare_bars(built(latest=False), built(latest=True))
