"""Readers of backtest result files and training progress logs as written on disk.

Every file becomes rows keyed by its path and its row number in the file: the shape of the
``run_equity`` and ``train_progress`` tables, which the run analytics take. Files are found by a
recursive listing with a name filter. Their header lines are read in one parallel text scan (the
first line of each file's first split); files are grouped by header, each group is one CSV scan
with the group's own column names, and the groups are unioned by name, so files with different
columns line up and a column a file lacks is null.

Row numbers come from the split a row was read in and its place in that split: a split is read
in file order, so a row's number is the row count of the file's earlier splits plus its
position in its own split. No step holds a whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketpanel.schemas import TRAIN_METRICS

RESULTS_NAME = "results.csv"
PROGRESS_NAME = "progress.csv"
TIMESTEPS = "time_total_timesteps"
FPS = "time_fps"


def file_headers(spark: SparkSession, root: str, name: str) -> dict[str, list[str]]:
    """Header columns of every file called ``name`` under ``root``, by path.

    One text scan: the first line of each file is the line with the smallest row id in the
    file's first split. The result has one entry per file."""
    listed = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", name).text(root)
    lines = listed.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        "value",
    )
    heads = lines.where(F.col("block") == 0).groupBy("path").agg(F.min_by("value", "id").alias("header"))
    return {r["path"]: _split_header(r["header"]) for r in heads.collect()}


def _split_header(line: str) -> list[str]:
    return [c.strip().strip('"') for c in line.rstrip("\r").split(",")]


def _numbered(df: DataFrame, name: str) -> DataFrame:
    """Adds ``name``: the row's number within its file, from 0, in file order.

    ``df`` must come straight from a file scan with columns ``__path``, ``__block`` (the split's
    start offset) and ``__id`` (the scan's row id, increasing in file order within a split)."""
    in_split = F.row_number().over(Window.partitionBy("__path", "__block").orderBy("__id")) - 1
    counts = df.groupBy("__path", "__block").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__path", "__block", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    return (
        df.withColumn("__in_split", in_split)
        .join(offsets, ["__path", "__block"])
        .withColumn(name, (F.col("__offset") + F.col("__in_split")).cast("long"))
        .drop("__in_split", "__offset")
    )


def _read_grouped(spark: SparkSession, root: str, name: str, rename=None) -> DataFrame | None:
    """All files called ``name`` under ``root`` as string columns named by their own headers
    (``rename`` maps a header name to a column name), plus ``path`` and ``row``; None if none."""
    headers = file_headers(spark, root, name)
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, cols in headers.items():
        groups.setdefault(tuple(cols), []).append(path)
    frames = []
    for cols, paths in sorted(groups.items()):
        schema = StructType([StructField(f"__c{i}", StringType(), True) for i in range(len(cols))])
        scan = spark.read.option("header", True).schema(schema).csv(paths).select(
            *schema.names,
            F.col("_metadata.file_path").alias("__path"),
            F.col("_metadata.file_block_start").alias("__block"),
            F.monotonically_increasing_id().alias("__id"),
        )
        named = [F.col(f"__c{i}").alias(rename(c) if rename else c) for i, c in enumerate(cols) if c]
        numbered = _numbered(scan, "row")
        frames.append(numbered.select(F.col("__path").alias("path"), "row", *named))
    if not frames:
        return None
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def _column_or_null(df: DataFrame, name: str) -> F.Column:
    return F.col(f"`{name}`") if name in df.columns else F.lit(None).cast("string")


def read_equity_files(spark: SparkSession, root: str) -> DataFrame:
    """(path, line, date, account_value) of every ``results.csv`` under ``root``.

    ``line`` is the data row's number in its file from 0; ``date`` is kept as written;
    ``account_value`` is parsed as a double (text that is not a number, or a file without that
    column, gives null). A leading unnamed index column is ignored. :func:`discover_equity_runs`
    then picks the runs."""
    rows = _read_grouped(spark, root, RESULTS_NAME)
    if rows is None:
        return spark.createDataFrame([], "path string, line long, date string, account_value double")
    return rows.select(
        "path",
        F.col("row").alias("line"),
        _column_or_null(rows, "date").alias("date"),
        _column_or_null(rows, "account_value").try_cast("double").alias("account_value"),
    )


def log_column(header: str) -> str:
    """Logger metric name to column name: 'train/reward_mean' → 'train_reward_mean'."""
    return header.replace("/", "_")


def read_progress_logs(spark: SparkSession, root: str, metrics: Sequence[str] = TRAIN_METRICS) -> DataFrame:
    """(path, row, time_total_timesteps, time_fps, *metrics) of every ``progress.csv`` under
    ``root``, files with different metric sets aligned by name; a metric a file lacks is null."""
    rows = _read_grouped(spark, root, PROGRESS_NAME, rename=log_column)
    cols = [TIMESTEPS, FPS, *metrics]
    if rows is None:
        schema = ", ".join(["path string", "row long", f"{TIMESTEPS} long"] + [f"{c} double" for c in cols[1:]])
        return spark.createDataFrame([], schema)
    return rows.select(
        "path", "row",
        _column_or_null(rows, TIMESTEPS).try_cast("double").cast("long").alias(TIMESTEPS),
        *[_column_or_null(rows, c).try_cast("double").alias(c) for c in cols[1:]],
    )
