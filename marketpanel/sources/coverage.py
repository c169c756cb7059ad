"""Keeping a store of minute bars in line with requests that change.

A request names its tickers and a range of dates, and both change: members join or leave a basket, a
range grows or is cut short. Beside the store lies its coverage, the dates that each ticker of a basket
was fetched for. What a changed request lacks is the difference between the wanted and the covered
dates, and what it no longer asks for is the difference the other way round. Only months with such a
difference are written again.

The coverage is written after the bars. A run that stops in between leaves bars that no coverage
names; the next run ignores and fetches them again, so none is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpanel.functions.timecols import utc_date
from marketpanel.schemas import PRICE_COLUMNS
from marketpanel.session import scratch_path
from marketpanel.sources.ingest import path_exists, plan_chunks
from marketpanel.sources.universe import normalized_members

RANGE = ("basket", "tic", "from_date", "to_date")
COVERAGE_SCHEMA = "tic string, from_date date, to_date date, basket string"
BAR_SCHEMA = "symbol string, timestamp timestamp, " + ", ".join(f"{c} double" for c in PRICE_COLUMNS) + ", basket string, month date"


def read_bars(spark: SparkSession, store: str) -> DataFrame:
    """(basket, symbol, timestamp, prices) of all stored bars."""
    return _stored(spark, store).where("symbol is not null").drop("month")


def _stored(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(BAR_SCHEMA).parquet(store) if path_exists(spark, store) else spark.createDataFrame([], BAR_SCHEMA)


def coverage(spark: SparkSession, store: str) -> DataFrame:
    """(basket, tic, from_date, to_date): the dates, end exclusive, that the store holds of each ticker."""
    path = f"{store}-coverage"
    rows = spark.read.schema(COVERAGE_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], COVERAGE_SCHEMA)
    return rows.where("tic is not null").select(*RANGE)


def beyond(ranges: DataFrame, others: DataFrame) -> DataFrame:
    """The parts of ``ranges`` that ``others`` does not cover. Each has one range for a basket's ticker."""
    other = others.select("basket", "tic", F.col("from_date").alias("__from"), F.col("to_date").alias("__to"))
    parts = F.when(F.col("__from").isNull(), F.array(F.struct("from_date", "to_date"))).otherwise(F.array(
        F.struct("from_date", F.least("to_date", "__from").alias("to_date")),
        F.struct(F.greatest("from_date", "__to").alias("from_date"), "to_date"),
    ))
    return ranges.join(other, ["basket", "tic"], "left").select("basket", "tic", F.inline(parts)).where("from_date < to_date")


def _replace(rows: DataFrame, path: str, *folders: str) -> None:
    """Replaces the folders of ``path`` that ``rows`` has, and only those."""
    rows.hint("rebalance", *folders).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path)


def _within(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """The bars that lie in a range of their basket and ticker."""
    keys = ranges.withColumnRenamed("tic", "symbol")
    return rows.join(keys, ["basket", "symbol"]).where(_inside(utc_date("timestamp"))).select(rows.columns)


def _inside(day: Column) -> Column:
    return (day >= F.col("from_date")) & (day < F.col("to_date"))


def align_store(spark: SparkSession, requests: DataFrame, members: DataFrame, bars: DataFrame, store: str) -> DataFrame:
    """Brings the bars of the requested baskets in ``store`` in line with ``requests`` and ``members``.

    ``bars`` is what the vendor can deliver: (basket, symbol, timestamp, prices), one row per key. Rejected
    requests (:func:`plan_chunks`) leave their baskets as they are. Returns one row for each planned
    chunk and ticker: (basket, chunk_start, chunk_end, tic, stored_rows, fetched_rows)."""
    chunks = plan_chunks(requests)[0].distinct()
    ranges = chunks.groupBy("basket").agg(F.min("chunk_start").alias("from_date"), F.max("chunk_end").alias("to_date"))
    wanted = normalized_members(members).join(ranges, "basket").select(*RANGE)
    rejected = plan_chunks(requests)[1].select("basket").distinct()
    asked = requests.where("kind = 'minute'").select("basket").distinct().join(rejected, "basket", "left_anti")
    covered = coverage(spark, store).join(asked, "basket", "left_semi")

    # Written first, since the coverage it is made from is replaced below.
    staging = scratch_path(spark, "store-changes")
    missing, surplus = beyond(wanted, covered), beyond(covered, wanted)
    missing.withColumn("missing", F.lit(True)).unionByName(surplus.withColumn("missing", F.lit(False))).write.parquet(f"{staging}/changes")
    changes = spark.read.parquet(f"{staging}/changes")
    missing = changes.where("missing").drop("missing")
    if not changes.isEmpty():
        first, last = F.trunc("from_date", "month"), F.trunc(F.date_sub("to_date", 1), "month")
        months = changes.select("basket", F.explode(F.sequence(first, last, F.expr("interval 1 month"))).alias("month")).distinct()
        both = covered.join(wanted.toDF("basket", "tic", "__from", "__to"), ["basket", "tic"]).select(
            "basket", "tic", F.greatest("from_date", "__from").alias("from_date"), F.least("to_date", "__to").alias("to_date")
        )
        kept = _within(_stored(spark, store).join(months, ["basket", "month"], "left_semi"), both)
        fetched = _within(bars, missing).withColumn("month", F.trunc(utc_date("timestamp"), "month"))
        # A row without a symbol stands for each month, so that an emptied one is replaced too.
        rows = kept.unionByName(fetched).unionByName(months, allowMissingColumns=True)
        rows.write.parquet(f"{staging}/bars")
        _replace(spark.read.schema(rows.schema).parquet(f"{staging}/bars"), store, "basket", "month")
        _replace(wanted.unionByName(asked, allowMissingColumns=True), f"{store}-coverage", "basket")
    return _report(chunks, wanted, missing, read_bars(spark, store))


def _report(chunks: DataFrame, wanted: DataFrame, missing: DataFrame, stored: DataFrame) -> DataFrame:
    days = stored.groupBy("basket", F.col("symbol").alias("tic"), utc_date("timestamp").alias("day")).agg(F.count("*").alias("n"))
    new = days.join(missing, ["basket", "tic"]).where(_inside(F.col("day"))).select("basket", "tic", "day", F.col("n").alias("n_new"))
    cells = chunks.join(wanted.select("basket", "tic"), "basket")
    counted = days.join(new, ["basket", "tic", "day"], "left").join(chunks, "basket").where("day >= chunk_start and day < chunk_end")
    keys = ["basket", "chunk_start", "chunk_end", "tic"]
    sums = counted.groupBy(*keys).agg(F.sum("n").alias("stored_rows"), F.sum("n_new").alias("fetched_rows"))
    return cells.join(sums, keys, "left").select(*keys, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stored_rows", "fetched_rows")))
