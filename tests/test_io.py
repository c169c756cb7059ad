"""Sources and sinks: chunk planning, resumable landing, the streaming upsert with a restart,
and CSV round trips."""

from __future__ import annotations

import os
from datetime import date, datetime, timezone

import pyarrow.parquet as pq
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from marketpanel.operators.clean import chunk_dedup
from marketpanel.schemas import BASKET_REQUESTS
from marketpanel.sources.files import read_panel, write_panel
from marketpanel.sources import coverage


def _requests(spark, rows):
    return spark.createDataFrame(rows, BASKET_REQUESTS)


def _minute(chunk_end: date, day: int, close: float, basket: str = "a") -> tuple:
    at = datetime(2025, 1, day, 15, tzinfo=timezone.utc)
    return (basket, date(2025, 1, 1), chunk_end, datetime(2025, 3, day, tzinfo=timezone.utc), "AAA", at, close, close, close, close, 1.0, 1.0, close)


def test_store_follows_members_and_dates_of_a_request(spark, scratch_dir):
    """Fetches only what is new, drops what is no longer asked for, and does nothing the second time."""
    store = os.path.join(scratch_dir, "store")
    rows = [("a", t, datetime(2025, m, d, 15, tzinfo=timezone.utc), 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0) for t in ("X", "Y", "Z") for m in (1, 2, 3) for d in (1, 15, 28)]
    schema = "basket string, symbol string, timestamp timestamp, open double, high double, low double, close double, volume double, trade_count double, vwap double"
    bars = spark.createDataFrame(rows, schema)

    def align(start, end, tickers, vendor=bars):
        requests = _requests(spark, [("a", "minute", start, end, 1, None, "made-up request"), ("b", "minute", "2025-02-31", end, 1, None, "impossible date")])
        members = spark.createDataFrame([("a", t, 0) for t in tickers] + [("b", "X", 0)], "basket string, tic string, position int")
        found = coverage.align_store(spark, requests, members, vendor, store).collect()
        stored = {(r.symbol, r.timestamp.month, r.timestamp.day) for r in coverage.read_bars(spark, store).collect()}
        assert coverage.read_bars(spark, store).count() == len(stored)
        return stored, {(r.chunk_start.month, r.tic): (r.stored_rows, r.fetched_rows) for r in found}

    def expected(tickers, first, last):
        return {(t, m, d) for t in tickers for m in (1, 2, 3) for d in (1, 15, 28) if first <= (m, d) < last}

    assert align("2025-01-15", "2025-03-15", [" x", "Y"]) == (
        expected("XY", (1, 15), (3, 15)), {(m, t): (3, 3) for m in (1, 2) for t in "XY"})
    stored, report = align("2025-01-01", "2025-02-15", ["Y", "Z"])
    assert stored == expected("YZ", (1, 1), (2, 15))
    assert report == {(1, "Y"): (3, 1), (1, "Z"): (3, 3), (2, "Y"): (1, 0), (2, "Z"): (1, 1)}
    files = sorted(os.path.join(d, f) for d, _, names in os.walk(scratch_dir) for f in names)
    assert align("2025-01-01", "2025-02-15", ["Y", "Z"], bars.limit(0)) == (stored, {k: (n, 0) for k, (n, _) in report.items()})
    assert files == sorted(os.path.join(d, f) for d, _, names in os.walk(scratch_dir) for f in names)
    assert align("2025-01-01", "2025-02-15", []) == (set(), {})


def test_store_repairs_a_run_that_stopped_before_its_coverage_was_written(spark, scratch_dir, monkeypatch):
    store = os.path.join(scratch_dir, "store")
    schema = "basket string, symbol string, timestamp timestamp, open double, high double, low double, close double, volume double, trade_count double, vwap double"
    bars = spark.createDataFrame([("a", "X", datetime(2025, 1, d, 15, tzinfo=timezone.utc), *[1.0] * 7) for d in range(1, 20)], schema)
    requests = _requests(spark, [("a", "minute", "2025-01-01", "2025-01-20", 1, None, "made-up request")])
    members = spark.createDataFrame([("a", "X", 0)], "basket string, tic string, position int")
    replace = coverage._replace
    monkeypatch.setattr(coverage, "_replace", lambda rows, path, *folders: None if path.endswith("-coverage") else replace(rows, path, *folders))
    coverage.align_store(spark, requests, members, bars, store)
    monkeypatch.undo()
    assert coverage.align_store(spark, requests, members, bars, store).first()["stored_rows"] == 19
    assert coverage.read_bars(spark, store).count() == 19


def test_panel_csv_round_trip_with_and_without_index(spark, scratch_dir):
    df = spark.createDataFrame(
        [("u", date(2024, 1, 2), "A", 1.0 / 3.0), ("u", date(2024, 1, 3), "A", 1e-17), ("v", date(2024, 1, 2), "B", None)],
        "basket string, date date, tic string, close double",
    )
    path = os.path.join(scratch_dir, "panel")
    write_panel(df, path, keys=["date", "tic"], partition_by=["basket"])
    schema = StructType([StructField("date", df.schema["date"].dataType), StructField("tic", StringType()),
                         StructField("close", DoubleType())])
    back = read_panel(spark, path, schema, partition_columns=[StructField("basket", StringType())])
    assert back.select(*df.columns).exceptAll(df).count() == 0 and back.count() == 3
    indexed = os.path.join(scratch_dir, "indexed.csv")
    with open(indexed, "w") as f:  # a file with an unnamed leading index column, as pandas writes it
        f.write(",date,tic,close\n0,2024-01-02,A,0.3333333333333333\n1,2024-01-03,A,1e-17\n")
    got = read_panel(spark, indexed, schema).orderBy("date").collect()
    assert [r["close"] for r in got] == [1.0 / 3.0, 1e-17]
    assert str(got[0]["date"]) == "2024-01-02"


def test_panel_files_with_reordered_and_missing_columns(spark, scratch_dir):
    for name, content in (("a.csv", "tic,close\nA,1.5\n"), ("b.csv", ",close,extra,tic\n0,2.5,x,B\n"), ("c.csv", "tic\nC\n")):
        with open(os.path.join(scratch_dir, name), "w") as f:
            f.write(content)
    schema = StructType([StructField("tic", StringType()), StructField("close", DoubleType())])
    assert sorted(map(tuple, read_panel(spark, scratch_dir, schema).collect())) == [("A", 1.5), ("B", 2.5), ("C", None)]


def test_ledger_results_are_written_per_run(spark, data_root, scratch_dir):
    from marketpanel.plans.runs import ledger_valuation_job

    out = os.path.join(scratch_dir, "results")
    ledger = ledger_valuation_job(spark, os.path.join(data_root, "sf0.001"), out=out)
    written = spark.read.option("header", True).csv(out)
    assert written.columns == ["date", "account_value", "run"] and written.count() == ledger.count()
