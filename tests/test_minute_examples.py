"""Worked examples and laws of the minute pipeline on small hand-built rows (all values made up
for the tests)."""

from __future__ import annotations

import os
import re
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from marketpanel.operators import bars as B
from marketpanel.operators import clean as C
from marketpanel.operators.fill import assert_none_counted, counting_nulls
from marketpanel.operators.frames import date_ticker_frame
from marketpanel.plans import minute
from marketpanel.schemas import BASKET_MEMBERS, MINUTE_BARS, PRICE_COLUMNS

UTC = timezone.utc


def minute_row(basket, symbol, ts, price, volume=10.0, chunk=date(2025, 1, 1), fetched=datetime(2025, 6, 1, tzinfo=UTC),
               vwap=None, trades=2.0):
    return (basket, chunk, date(2025, 12, 31), fetched, symbol, ts, price, price + 1, price - 1, price,
            volume, trades, price if vwap is None else vwap)


def frame(spark, rows, schema=MINUTE_BARS):
    return spark.createDataFrame(rows, schema)


def members(spark, rows):
    return spark.createDataFrame(rows, BASKET_MEMBERS)


def test_earlier_chunk_wins_then_latest_landing(spark):
    ts = datetime(2025, 1, 31, 15, 0, tzinfo=UTC)
    rows = [
        minute_row("b", "AAA", ts, 10.0, chunk=date(2025, 2, 1)),
        minute_row("b", "AAA", ts, 20.0, chunk=date(2025, 1, 1), fetched=datetime(2025, 6, 1, tzinfo=UTC)),
        minute_row("b", "AAA", ts, 30.0, chunk=date(2025, 1, 1), fetched=datetime(2025, 7, 1, tzinfo=UTC)),
        minute_row("b", "AAA", ts, 30.0, chunk=date(2025, 1, 1), fetched=datetime(2025, 7, 1, tzinfo=UTC)),
    ]
    out = C.chunk_dedup(frame(spark, rows)).collect()
    assert len(out) == 1 and out[0]["close"] == 30.0


def test_session_ends_are_included_and_daylight_saving_is_applied(spark):
    # 2025-03-07 is before the switch (UTC-5), 2025-03-10 after it (UTC-4)
    stamps = [
        datetime(2025, 3, 7, 14, 29, tzinfo=UTC), datetime(2025, 3, 7, 14, 30, tzinfo=UTC),
        datetime(2025, 3, 7, 21, 0, tzinfo=UTC), datetime(2025, 3, 7, 21, 1, tzinfo=UTC),
        datetime(2025, 3, 10, 13, 30, tzinfo=UTC), datetime(2025, 3, 10, 20, 0, tzinfo=UTC),
    ]
    rows = [minute_row("b", "AAA", ts, 10.0) for ts in stamps]
    kept = C.regular_session_rows(frame(spark, rows)).select(F.date_format("exchange_time", "yyyy-MM-dd HH:mm").alias("t"))
    assert sorted(r["t"] for r in kept.collect()) == [
        "2025-03-07 09:30", "2025-03-07 16:00", "2025-03-10 09:30", "2025-03-10 16:00",
    ]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_exchange_time_does_not_depend_on_session_zone(spark, zone):
    ts = datetime(2025, 3, 9, 7, 30, tzinfo=UTC)  # 03:30 in New York, just after the switch
    rows = [minute_row("b", "AAA", ts, 10.0)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        out = C.with_exchange_time(frame(spark, rows)).select(
            F.date_format("exchange_time", "yyyy-MM-dd HH:mm").alias("t"), F.col("exchange_date").cast("string").alias("d")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (out["t"], out["d"]) == ("2025-03-09 03:30", "2025-03-09")


def _panel(spark):
    day = datetime(2025, 1, 6, 14, 30, tzinfo=UTC)  # 09:30 New York
    later = datetime(2025, 1, 7, 14, 35, tzinfo=UTC)
    rows = [
        minute_row("b", "AAA", day.replace(minute=32), 10.0, vwap=None),
        minute_row("b", "AAA", later, 12.0),
        minute_row("b", "BBB", day, 5.0, volume=4.0),
        minute_row("b", "OTHER", day, 99.0),
    ]
    rows[0] = rows[0][:12] + (None,)  # a missing vwap
    m = members(spark, [("b", " aaa ", 0), ("b", "BBB", 1), ("b", "bbb", 2), ("b", "CCC", 3)])
    return frame(spark, rows), m


def test_clean_panel_fills_forward_then_backward_and_zeroes_volume(spark):
    bars, m = _panel(spark)
    panel = C.clean_minutes(bars, m)
    rows = panel.collect()
    assert len(rows) == 2 * 391 * 2  # two dates, two traded members
    assert all(r[c] is not None for r in rows for c in ("open", "high", "low", "close", "vwap"))
    aaa = sorted((r for r in rows if r["tic"] == "AAA"), key=lambda r: r["exchange_time"])
    assert aaa[0]["close"] == 10.0 and aaa[0]["volume"] == 0.0  # backward fill of leading minutes
    assert aaa[2]["volume"] == 10.0 and aaa[2]["vwap"] == 12.0  # vwap missing: from the first later value
    assert aaa[391 + 4]["close"] == 10.0 and aaa[391 + 5]["close"] == 12.0  # carried over the night
    assert {r["tic"] for r in rows} == {"AAA", "BBB"}


def test_clean_panel_equals_fill_of_aligned_grid(spark):
    bars, m = _panel(spark)
    a = C.clean_minutes(bars, m).select("basket", "exchange_time", "tic", "open", "close", "volume", "vwap")
    b = C.fill_minutes(C.align_to_grid(C.regular_session_rows(bars), m)).select(
        "basket", "exchange_time", "tic", "open", "close", "volume", "vwap"
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_panel_for_basket_folders_has_the_same_rows_and_shuffles_no_generated_minute(spark, monkeypatch):
    monkeypatch.setattr(C, "TICKERS_PER_FILE", 1)  # several parts for a basket of two tickers
    bars, m = _panel(spark)
    plain, parts = C.clean_minutes(bars, m), C.clean_minutes(bars, m, by_basket=True)
    assert plain.columns == parts.columns
    assert plain.exceptAll(parts).count() == 0 and parts.exceptAll(plain).count() == 0
    for panel in (plain, parts):
        plan = panel._jdf.queryExecution().executedPlan().toString()
        minutes = [i for i, line in enumerate(plan.splitlines()) if "Generate explode" in line and "minute_index" in line]
        assert minutes and not any("Exchange" in line for line in plan.splitlines()[: minutes[0]])


def test_frame_of_dates_and_tickers(spark):
    dates = spark.createDataFrame([(b, date(2025, 1, d)) for b, n in (("a", 28), ("b", 1)) for d in range(1, n + 1)], "basket string, day date")
    tickers = spark.createDataFrame([("a", "X"), ("a", "Y"), ("b", "X"), ("c", "Z")], "basket string, tic string")
    found = sorted(map(tuple, date_ticker_frame(dates, tickers, "basket", "day").select("basket", "day", "tic").collect()))
    assert found == sorted([("a", date(2025, 1, d), t) for d in range(1, 29) for t in "XY"] + [("b", date(2025, 1, 1), "X")])


def test_nulls_are_counted_while_writing(spark, scratch_dir):
    rows = spark.createDataFrame([(1, None), (None, None), (3, 4)], "a int, b int")
    for df, n in ((rows, 3), (rows.where("b is not null"), 0), (rows.limit(0), 0)):
        counted, nulls = counting_nulls(df, ["a", "b"])
        counted.write.mode("overwrite").parquet(f"{scratch_dir}/counted-{n}")
        if n:
            with pytest.raises(ValueError, match="3 null cells"):
                assert_none_counted(nulls, "table")
        else:
            assert_none_counted(nulls, "table")


def test_null_audit_reports_members_that_never_traded(spark):
    bars, m = _panel(spark)
    audit = {(r["tic"], r["column_name"]): r["nulls"] for r in C.null_audit(C.regular_session_rows(bars), m).collect()}
    assert audit[("CCC", "close")] == 2 * 391
    assert audit[("AAA", "vwap")] == 2 * 391 - 1
    assert ("OTHER", "close") not in audit


def test_bar_ids_follow_the_running_total(spark):
    dollar = spark.createDataFrame(
        [("b", datetime(2025, 1, 6, 9, 30 + i), date(2025, 1, 6), 3.0) for i in range(4)]
        + [("b", datetime(2025, 1, 7, 9, 30), date(2025, 1, 7), 3.0)],
        "basket string, exchange_time timestamp_ntz, exchange_date date, dollar double",
    )
    thr = B.fixed_threshold(dollar, 5.0)
    ids = [r["bar_id"] for r in B.bar_ids(dollar, thr).orderBy("exchange_time").collect()]
    assert ids == [0, 1, 1, 2, 3]  # running 3, 6, 9, 12, 15: the crossing minute opens the next bar


def test_threshold_rejects_non_positive(spark):
    dollar = spark.createDataFrame(
        [("b", datetime(2025, 1, 6, 9, 30), date(2025, 1, 6), 0.0)],
        "basket string, exchange_time timestamp_ntz, exchange_date date, dollar double",
    )
    assert B.bar_threshold(dollar).count() == 0
    with pytest.raises(ValueError):
        B.fixed_threshold(dollar, 0.0)


def test_bar_laws_on_shared_tables(spark, data_root):
    from marketpanel.plans import minute

    tables = f"{data_root}/sf0.01"
    panel = minute.clean_panel(spark, tables)
    stats = minute._stats(spark, tables, panel)
    bars = B.bars_only(stats)
    shared = bars.groupBy("basket", "bar_id").agg(
        F.countDistinct("start_time").alias("s"), F.countDistinct("end_time").alias("e"), F.countDistinct("duration").alias("d")
    )
    assert shared.where("s > 1 or e > 1 or d > 1").count() == 0
    ids = minute._ids(spark, tables, panel)
    accepted = panel.join(ids.select("basket").distinct(), "basket", "left_semi")
    assert abs(bars.agg(F.sum("volume")).first()[0] - accepted.agg(F.sum("volume")).first()[0]) < 1e-6
    feats = B.bar_features(stats)
    assert feats.where("hhi < 0 or hhi > 1 + 1e-12").count() == 0


def test_clean_panel_matches_brute_force_over_sparse_days(spark):
    import random
    from datetime import timedelta

    rng = random.Random(3)
    days = [datetime(2025, 1, d, 14, 30, tzinfo=UTC) for d in (6, 7, 8, 9)]  # 09:30 New York
    rows, trades = [], {}
    for tic, active in (("AAA", (0, 1, 2, 3)), ("BBB", (3,)), ("CCC", (0, 2))):
        for d in active:
            for minute in rng.sample(range(391), 6):
                price = round(rng.uniform(5, 50), 2)
                vwap = None if rng.random() < 0.3 else price + 0.5
                volume = None if rng.random() < 0.2 else float(rng.randint(1, 9))
                row = list(minute_row("b", tic, days[d] + timedelta(minutes=minute), price, volume=volume))
                row[12] = vwap
                rows.append(tuple(row))
                trades[(tic, d, minute)] = (price, price + 1, price - 1, price, volume, 2.0, vwap)
    m = members(spark, [("b", "AAA", 0), ("b", "BBB", 1), ("b", "CCC", 2)])
    got = {(r["tic"], r["exchange_time"]): tuple(r[c] for c in ("open", "high", "low", "close", "volume", "trade_count", "vwap"))
           for r in C.clean_minutes(frame(spark, rows), m).collect()}
    for tic in ("AAA", "BBB", "CCC"):
        series = [trades.get((tic, d, minute)) for d in range(4) for minute in range(391)]
        filled = []
        for k in range(7):
            col = [s[k] if s else None for s in series]
            if k in (4, 5):
                filled.append([0.0 if v is None else v for v in col])
                continue
            last = None
            for i, v in enumerate(col):
                last = v if v is not None else last
                col[i] = last
            nxt = next(v for v in col if v is not None)
            filled.append([nxt if v is None else v for v in col])
        for i in range(4 * 391):
            d, minute = divmod(i, 391)
            key = (tic, datetime(2025, 1, 6 + d, 9, 30) + timedelta(minutes=minute))
            assert got[key] == tuple(f[i] for f in filled), (key, got[key])
    assert len(got) == 3 * 4 * 391


def test_bars_off_the_full_minute_belong_to_no_grid_minute(spark):
    opening = datetime(2025, 1, 6, 14, 30, tzinfo=UTC)  # 09:30 New York
    rows = frame(spark, [
        minute_row("b", "AAA", opening, 10.0), minute_row("b", "AAA", opening.replace(second=30), 99.0),
        minute_row("b", "BBB", opening.replace(day=7, second=30), 5.0),
    ])
    who = members(spark, [("b", "AAA", 0), ("b", "BBB", 1)])
    session = C.regular_session_rows(rows)
    expected = C.fill_minutes(C.align_to_grid(session, who))
    panel = C.clean_minutes(rows, who)
    assert panel.exceptAll(expected.select(*panel.columns)).count() == 0 and panel.count() == expected.count()
    assert panel.where("tic = 'AAA' and close <> 10").count() == 0
    nulls = {(r["tic"], r["column_name"]): r["nulls"] for r in C.null_audit(session, who).collect()}
    assert nulls["AAA", "close"] == 2 * C.SESSION_MINUTES - 1 and nulls["BBB", "close"] == 2 * C.SESSION_MINUTES


@pytest.mark.parametrize("job", [minute.aggregate_bars_job, minute.participation_rate_job, minute.bar_revision_comparison_job])
def test_minutes_are_summed_before_anything_is_shuffled(spark, data_root, monkeypatch, capsys, job):
    """Of the steps above the one that makes the minutes, no shuffle or sort comes before a partial sum."""
    stage = minute.stage
    monkeypatch.setattr(minute, "stage", lambda df, *args: (df.explain(), stage(df, *args))[1])
    job(spark, os.path.join(data_root, "sf0.001")).explain()
    plans = [p.split("Generate explode(sequence(first_minute")[0] for p in capsys.readouterr().out.split("== Physical Plan ==") if "explode(sequence(first_minute" in p]
    assert len(plans) >= 2
    for plan in plans:
        unsummed = plan[plan.rfind("partial_") + 1 :]
        assert "Exchange" not in unsummed and "Sort " not in unsummed


def test_bar_frame_brings_each_series_together_once(spark):
    """Also when the pooled features are too many to be sent to every machine."""
    cells = spark.createDataFrame(
        [("b", 0, "AAA", datetime(2025, 2, 3, 9, 30), *[1.0] * len(PRICE_COLUMNS))],
        "basket string, bar_id long, tic string, exchange_time timestamp_ntz, " + ", ".join(f"{c} double" for c in PRICE_COLUMNS),
    )
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = minute.bar_frame(B.bar_cell_stats(cells))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert len(re.findall(r"Exchange hashpartitioning\(basket#\d+, tic#\d+, \d+\)", plan)) == 1
