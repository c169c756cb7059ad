"""Recurrences, turbulence, switching and run analytics against brute-force Python on small
made-up inputs."""

from __future__ import annotations

import os
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketpanel.operators import runs as R
from marketpanel.operators import switching as S
from marketpanel.operators.indicators import INDICATORS, add_indicators
from marketpanel.operators.ledger import backtest_states, strategy_and_index, value_ledger
from marketpanel.operators.panel import universe_rows
from marketpanel.operators.series import price_variants, smoothed_closes
from marketpanel.operators.state import state_vectors
from marketpanel.operators.turbulence import squared_distance, turbulence
from marketpanel.plans.daily import daily_panel_frame, panel_variant_datasets_job


def _daily(spark, closes_by_tic, start=date(2024, 1, 1)):
    rows = []
    for tic, closes in closes_by_tic.items():
        for i, c in enumerate(closes):
            if c is None:
                continue
            rows.append((tic, start + timedelta(days=i), float(c) + 1.0, float(c) - 1.0, float(c)))
    return spark.createDataFrame(rows, "tic string, date date, high double, low double, close double")


def brute_ewm(x, a):
    out = []
    for t in range(len(x)):
        w = [(1 - a) ** k for k in range(t + 1)]
        out.append(sum(w[k] * x[t - k] for k in range(t + 1)) / sum(w))
    return np.array(out)


def test_macd_and_rsi_match_the_weighted_sum_definition(spark):
    rng = np.random.default_rng(7)
    closes = list(100 + np.cumsum(rng.normal(size=80)))
    df = add_indicators(_daily(spark, {"A": closes}), ["tic"], "date", ["macd", "rsi_30"])
    got = df.orderBy("date").toPandas()
    x = np.array(closes)
    assert np.allclose(got["macd"], brute_ewm(x, 2 / 13) - brute_ewm(x, 2 / 27))
    d = np.concatenate([[0.0], np.diff(x)])
    up, down = brute_ewm(np.maximum(d, 0), 1 / 30), brute_ewm(np.maximum(-d, 0), 1 / 30)
    expected = np.where(up + down != 0, 100 * up / np.where(up + down == 0, 1, up + down), np.nan)
    assert np.allclose(got["rsi_30"].astype(float), expected, equal_nan=True)
    assert got["macd"].iloc[0] == 0.0


def brute_cci(tp, n=30):
    out = []
    for t in range(len(tp)):
        frame = [v for v in tp[max(0, t - n + 1): t + 1] if v is not None]
        if not frame:
            out.append(None)
            continue
        mean = sum(frame) / len(frame)
        mad = sum(abs(v - mean) for v in frame) / len(frame)
        out.append(None if mad == 0 or tp[t] is None else (tp[t] - mean) / (0.015 * mad))
    return out


def test_cci_matches_the_frame_definition_with_odd_rows(spark):
    rng = np.random.default_rng(11)
    long = [float(v) for v in 50 + np.cumsum(rng.normal(size=75))]
    flat = [5.0] * 4 + [6.0, 4.0]  # zero deviation first: no value until the price moves
    rows = [("A", date(2024, 1, 1) + timedelta(days=i), c + 1.0, c - 1.0, c) for i, c in enumerate(long)]
    rows += [("B", date(2024, 1, 1) + timedelta(days=i), c, c, c) for i, c in enumerate(flat)]
    rows.append(("A", date(2023, 12, 31), None, 10.0, 11.0))  # a null high: skipped by later frames
    df = spark.createDataFrame(rows, "tic string, date date, high double, low double, close double")
    got = {(r["tic"], r["date"]): r["cci_30"] for r in add_indicators(df, ["tic"], "date", ["cci_30"]).collect()}
    for tic in ("A", "B"):
        series = sorted((r for r in rows if r[0] == tic), key=lambda r: r[1])
        tp = [None if r[2] is None else (r[2] + r[3] + r[4]) / 3 for r in series]
        expected = brute_cci(tp)
        for r, e in zip(series, expected):
            g = got[(tic, r[1])]
            assert (g is None and e is None) or abs(g - e) <= 1e-9 * max(1.0, abs(e)), (tic, r[1], g, e)


def test_unknown_indicator_fails(spark):
    with pytest.raises(ValueError):
        add_indicators(_daily(spark, {"A": [1, 2]}), ["tic"], "date", ["close_7_sma"])


def test_shifted_series_never_see_the_current_row(spark):
    closes = [10, 12, 11, 15, 9, 8, 20, 7]
    got = smoothed_closes(_daily(spark, {"A": closes})).orderBy("date").toPandas()
    assert np.isnan(got["close_min"].iloc[0]) and got["close_min"].iloc[1] == 10
    assert got["close_max"].iloc[7] == 20 and got["close_max"].iloc[6] == 15
    assert got["close_mean"].iloc[7] == pytest.approx(np.mean(closes[1:7]))
    e, ema = closes[0], [closes[0]]
    for c in closes[1:]:
        e = (1 - 2 / 7) * e + 2 / 7 * c
        ema.append(e)
    assert np.allclose(got["close_ema"].iloc[1:], ema[:-1])


def test_price_variants_drop_first_rows(spark):
    rows = _daily(spark, {"A": [1, 2, 3], "B": [5, 6]}).withColumns({"open": F.col("close"), "volume": F.lit(1.0)})
    v = price_variants(rows)
    assert v.count() == 4 * 3
    assert v.where("variant = 'max' and tic = 'A'").orderBy("date").select("close").toPandas()["close"].tolist() == [1, 2]


def brute_turbulence(panel, lookback):
    dates = sorted(panel)
    tics = sorted({t for d in panel.values() for t in d})
    ret = np.full((len(dates), len(tics)), np.nan)
    for i in range(1, len(dates)):
        for j, t in enumerate(tics):
            a, b = panel[dates[i]].get(t), panel[dates[i - 1]].get(t)
            if a is not None and b is not None:
                ret[i, j] = a / b - 1
    out = {}
    for i, d in enumerate(dates):
        if i < lookback + 1:
            out[d] = 0.0
            continue
        hist, today = ret[i - lookback:i], ret[i]
        cols = [j for j in range(len(tics)) if not np.isnan(today[j]) and not np.isnan(hist[:, j]).any()]
        if not cols:
            out[d] = 0.0
            continue
        h = hist[:, cols]
        diff = today[cols] - h.mean(axis=0)
        cov = np.atleast_2d(np.cov(h, rowvar=False, ddof=1))
        out[d] = float(diff @ np.linalg.pinv(cov) @ diff)
    return out


def test_turbulence_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(3)
    n, lookback = 40, 6
    panel = {}
    for i in range(n):
        d = date(2024, 1, 1) + timedelta(days=i)
        panel[d] = {"A": 100 + i + rng.normal(), "B": 50 + rng.normal()}
        if i >= 12:  # lists late
            panel[d]["C"] = 20 + rng.normal()
        if i == 25:  # one missing day
            del panel[d]["B"]
    rows = [("u", d, t, float(c)) for d, day in panel.items() for t, c in day.items()]
    df = spark.createDataFrame(rows, "basket string, date date, tic string, close double")
    got = {r["date"]: r["turbulence"] for r in turbulence(df, lookback=lookback).collect()}
    expected = brute_turbulence(panel, lookback)
    assert set(got) == set(expected)
    for d in expected:
        assert got[d] == pytest.approx(expected[d], rel=1e-6, abs=1e-9)


def brute_schedule(w, alpha=0.3, windows=(2, 5, 7), warmup=10):
    """Independent replay of the switching rule; w[j][i] is candidate j's value at step i."""
    n_c, n_s = len(w), len(w[0])
    leader, base, window, out = 0, [0.0] * n_c, windows[0], []
    for i in range(n_s):
        tested = window
        if i < warmup:
            out.append((i, "warmup", leader, tested))
            continue
        if i % window == 0:
            scores = [alpha * (w[j][i] - w[j][i - 5]) / 5 + (1 - alpha) * (w[j][i] - base[j]) for j in range(n_c)]
            top = max(range(n_c), key=lambda j: (scores[j], -j))
            if top != leader:
                leader, base = top, [w[j][i] for j in range(n_c)]
            totals = [sum(w[j][i] - w[j][i - k] for j in range(n_c)) for k in windows]
            window = windows[max(range(len(windows)), key=lambda p: (totals[p], -p))]
            out.append((i, "rebalance", leader, tested))
        else:
            out.append((i, "hold", leader, tested))
    return out


def test_switch_schedule_matches_replay(spark):
    rng = np.random.default_rng(11)
    rows, expected = [], {}
    for e in ("e1", "e2"):
        w = [list(1e6 + np.cumsum(rng.normal(0, 1000, size=60))) for _ in range(5)]
        w[3] = [1e6] * 60  # a flat candidate
        expected[e] = brute_schedule(w)
        rows += [(e, j, i, date(2024, 1, 1) + timedelta(days=i), float(w[j][i])) for j in range(5) for i in range(60)]
    curves = spark.createDataFrame(rows, "ensemble_id string, candidate int, step long, date date, account_value double")
    got = S.switch_schedule(curves).collect()
    for e in expected:
        mine = sorted((r["step"], r["phase"], r["leader"], r["window"]) for r in got if r["ensemble_id"] == e)
        assert mine == expected[e]
    counts = S.selection_counts(S.switch_schedule(curves), curves).collect()
    for e in expected:
        rebal = [x for x in expected[e] if x[1] == "rebalance"]
        for r in (r for r in counts if r["ensemble_id"] == e):
            assert r["total"] == len(rebal)
            assert r["selections"] == sum(1 for x in rebal if x[2] == r["candidate"])


def test_decayed_indicators_over_many_segments(spark):
    """A series of several segments, with flat parts and missing prices, against pandas."""
    rng = np.random.default_rng(2)
    steps = rng.normal(0, 1, (3, 3_500)) * (rng.random(3_500) < 0.7)
    high, low, close = (100 + np.abs(np.cumsum(steps, axis=1))).tolist()
    close[5] = close[1_700] = None
    rows = [("A", i, *x) for i, x in enumerate(zip(high, low, close))] + [("B", 0, 1.0, 1.0, 1.0), ("C", 0, None, None, None)]
    df = spark.createDataFrame(rows, "tic string, step int, high double, low double, close double")
    got = {(r["tic"], r["step"]): r for r in add_indicators(df, ["tic"], "step", ["macd", "rsi_30", "dx_30"]).collect()}

    def ewm(x, alpha):
        return pd.Series(x).ewm(alpha=alpha, adjust=True).mean().to_numpy()

    h, lo, c = (np.array(x, dtype=float) for x in (high, low, close))
    move, up, down = np.diff(c, prepend=c[0]), np.diff(h, prepend=h[0]), -np.diff(lo, prepend=lo[0])
    gain, loss = ewm(np.maximum(move, 0), 1 / 30), ewm(np.maximum(-move, 0), 1 / 30)
    plus, minus = ewm(np.where((up > down) & (up > 0), up, 0), 1 / 30), ewm(np.where((down > up) & (down > 0), down, 0), 1 / 30)
    expected = {"macd": ewm(c, 2 / 13) - ewm(c, 2 / 27), "rsi_30": 100 * gain / (gain + loss), "dx_30": 100 * abs(plus - minus) / (plus + minus)}
    for name, values in expected.items():
        found = np.array([got["A", i][name] for i in range(3_500)], dtype=float)
        assert np.allclose(found, values, rtol=1e-9, atol=1e-9, equal_nan=True), name
    assert tuple(got["B", 0])[-3:] == (0.0, None, None) and tuple(got["C", 0])[-3:] == (None, None, None)


def test_selection_counts_name_all_candidates(spark):
    schedule = spark.createDataFrame([("e", 20, "rebalance", 1), ("e", 21, "rebalance", 1), ("e", 22, "hold", 2)], "ensemble_id string, step long, phase string, leader int")
    curves = spark.createDataFrame([("e", c) for c in (0, 1, 2)] + [("idle", 0)], "ensemble_id string, candidate int")
    got = {tuple(r) for r in S.selection_counts(schedule, curves).collect()}
    assert got == {("e", c, 2 * (c == 1), 2) for c in range(5)} | {("idle", c, 0, 0) for c in range(5)}


def test_account_of_two_fills_on_one_day(spark):
    """Two steps of one date buy 10 and sell 4 shares at 5: 6 shares are held and costs are due for 14."""
    day = date(2024, 1, 2)
    fills = spark.createDataFrame([("r", 0, day, "A", 10.0), ("r", 1, day, "A", -4.0)], "run string, step long, date date, tic string, shares double")
    prices = spark.createDataFrame([(day, "A", 5.0), (date(2024, 1, 3), "A", 7.0)], "date date, tic string, close double")
    got = strategy_and_index(fills, prices).collect()
    assert [(r["step"], round(r["strategy"], 6), r["index"]) for r in got] == [(0, round(1e6 - 0.001 * 70, 6), 5.0)]


def test_universe_bounds_are_compared_as_text(spark):
    bars = [(date(2023, m, 28), "A", *[1.0] * 6) for m in (1, 2, 3, 10, 12)]
    daily = spark.createDataFrame(bars, "date date, tic string, open double, high double, low double, close double, adj_close double, volume double")
    bounds = {"padded": ("2023-02-01", "2023-03-29"), "single digit": ("2023-02", "2023-3-01"), "impossible": ("2023-02-30", "2023-12-31"), "empty": ("x", "y")}
    requests = spark.createDataFrame([(b, "daily", *r) for b, r in bounds.items()], "basket string, kind string, start_date string, end_date string")
    members = spark.createDataFrame([(b, "a ", 0) for b in bounds], "basket string, tic string, position int")
    got = {(r["basket"], r["date"].month) for r in universe_rows(daily, requests, members).collect()}
    assert got == {(b, d.month) for b, (start, end) in bounds.items() for d, *_ in bars if start <= d.isoformat() < end}


def test_route_actions_match_brute_force(spark):
    rng = np.random.default_rng(5)
    steps, tics = 40, ["AAA", "BBB", "CCC"]
    w = [list(1e6 + np.cumsum(rng.normal(0, 1000, size=steps))) for _ in range(5)]
    schedule = brute_schedule(w)
    curves = spark.createDataFrame(
        [("e", j, i, date(2024, 1, 1) + timedelta(days=i), float(w[j][i])) for j in range(5) for i in range(steps)],
        "ensemble_id string, candidate int, step long, date date, account_value double",
    )
    acts = {}
    for j in range(5):
        for i in range(steps):
            draw = np.round(rng.uniform(-1, 1, size=3), 2)
            if i % 9 == 0:
                draw = -np.abs(draw) - 0.01  # every action negative: nothing is bought
            if i % 7 == 0:
                draw[2] = draw[0] = max(draw)  # a tie for the largest action goes to the first ticker
            acts.update({(j, i, t): float(a) for t, a in zip(tics, draw)})
    held = {(i, t): float(rng.integers(0, 3) * 100) for i in range(steps) for t in tics if rng.uniform() < 0.6}
    actions = spark.createDataFrame([("e", j, i, t, a) for (j, i, t), a in acts.items()],
                                    "ensemble_id string, candidate int, step long, tic string, action double")
    holdings = spark.createDataFrame([("e", i, t, h) for (i, t), h in held.items()],
                                     "ensemble_id string, step long, tic string, shares double")
    got = {(r["step"], r["tic"]): (r["phase"], r["candidate"], r["final_action"])
           for r in S.route_actions(S.switch_schedule(curves), actions, holdings).collect()}
    assert len(got) == steps * len(tics)
    for step, phase, leader, _ in schedule:
        if phase == "warmup":
            expected = {t: (phase, 0, acts[(0, step, t)]) for t in tics}
        elif phase == "hold":
            expected = {t: (phase, None, 0.0) for t in tics}
        else:
            vec = [acts[(leader, step, t)] for t in tics]
            top = max(range(len(tics)), key=lambda k: (vec[k], -k))
            expected = {t: (phase, leader, -held.get((step, t), 0.0) / 100) for t in tics}
            if vec[top] >= 0:
                expected[tics[top]] = (phase, leader, 1_000_000.0)
        for t in tics:
            assert got[(step, t)] == expected[t], (step, t, got[(step, t)], expected[t])


def test_executing_account_values_recorded_holdings(spark):
    days = [date(2024, 1, 1) + timedelta(days=i) for i in range(5)]
    curves = spark.createDataFrame(
        [("e", j, i, days[i], 1e6) for j in range(2) for i in range(5)],
        "ensemble_id string, candidate int, step long, date date, account_value double",
    )
    held = {0: {"A": 0.0, "B": 0.0}, 1: {"A": 10.0}, 2: {"A": 10.0, "B": 5.0}, 3: {"A": 0.0, "B": 5.0}, 4: {"A": 2.0, "B": 5.0}}
    holdings = spark.createDataFrame([("e", i, t, v) for i, d in held.items() for t, v in d.items()],
                                     "ensemble_id string, step long, tic string, shares double")
    close = {("A", 0): 100.0, ("A", 1): 110.0, ("A", 3): 90.0, ("A", 4): 95.0,  # no row on day 2: as of day 1
             ("B", 0): 50.0, ("B", 1): 52.0, ("B", 2): 51.0, ("B", 3): 49.0, ("B", 4): 48.0}
    prices = spark.createDataFrame([(days[i], t, c) for (t, i), c in close.items()], "date date, tic string, close double")

    def price(t, i):
        return close.get((t, i), close.get((t, i - 1)))

    cash, expected = 1e6, {}
    for i in range(5):
        value = sum(held[i].get(t, 0.0) * price(t, i) for t in "AB")
        expected[i] = (cash, cash + value)
        if i < 4:
            for t in "AB":
                n = (held[i + 1].get(t, 0.0) - held[i].get(t, 0.0)) * price(t, i)
                cash -= n + 0.001 * abs(n)
    got = {r["step"]: (r["cash"], r["account_value"]) for r in S.executing_account(holdings, curves, prices).collect()}
    assert sorted(got) == list(range(5))
    for i in range(5):
        assert np.allclose(got[i], expected[i]), (i, got[i], expected[i])

    # neither holdings recorded before step 0 nor those of a ticker without any price count
    schema = "ensemble_id string, step long, tic string, shares double"
    odd = holdings.where("step > 0").unionByName(
        spark.createDataFrame([("e", 0, "A", 7.0), *[("e", i, "C", 1.0) for i in range(5)]], schema)
    )
    assert {r["step"]: (r["cash"], r["account_value"]) for r in S.executing_account(odd, curves, prices).collect()} == got


def test_sparse_action_examples(spark):
    actions = spark.createDataFrame(
        [("e", 0, 1, "A", 0.1), ("e", 0, 1, "B", 0.7), ("e", 0, 1, "C", -0.2),
         ("e", 1, 1, "A", -0.1), ("e", 1, 1, "B", -0.7), ("e", 1, 1, "C", -0.2)],
        "ensemble_id string, candidate int, step long, tic string, action double",
    )
    holdings = spark.createDataFrame([("e", 1, "A", 200.0), ("e", 1, "C", 50.0)],
                                     "ensemble_id string, step long, tic string, shares double")
    got = {(r["candidate"], r["tic"]): r["sparse"] for r in S.sparse_action(actions, holdings).collect()}
    assert [got[(0, t)] for t in "ABC"] == [-2.0, 1_000_000.0, -0.5]
    assert [got[(1, t)] for t in "ABC"] == [-2.0, 0.0, -0.5]


def _equity(spark, values, path="x/exp/results/results.csv"):
    return spark.createDataFrame([(path, i, f"2024-01-0{i + 1}", float(v)) for i, v in enumerate(values)],
                                 "path string, line long, date string, account_value double")


def test_run_statistics_examples(spark):
    eq = _equity(spark, [100, 120, 90, 110])
    cmp = R.run_comparison(eq).first()
    assert (cmp["final_return"], cmp["max_drawdown"], cmp["points"]) == (pytest.approx(10.0), pytest.approx(-25.0), 4)
    stats = R.performance_stats(eq).first()
    assert stats["sharpe"] == pytest.approx(3.420151, rel=1e-6)
    assert stats["cumulative_return"] == pytest.approx(0.1)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_run_values_do_not_depend_on_segment_length(spark, data_root, tables):
    from marketpanel.sources.tables import read_table

    eq = read_table(spark, os.path.join(data_root, tables), "run_equity")
    for f in (R.progress_axis, R.drawdown):
        whole, parts = f(eq), f(eq, segment_lines=3)  # many segments per run
        assert whole.count() == parts.count()
        assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
    # the statistics are sums over the run, so another plan may add in another order
    whole = {r["path"]: r for r in R.performance_stats(eq).collect()}
    parts = {r["path"]: r for r in R.performance_stats(eq, segment_lines=3).collect()}
    assert whole.keys() == parts.keys()
    for path, a in whole.items():
        for c, x in a.asDict().items():
            y = parts[path][c]
            assert (x is None and y is None) or x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x)), (path, c, x, y)


def test_run_labels_take_the_shortest_unique_suffix(spark):
    rows = []
    for p in ("a/x/run1/results/results.csv", "b/x/run1/results/results.csv", "a/y/run2/results/results.csv",
              "c/other/results.csv"):
        rows.append((p, 0, "2024-01-01", 1.0))
    eq = spark.createDataFrame(rows, "path string, line long, date string, account_value double")
    runs = R.discover_equity_runs(eq)
    labels = {r["path"]: r["label"] for r in R.run_labels(runs).collect()}
    assert labels == {"a/x/run1/results/results.csv": "a/x/run1", "b/x/run1/results/results.csv": "b/x/run1",
                      "a/y/run2/results/results.csv": "run2"}
    chosen = {r["path"]: r["chosen"] for r in runs.collect()}
    assert chosen["c/other/results.csv"] is False


def test_ledger_values_fills_at_the_latest_close(spark):
    prices = spark.createDataFrame([(date(2024, 1, 1), "A", 10.0), (date(2024, 1, 3), "A", 12.0)],
                                   "date date, tic string, close double")
    fills = spark.createDataFrame([("r", 0, date(2024, 1, 1), "A", 10.0), ("r", 1, date(2024, 1, 2), "A", -4.0),
                                   ("r", 2, date(2024, 1, 3), "A", 1.0)],
                                  "run string, step long, date date, tic string, shares double")
    got = value_ledger(fills, prices).orderBy("step").collect()
    cash0 = 1e6 - (100 + 0.1)
    cash1 = cash0 - (-40 + 0.04)
    cash2 = cash1 - (12 + 0.012)
    assert [r["cash"] for r in got] == pytest.approx([cash0, cash1, cash2])
    assert [r["account_value"] for r in got] == pytest.approx([cash0 + 100, cash1 + 60, cash2 + 84])
    assert got[0]["reward"] is None and got[1]["reward"] == pytest.approx((got[1]["account_value"] - got[0]["account_value"]) * 1e-4)


def test_state_vector_layout(spark):
    rows = spark.createDataFrame([("b", 0, "B", 2.0, 20.0), ("b", 0, "A", 1.0, 10.0)],
                                 "basket string, step long, tic string, close double, f double")
    got = state_vectors(rows, ["f"]).first()
    assert got["tickers"] == ["A", "B"]
    assert got["state"] == [1_000_000.0, 1.0, 2.0, 0.0, 0.0, 10.0, 20.0]


def test_backtest_states_hold_what_was_known_before_the_fills(spark):
    day = [date(2024, 1, i) for i in range(1, 6)]
    fills = spark.createDataFrame(
        [("r", 0, day[1], "B", 10.0), ("r", 1, day[2], "A", 5.0), ("r", 1, day[2], "B", -4.0), ("r", 2, day[4], "A", -5.0)],
        "run string, step long, date date, tic string, shares double",
    )
    quotes = [(day[0], "B", 2.0), (day[2], "A", 7.0), (day[2], "B", 3.0), (day[3], "A", 8.0)]
    indicators = spark.createDataFrame(
        [(d, t, c, *[c + k / 10 for k in range(len(INDICATORS))]) for d, t, c in quotes],
        "date date, tic string, close double, " + ", ".join(f"{n} double" for n in INDICATORS),
    )
    got = {r["step"]: r for r in backtest_states(fills, indicators).collect()}
    cash = [1e6, 1e6 - 20 * 1.001]
    cash.append(cash[1] - 35 * 1.001 + 12 * 0.999)
    price = [(None, 2.0), (7.0, 3.0), (8.0, 3.0)]
    held = [(0.0, 0.0), (0.0, 10.0), (5.0, 6.0)]
    for i in range(3):
        features = [None if p is None else p + k / 10 for k in range(len(INDICATORS)) for p in price[i]]
        state = got[i]["state"]
        assert state[0] == pytest.approx(cash[i])
        assert state[1:] == [*price[i], *held[i], *features]
    assert [got[i]["trades"] for i in range(3)] == [[0.0, 10.0], [5.0, -4.0], [-5.0, 0.0]]


def test_given_labels_replace_the_automatic_ones(spark):
    equity = _equity(spark, [1.0, 2.0], "x/b/results/results.csv").unionByName(_equity(spark, [1.0], "x/a/results/results.csv"))
    rows = R.comparison_curves(equity, ["same", "same"]).collect()
    assert len(rows) == 3 and {r["label"] for r in rows} == {"same"}
    named = {r["path"]: r["label"] for r in R.comparison_curves(equity, ["first", "second"]).collect()}
    assert named == {"x/a/results/results.csv": "first", "x/b/results/results.csv": "second"}
    with pytest.raises(ValueError):
        R.comparison_curves(equity, ["only one"])


def test_turbulence_with_more_tickers_than_dates(spark):
    rng = np.random.default_rng(5)
    history, today = rng.normal(size=(6, 9)), rng.normal(size=9)
    centred = history - history.mean(axis=0)
    covariance = centred.T @ centred / 5
    expected = today @ np.linalg.pinv(covariance, rcond=1e-10, hermitian=True) @ today
    assert squared_distance(centred, today) == pytest.approx(expected)


def test_panel_variants_copy_every_other_column(spark, data_root):
    panel = daily_panel_frame(spark, os.path.join(data_root, "sf0.001")).toPandas().sort_values(["basket", "tic", "date"])
    found = panel_variant_datasets_job(spark, os.path.join(data_root, "sf0.001")).toPandas()
    series = panel.groupby(["basket", "tic"])["close"]
    expected = {
        "min": series.transform(lambda x: x.shift().rolling(6, min_periods=1).min()),
        "max": series.transform(lambda x: x.shift().rolling(6, min_periods=1).max()),
        "mean": series.transform(lambda x: x.shift().rolling(6, min_periods=1).mean()),
        "ema": series.transform(lambda x: x.ewm(alpha=2 / 7, adjust=False).mean().shift()),
    }
    for variant, close in expected.items():
        want = panel.assign(close=close).dropna(subset=["close"]).reset_index(drop=True)
        have = found[found["variant"] == variant].drop(columns="variant").sort_values(["basket", "tic", "date"])
        pd.testing.assert_frame_equal(have.reset_index(drop=True), want, check_exact=False)


def test_progress_axis_reads_only_the_two_date_forms(spark):
    texts = ["2025-03-01", "2025-03-01 10:20:30", "2025", "2025-3-1", "2025-03-01 10:20:30+02:00", "2025-02-31", None]
    points = spark.createDataFrame([("p", i, t, 1.0) for i, t in enumerate(texts)], "path string, line long, date string, account_value double")
    found = R.progress_axis(points).orderBy("line").collect()
    assert [r["x_date"] is not None for r in found] == [True, True, False, False, False, False, False]
