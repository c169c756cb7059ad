"""Where profits come from, mean-variance portfolios, and what bars and features tell (all values made up
for the tests)."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from marketpanel.operators.attribution import gain_attribution
from marketpanel.operators.ledger import value_ledger
from marketpanel.operators.portfolio import best_weights, fit_portfolios, held_values, history_moments
from marketpanel.operators.revisions import compare_bars
from marketpanel.operators.sampling import feature_correlations

FILLS = "run string, step long, date date, tic string, shares double"
PRICES = "date date, tic string, close double"


def test_gains_add_up_to_the_profit(spark):
    prices = spark.createDataFrame(
        [(date(2024, 1, 2), "A", 10.0), (date(2024, 2, 29), "A", 12.0), (date(2024, 3, 5), "A", 11.0), (date(2024, 1, 2), "B", 5.0)], PRICES
    )
    fills = spark.createDataFrame([("r", 0, date(2024, 1, 3), "A", 100.0), ("r", 0, date(2024, 1, 3), "B", 10.0), ("r", 1, date(2024, 3, 6), "A", -40.0)], FILLS)
    rows = {(r.month, r.tic): r for r in gain_attribution(fills, prices).collect()}
    assert len(rows) == 6
    assert rows["2024-01", "A"].gain == pytest.approx(-1.0)  # the costs
    assert (rows["2024-02", "A"].traded, rows["2024-02", "A"].holding) == (0, 100)
    assert rows["2024-02", "A"].gain == pytest.approx(200)
    assert rows["2024-03", "A"].gain == pytest.approx(-100 - 0.44)
    last = max(value_ledger(fills, prices).collect(), key=lambda r: r.step)
    assert sum(r.gain for r in rows.values()) == pytest.approx(last.account_value - 1_000_000)


def test_a_missing_price_leaves_only_the_values_that_need_it_null(spark):
    prices = spark.createDataFrame([(date(2024, 2, 1), "A", 10.0)], PRICES)
    fills = spark.createDataFrame([("r", 0, date(2024, 1, 3), "A", 1.0), ("r", 1, date(2024, 3, 6), "A", 1.0)], FILLS)
    january, february, march = sorted(gain_attribution(fills, prices).collect(), key=lambda r: r.month)
    assert (january.traded, january.holding, january.gain) == (None, 1, None)
    assert (february.traded, february.gain) == (0, None)
    assert march.gain == pytest.approx(-0.01)


@pytest.mark.parametrize("seed", range(5))
def test_no_other_weights_have_a_higher_ratio(seed):
    rng = np.random.default_rng(seed)
    returns = rng.normal(0.0005, 0.01, (300, 6)) + rng.normal(0, 0.01, (300, 1))
    mean, covariance = returns.mean(axis=0), np.cov(returns.T)

    def ratio(w):
        return w @ mean / np.sqrt(w @ covariance @ w)

    best = best_weights(mean, covariance)
    assert best.min() >= 0 and best.sum() == pytest.approx(1)
    others = np.vstack([rng.dirichlet(np.full(6, 0.4), 3000), np.eye(6), 0.999 * best + 0.001 * np.eye(6)])
    assert max(map(ratio, others)) <= ratio(best) + 1e-12


def test_portfolio_needs_more_dates_than_tickers_and_a_gain(spark):
    days = [date(2023, 12, 20) + timedelta(days=i) for i in range(30)]
    rng = np.random.default_rng(1)
    rows = [(d, t, float(100 + s * i + rng.normal(0, 0.5))) for t, s in (("A", 1), ("B", 0.5), ("C", -2)) for i, d in enumerate(days)]
    prices = spark.createDataFrame(rows, PRICES)
    fills = spark.createDataFrame(
        [("both", 0, days[20], "A", 1.0), ("both", 1, days[25], "B", 1.0), ("early", 0, days[2], "A", 1.0), ("early", 1, days[3], "B", 1.0),
         ("losing", 0, days[20], "C", 1.0)], FILLS,
    )
    portfolios = fit_portfolios(history_moments(fills, prices))
    found = portfolios.collect()
    assert [r.run for r in found] == ["both"]
    closes = pd.DataFrame(rows, columns=["date", "tic", "close"]).pivot(index="date", columns="tic", values="close")[["A", "B"]]
    returns = closes.pct_change().iloc[1:20]
    assert found[0].weights == pytest.approx(best_weights(returns.mean().to_numpy(), returns.cov().to_numpy()), abs=1e-6)
    values = {r.step: r.portfolio for r in held_values(fills, prices, portfolios).collect()}
    assert values[0] == pytest.approx(1)
    assert values[5] == pytest.approx((closes.iloc[25] / closes.iloc[20]) @ found[0].weights)


def test_correlations_of_features_and_the_next_return(spark):
    rng = np.random.default_rng(0)
    rows = pd.DataFrame({
        "basket": "b", "bar_id": np.repeat(np.arange(20), 2) * 3, "tic": ["A", "B"] * 20, "close": rng.uniform(1, 2, 40),
        "x": rng.normal(size=40), "y": rng.normal(size=40), "same": 0.1,
    })
    rows.loc[3, "x"] = None
    frame = spark.createDataFrame(rows.astype(object).where(rows.notna(), None), "basket string, bar_id long, tic string, close double, x double, y double, same double")
    found = {(r.feature, r.other): r for r in feature_correlations(frame, ["x", "y", "same"]).collect()}
    assert len(found) == 9
    rows["next_return"] = rows.groupby("tic")["close"].shift(-1) / rows["close"] - 1
    for feature, other in (("x", "y"), ("y", "x"), ("x", "next_return"), ("y", "next_return")):
        both = rows[[feature, other]].dropna()
        assert found[feature, other].n == len(both)
        assert found[feature, other].correlation == pytest.approx(both.corr().iloc[0, 1])
    assert found["same", "x"].correlation is None


def test_status_of_compared_bars(spark):
    schema = ("basket string, bar_id long, tic string, start_time timestamp_ntz, end_time timestamp_ntz, duration long, open double, high double, "
              "low double, close double, volume double, trade_count double, avg_tick_size double, vwap double")
    at = datetime(2025, 1, 2, 9, 30)

    def bar(tic, close=1.0, size=None):
        return ("b", 0, tic, at, at, 1, 1.0, 1.0, 1.0, close, 1.0, 1.0, size, 1.0)

    first = spark.createDataFrame([bar("same"), bar("close"), bar("null"), bar("gone")], schema)
    revised = spark.createDataFrame([bar("same", 1 + 1e-12), bar("close", 1.1), bar("null", size=2.0), bar("new")], schema)
    found = {r.tic: r.status for r in compare_bars(first, revised).collect()}
    assert found == {"same": "same", "close": "changed", "null": "changed", "gone": "removed", "new": "added"}
