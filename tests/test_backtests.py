"""Trades, forecasts and correlations against plain Python, on made-up prices and returns."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from barsmith.operators.backtests import macd_backtest, return_correlations, return_forecast

START = dt.date(2024, 1, 5)


def _average(values: list[float], n: int) -> list[float]:
    out = [values[0]]
    for v in values[1:]:
        out.append(v * 2 / (n + 1) + out[-1] * (n - 1) / (n + 1))
    return out


def test_trades_follow_the_signal_of_the_day_before(spark):
    rng, rows, expected = random.Random(7), [], []
    for symbol in ("A", "B", "C"):
        close, days = 20.0, []
        for i in range(150):
            pre, close = close, max(1.0, round(close * (1 + rng.gauss(0, 0.03)), 2))
            opened = rng.choice([None, 0.0]) if rng.random() < 0.2 else round(pre * (1 + rng.gauss(0, 0.01)), 2)
            days.append((symbol, START + dt.timedelta(days=i), opened, close, pre))
        rows += days
        closes = [d[3] for d in days]
        dif = [a - b for a, b in zip(_average(closes, 12), _average(closes, 26))]
        on = [round(2 * (a - b) / c, 10) > 0 for a, b, c in zip(dif, _average(dif, 9), closes)]
        entry = None
        for i in range(1, len(days)):
            if not days[i][2]:
                continue
            if on[i - 1] and entry is None:
                entry = i
            elif not on[i - 1] and entry is not None:
                expected.append((symbol, days[entry][1], days[i][1], i - entry, (days[i][2] / days[entry][2] - 1) * 100))
                entry = None
        if entry is not None:
            expected.append((symbol, days[entry][1], None, len(days) - 1 - entry, (closes[-1] / days[entry][2] - 1) * 100))
    quotes = spark.createDataFrame(rows, "ts_code string, trade_date date, open double, close double, pre_close double")
    unquoted = spark.createDataFrame([("D", START, 1.0, None, None)], quotes.schema)
    for c in ("high", "low"):
        quotes, unquoted = quotes.withColumn(c, quotes.close), unquoted.withColumn(c, unquoted.close)
    got = [tuple(r) for r in macd_backtest(quotes.union(unquoted)).orderBy("ts_code", "entry_date").collect()]
    assert len(expected) > 10 and [g[:4] for g in got] == [e[:4] for e in expected]
    assert [g[4] for g in got] == pytest.approx([e[4] for e in expected], abs=1e-8)


@pytest.mark.parametrize("block", [3, 512])
def test_correlations_over_common_weeks(spark, block):
    rng = random.Random(3)
    series = {f"S{i:02}": {w: round(rng.gauss(0, 4), 10) for w in range(40) if rng.random() < 0.6} for i in range(12)}
    series["FLAT"] = {w: 1.5 for w in range(40)}
    series["ONCE"] = {3: 2.0}
    series["HALF"] = {w: 0.1 if w < 30 else float(w) for w in range(40)}
    series["EARLY"] = {w: float(w % 5) for w in range(25)}        # HALF never changes over these weeks
    rows = [(s, START + dt.timedelta(days=7 * w), r) for s, own in series.items() for w, r in own.items()]
    returns = spark.createDataFrame(rows, "ts_code string, trade_date date, return_pct double")
    got = {(r[0], r[1]): tuple(r)[2:] for r in return_correlations(returns, block).collect()}
    expected = {}
    for a in series:
        for b in series:
            common = sorted(series[a].keys() & series[b].keys())
            if a < b and len(common) >= 2:
                x, y = [series[a][w] for w in common], [series[b][w] for w in common]
                flat = len(set(x)) == 1 or len(set(y)) == 1
                expected[a, b] = (len(common), np.cov(x, y)[0, 1], None if flat else np.corrcoef(x, y)[0, 1])
    assert got.keys() == expected.keys()
    for pair, (weeks, covariance, correlation) in expected.items():
        assert got[pair][0] == weeks and got[pair][1] == pytest.approx(covariance, abs=1e-9)
        assert got[pair][2] == (None if correlation is None else pytest.approx(correlation, abs=1e-9))


def test_forecasts_learn_from_the_past_only(spark):
    rng, rows = random.Random(5), []
    months = [dt.date(2023, m, 28) for m in range(1, 11)]
    for i in range(15):
        own = [m for m in months if rng.random() < 0.8]
        for m in own:
            rows.append((f"S{i:02}", m, rng.choice([None, 1.0, 2.0, 3.0]), rng.random(), rng.gauss(0, 1), rng.random() < 0.8,
                         rng.gauss(0, 5) if m != own[-1] else None))
    columns = "ts_code string, trade_date date, TMC double, pb double, profit_yoy double, in_universe boolean, next_return double"
    got = {(r[0], r[1]): tuple(r)[2:] for r in return_forecast(spark.createDataFrame(rows, columns)).collect()}

    samples = []
    for at, r in enumerate(rows):
        before = rows[at - 1][6] if at and rows[at - 1][0] == r[0] else None
        following = rows[at + 1][1] if at + 1 < len(rows) and rows[at + 1][0] == r[0] else None
        if r[5]:
            samples.append((r[0], r[1], following, r[6], [*r[2:5], before]))

    def place(sample, k):
        values = [s[4][k] for s in samples if s[1] == sample[1] and s[4][k] is not None]
        own = sample[4][k]
        if own is None or len(values) == 1:
            return 0.0
        return (sum(v < own for v in values) + (sum(v == own for v in values) - 1) / 2) / (len(values) - 1) - 0.5

    x = np.array([[1.0, *[place(s, k) for k in range(4)]] for s in samples])
    expected = {}
    for s, own in zip(samples, x):
        train = [i for i, t in enumerate(samples) if t[3] is not None and t[2] <= s[1]]
        if train:
            past, y = x[train], np.array([samples[i][3] for i in train])
            weights = np.linalg.solve(past.T @ past + np.eye(5), past.T @ y)
            expected[s[0], s[1]] = (own @ weights, s[3], len(train))
    assert got.keys() == expected.keys() and len(got) > 50
    for key, (forecast, following, n) in expected.items():
        assert got[key] == (pytest.approx(forecast, abs=1e-8), following, n)
