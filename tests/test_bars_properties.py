"""Bar roll-ups equal a plain Python computation on random histories, NULLs included."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barsmith import schemas
from barsmith.operators import bars as br

START = dt.date(2023, 12, 20)


def period_end(d: dt.date, cycle: str) -> dt.date:
    if cycle == "weekly":
        return d + dt.timedelta(days=(4 - d.weekday()) % 7)
    if cycle == "monthly":
        nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
        return nxt - dt.timedelta(days=1)
    if cycle == "quarterly":
        qm = ((d.month - 1) // 3 + 1) * 3
        nxt = dt.date(d.year + (qm == 12), qm % 12 + 1, 1)
        return nxt - dt.timedelta(days=1)
    return dt.date(d.year, 12, 31)


def rnd(x: float, places: int) -> float:
    return float(np.round(x, places)) + 0.0


def exact(values) -> float:
    return float(sum((Decimal(repr(v)) for v in values), Decimal(0)))


def brute_force(rows):
    out = []
    by_symbol = defaultdict(list)
    for r in rows:
        by_symbol[r[0]].append(r)
    for code, days in by_symbol.items():
        days.sort(key=lambda r: r[1])
        for cycle in schemas.PERIOD_CYCLES:
            groups = defaultdict(list)
            for r in days:
                groups[period_end(r[1], cycle)].append(r)
            prev = None
            for end in sorted(groups):
                g = groups[end]
                opens = [r[2] for r in g if r[2] is not None]
                highs = [r[3] for r in g if r[3] is not None]
                lows = [r[4] for r in g if r[4] is not None]
                closes = [r[5] for r in g if r[5] is not None]
                if not (opens and highs and lows and closes):
                    continue
                close = closes[-1]
                pre = prev if prev is not None else 0.0
                pct = rnd((close - pre) / pre * 100.0, 2) if pre != 0 else 0.0
                vol = exact([r[9] for r in g if r[9] is not None])
                amount = exact([r[10] for r in g if r[10] is not None])
                out.append((code, end, cycle, opens[0], max(highs), min(lows), close, pre, rnd(close - pre, 2), pct,
                            vol, amount))
                prev = close
    return sorted(out)


price = st.one_of(st.none(), st.integers(100, 2000).map(lambda c: c / 100))
volume = st.one_of(st.none(), st.integers(0, 10**6).map(lambda v: v / 100))
day_row = st.tuples(st.sampled_from(["600001.SH", "000002.SZ"]), st.integers(0, 500), price, price, price, price,
                    volume, volume)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(day_row, min_size=1, max_size=60, unique_by=lambda r: (r[0], r[1])))
def test_rollups_equal_brute_force(spark, rows):
    daily = [(code, START + dt.timedelta(days=off), o, h, lo, c, 1.0, 0.5, 0.1, v, a)
             for code, off, o, h, lo, c, v, a in rows]
    df = spark.createDataFrame(daily, schemas.DAILY)
    got = sorted(tuple(r) for r in br.resample(df).collect())
    assert got == brute_force(daily)


full_price = st.integers(100, 2000).map(lambda c: c / 100)
complete_row = st.tuples(st.sampled_from(["600001.SH", "000002.SZ", "300003.SZ"]), st.integers(0, 800),
                         full_price, full_price, full_price, full_price, volume, volume)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(complete_row, min_size=1, max_size=80, unique_by=lambda r: (r[0], r[1])))
def test_volume_balances_across_cycles_without_null_prices(spark, rows):
    from barsmith.operators.analytics import cycle_volume_reconciliation
    daily = [(code, START + dt.timedelta(days=off), o, h, lo, c, 1.0, 0.5, 0.1, v, a)
             for code, off, o, h, lo, c, v, a in rows]
    bars = br.build_bars(spark.createDataFrame(daily, schemas.DAILY))
    assert all(r["balanced"] for r in cycle_volume_reconciliation(bars).collect())
