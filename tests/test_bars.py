"""Bar roll-ups on a small hand-worked history, plus the rules around them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.operators import bars as br

D = dt.date

# One made-up symbol's days: a NULL open, a NULL volume, a Saturday, a NULL close, a gap.
HISTORY = [
    (D(2023, 12, 28), 10.00, 10.50, 9.90, 10.20, 100.0, 1000.0),
    (D(2023, 12, 29), 10.20, 10.80, 10.10, 10.60, 200.0, 2100.0),
    (D(2024, 1, 2), None, 10.90, 10.40, 10.50, 150.0, 1600.0),
    (D(2024, 1, 3), 10.50, 11.20, 10.30, 11.00, None, None),
    (D(2024, 1, 20), 11.00, 11.10, 9.50, 9.60, 300.0, 3000.0),
    (D(2024, 2, 29), 9.60, 9.90, 9.40, None, 50.0, 480.0),
    (D(2024, 4, 1), 9.70, 12.10, 9.70, 12.00, None, None),
]

EXPECTED = [
    ("weekly", D(2023, 12, 29), 10.00, 10.80, 9.90, 10.60, 0.0, 10.60, 0.0, 300.0, 3100.0),
    ("weekly", D(2024, 1, 5), 10.50, 11.20, 10.30, 11.00, 10.60, 0.40, 3.77, 150.0, 1600.0),
    ("weekly", D(2024, 1, 26), 11.00, 11.10, 9.50, 9.60, 11.00, -1.40, -12.73, 300.0, 3000.0),
    ("weekly", D(2024, 4, 5), 9.70, 12.10, 9.70, 12.00, 9.60, 2.40, 25.00, 0.0, 0.0),
    ("monthly", D(2023, 12, 31), 10.00, 10.80, 9.90, 10.60, 0.0, 10.60, 0.0, 300.0, 3100.0),
    ("monthly", D(2024, 1, 31), 10.50, 11.20, 9.50, 9.60, 10.60, -1.00, -9.43, 450.0, 4600.0),
    ("monthly", D(2024, 4, 30), 9.70, 12.10, 9.70, 12.00, 9.60, 2.40, 25.00, 0.0, 0.0),
    ("quarterly", D(2023, 12, 31), 10.00, 10.80, 9.90, 10.60, 0.0, 10.60, 0.0, 300.0, 3100.0),
    ("quarterly", D(2024, 3, 31), 10.50, 11.20, 9.40, 9.60, 10.60, -1.00, -9.43, 500.0, 5080.0),
    ("quarterly", D(2024, 6, 30), 9.70, 12.10, 9.70, 12.00, 9.60, 2.40, 25.00, 0.0, 0.0),
    ("yearly", D(2023, 12, 31), 10.00, 10.80, 9.90, 10.60, 0.0, 10.60, 0.0, 300.0, 3100.0),
    ("yearly", D(2024, 12, 31), 10.50, 12.10, 9.40, 12.00, 10.60, 1.40, 13.21, 500.0, 5080.0),
]


@pytest.fixture
def daily(spark):
    rows = [("600001.SH", d, o, h, lo, c, 1.0, 2.0, 3.0, v, a) for d, o, h, lo, c, v, a in HISTORY]
    return spark.createDataFrame(rows, schemas.DAILY)


def test_rollups_match_hand_worked_bars(daily):
    out = br.build_bars(daily).filter(F.col("cycle") != "daily").collect()
    got = sorted((r["cycle"], r["trade_date"], *[r[m] for m in schemas.MEASURES]) for r in out)
    assert got == sorted(EXPECTED)


def test_daily_rows_pass_through_unchanged(daily):
    out = br.build_bars(daily).filter(F.col("cycle") == "daily").orderBy("trade_date").collect()
    assert len(out) == len(HISTORY)
    for r, (d, o, h, lo, c, v, a) in zip(out, HISTORY):
        assert (r["trade_date"], r["open"], r["high"], r["low"], r["close"], r["vol"], r["amount"]) == (
            d, o, h, lo, c, v, a)
        assert (r["pre_close"], r["change"], r["pct_chg"]) == (1.0, 2.0, 3.0)


def test_repeated_trading_day_fails(spark, daily):
    twice = daily.unionByName(daily.limit(1))
    with pytest.raises(Exception, match="repeated trading day"):
        br.build_bars(twice).collect()


def test_input_with_cycle_is_left_as_it_is(spark, daily):
    built = br.build_bars(daily)
    again = br.build_bars(built)
    assert sorted(again.collect()) == sorted(built.collect())


def test_partitioning_does_not_change_bars(daily):
    a = sorted(br.build_bars(daily).collect())
    b = sorted(br.build_bars(daily.repartition(7)).collect())
    assert a == b


@pytest.mark.parametrize("day,cycle,end", [
    (D(2024, 1, 19), "weekly", D(2024, 1, 19)),
    (D(2024, 1, 20), "weekly", D(2024, 1, 26)),
    (D(2024, 1, 21), "weekly", D(2024, 1, 26)),
    (D(2024, 2, 10), "monthly", D(2024, 2, 29)),
    (D(2023, 2, 10), "monthly", D(2023, 2, 28)),
    (D(2024, 5, 1), "quarterly", D(2024, 6, 30)),
    (D(2024, 12, 31), "quarterly", D(2024, 12, 31)),
    (D(2024, 7, 4), "yearly", D(2024, 12, 31)),
])
def test_period_end(spark, day, cycle, end):
    from barsmith.functions import period_end
    got = spark.createDataFrame([(day,)], "d date").select(period_end("d", cycle).alias("e")).first()["e"]
    assert got == end


def test_period_end_every_day_against_python(spark):
    from barsmith.functions import period_end
    days = spark.range(0, 3 * 366).select(F.date_add(F.lit(D(2023, 1, 1)), F.col("id").cast("int")).alias("d"))
    rows = days.select("d", *[period_end("d", c).alias(c) for c in schemas.PERIOD_CYCLES]).collect()
    for r in rows:
        d = r["d"]
        assert r["weekly"] == d + dt.timedelta(days=(4 - d.weekday()) % 7)
        nxt = D(d.year + (d.month == 12), d.month % 12 + 1, 1)
        assert r["monthly"] == nxt - dt.timedelta(days=1)
        qm = ((d.month - 1) // 3 + 1) * 3
        qn = D(d.year + (qm == 12), qm % 12 + 1, 1)
        assert r["quarterly"] == qn - dt.timedelta(days=1)
        assert r["yearly"] == D(d.year, 12, 31)


def test_rounding_is_half_even_on_the_scaled_value(spark):
    from barsmith.functions import round_half_even
    import numpy as np
    values = [0.125, 0.135, 2.675, -0.125, -0.0001, 1.005, 26.25, 15.75, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["r"] for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [float(np.round(v, 2)) + 0.0 for v in values]
    assert all(str(g) != "-0.0" for g in got)
