"""Price adjustment, indicators, revisions and the quote archive on a few made-up quotes."""

from __future__ import annotations

import datetime as dt

import pytest

from barsmith import schemas
from barsmith.operators.quotes import quote_versions, repair_quotes
from barsmith.operators.research import adjusted_quotes, technical_indicators
from barsmith.plans.pipelines import archive_daily_quotes, read_quote_archive
from barsmith.sources import storage
from barsmith.sources.tables import read_parquet_table


def _day(n: int) -> dt.date:
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def _quote(day: str, close, file: str, high=11.0):
    return ("600001.SH", day, 10.0, high, 9.0, close, 10.0, 0.0, 0.0, 5.0, 50.0, file)


def test_prices_before_a_split_are_halved(spark):
    # Two for one on the third day: 20 becomes a restated close of 10.
    rows = [("A", _day(0), 18.0, 18.0), ("A", _day(1), 20.0, 18.0), ("A", _day(2), 11.0, 10.0), ("A", _day(3), None, 11.0),
            ("A", _day(4), 12.0, 11.0)]
    df = spark.createDataFrame(rows, "ts_code string, trade_date date, close double, pre_close double")
    factors = [r["factor"] for r in adjusted_quotes(df).orderBy("trade_date").collect()]
    assert factors == pytest.approx([0.5, 0.5, 1, 1, 1])


def test_indicators_follow_their_recurrence(spark):
    closes = [10 + (i * 7 % 5) - i / 10 for i in range(30)]
    rows = [("A", _day(i), "daily", c) for i, c in enumerate(closes)] + [("A", _day(40), "daily", None)]
    got = technical_indicators(spark.createDataFrame(rows, "ts_code string, trade_date date, cycle string, close double"))
    got = got.orderBy("trade_date").collect()

    def smooth(xs, n):
        out = [xs[0]]
        for x in xs[1:]:
            out.append(x * 2 / (n + 1) + out[-1] * (n - 1) / (n + 1))
        return out

    dif = [a - b for a, b in zip(smooth(closes, 12), smooth(closes, 26))]
    assert [r["dif"] for r in got] == pytest.approx(dif, abs=1e-9)
    assert [r["dea"] for r in got] == pytest.approx(smooth(dif, 9), abs=1e-9)
    assert [r["ma5"] for r in got[:4]] == [None] * 4 and got[4]["ma5"] == pytest.approx(sum(closes[:5]) / 5)
    assert all(r["ma60"] is None for r in got)


def test_a_late_file_with_an_older_date_makes_no_version(spark):
    files = ["history_b001_20240102.csv", "history_b001_20240103.csv", "history_b001_20240104.csv"]
    raw = spark.createDataFrame([_quote("20240102", c, f) for c, f in zip([10.0, 10.2, 10.4], files)],
                                schemas.QUOTE_HISTORY)
    at = dt.datetime(2024, 1, 5)
    landings = spark.createDataFrame([(files[1], at + dt.timedelta(days=2)), (files[2], at)], schemas.EXTRACT_LANDINGS)
    got = quote_versions(raw, landings).collect()
    assert sorted((r["close"], r["known_from"], r["known_to"]) for r in got) == [(10.0, None, at), (10.4, at, None)]


def test_repair_takes_the_newest_sound_delivery(spark):
    old, new = "history_b001_20240102.csv", "history_b001_20240103.csv"
    raw = spark.createDataFrame([
        _quote("20240101", 10.0, old), _quote("20240101", 10.5, new),
        _quote("20240102", 10.0, old), _quote("20240102", None, new),
        _quote("20240103", None, old), _quote("20240103", 10.5, new, high=1.0)], schemas.QUOTE_HISTORY)
    got = {r["trade_date"].day: (r["status"], r["file_name"]) for r in repair_quotes(raw).collect()}
    assert got == {1: ("current", new), 2: ("repaired", old), 3: ("refetch", new)}


def test_archive_replaces_only_corrected_days(spark):
    root = storage.new_run_dir(spark, "archive_test")

    def quotes(*rows):
        return spark.createDataFrame([("600001.SH", _day(d), *[c] * 9) for d, c in rows], schemas.DAILY)

    assert archive_daily_quotes(spark, quotes((0, 1.0), (1, None)), root) == ["20240101", "20240102"]
    assert archive_daily_quotes(spark, quotes((0, 1.0), (1, None)), root) == []
    assert archive_daily_quotes(spark, quotes((0, 1.0), (1, 2.0), (2, 3.0)), root) == ["20240102", "20240103"]
    back = read_quote_archive(spark, root).orderBy("snapshot").collect()
    assert [(r["snapshot"], r["close"]) for r in back] == [("20240101", 1.0), ("20240102", 2.0), ("20240103", 3.0)]
