"""Quote extracts: strict parsing, resolution order, validation reasons, latest extract."""

from __future__ import annotations

import datetime as dt

import pytest

from barsmith import schemas
from barsmith.operators import quotes as qt


def raw_rows(spark, rows):
    # Made-up extract rows: (code, day, open, high, low, close, vol, file).
    full = [(c, d, o, h, lo, cl, 1.0, 0.0, 0.0, v, 1.0, f) for c, d, o, h, lo, cl, v, f in rows]
    return spark.createDataFrame(full, schemas.QUOTE_HISTORY)


def test_unparseable_trade_date_fails(spark):
    df = raw_rows(spark, [("600001.SH", "20230230", 1.0, 1.0, 1.0, 1.0, 1.0, "history_b000_20230301.csv")])
    with pytest.raises(Exception, match="unparseable trade_date"):
        qt.parse_quote_extracts(df).collect()


def test_unparseable_file_name_fails(spark):
    df = raw_rows(spark, [("600001.SH", "20230228", 1.0, 1.0, 1.0, 1.0, 1.0, "history_b000_2023031.csv")])
    with pytest.raises(Exception, match="unparseable extract date"):
        qt.parse_quote_extracts(df).collect()


def test_resolution_prefers_latest_extract_then_greatest_file(spark):
    df = raw_rows(spark, [
        ("600001.SH", "20230228", 1.0, 2.0, 0.5, 1.5, 10.0, "history_b001_20230301.csv"),
        ("600001.SH", "20230228", 1.1, 2.0, 0.5, None, 11.0, "history_b000_20230302.csv"),
        ("600001.SH", "20230228", 1.2, 2.0, 0.5, 1.7, 12.0, "history_b002_20230302.csv"),
        ("600001.SH", "20230228", 1.2, 2.0, 0.5, 1.7, 12.0, "history_b002_20230302.csv"),
        ("600001.SH", "20230227", 1.3, 2.0, 0.5, None, None, "history_b000_20230302.csv"),
    ])
    got = {r["trade_date"]: r for r in qt.resolve_quote_deliveries(df).collect()}
    assert got[dt.date(2023, 2, 28)]["file_name"] == "history_b002_20230302.csv"
    assert got[dt.date(2023, 2, 28)]["open"] == 1.2
    assert got[dt.date(2023, 2, 27)]["close"] is None and got[dt.date(2023, 2, 27)]["vol"] is None
    assert len(got) == 2


def test_validation_reasons_in_rule_order(spark):
    df = raw_rows(spark, [
        ("600001.SH", "20230228", 1.0, 2.0, 0.5, 1.5, 10.0, "f_20230301.csv"),
        ("600002.SH", "2023-02-28", None, 0.4, 0.5, 3.0, -1.0, "f_20230301.csv"),
        ("600003.SH", "20230228", 1.0, None, 0.5, 1.5, 1.0, "f_20230301.csv"),
    ])
    passing, failing = qt.validate_quotes(df)
    assert [r["ts_code"] for r in passing.collect()] == ["600001.SH"]
    reasons = {r["ts_code"]: list(r["reasons"]) for r in failing.collect()}
    assert reasons["600002.SH"] == ["bad_date", "missing_price", "high_below_low", "outside_range", "negative"]
    assert reasons["600003.SH"] == ["missing_price"]


def test_latest_extract_keeps_every_file_of_the_latest_date(spark):
    df = raw_rows(spark, [
        ("600001.SH", "20230228", 1.0, 2.0, 0.5, 1.5, 10.0, "history_b000_20230302.csv"),
        ("600001.SH", "20230228", 1.0, 2.0, 0.5, 1.5, 10.0, "history_b000_20230302.csv"),
        ("600002.SH", "20230228", 1.0, 2.0, 0.5, 1.5, 10.0, "history_b001_20230302.csv"),
        ("600003.SH", "20230228", 1.0, 2.0, 0.5, 1.5, 10.0, "history_b001_20230301.csv"),
    ])
    assert sorted(r["ts_code"] for r in qt.latest_quote_extract(df).collect()) == [
        "600001.SH", "600001.SH", "600002.SH"]


def test_latest_extract_of_nothing_fails(spark):
    with pytest.raises(Exception, match="no quote extract"):
        qt.latest_quote_extract(spark.createDataFrame([], schemas.QUOTE_HISTORY)).collect()
