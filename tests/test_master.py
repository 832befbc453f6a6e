"""Security master screens and market values on small made-up feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.operators import master as ms


def _rows(spark, schema, rows):
    names = [f.name for f in schema.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def _fund(code, **kw):
    base = {"trade_date": "20261201", "ts_code": code, "area": "Shanghai", "industry": "bank", "name": "Alpha",
            "total_share": 1.0, "float_share": 1.0, "list_date": "20100104"}
    base.update(kw)
    return base


def _quote(code, close):
    return {"ts_code": code, "trade_date": "20261231", "open": close, "high": close, "low": close, "close": close,
            "file_name": "history_b000_20261231.csv"}


@pytest.fixture
def raw(spark):
    # Made-up symbols and names that exercise each screen.
    fund = [
        _fund("600001.SH", total_share=2.5, float_share=1.5),
        _fund("000002.SZ"),
        _fund("300003.SZ", industry=None),
        _fund("000004.SZ", name="best"),
        _fund("600005.SH", name="*ST甲"),
        _fund("600015.SH", name="BEST"),
        _fund("600006.SH", area=None),
        _fund("688008.SH"),
        _fund("430009.BJ"),
        _fund("600010.SH", name=None),
        _fund("600011.SH", name="ＳＴ乙"),
        _fund("600012.SH", name="st丙"),
    ]
    listing = [{"ts_code": c, "symbol": c[:6], "name": "L", "area": "x", "industry": "y", "fullname": "F"}
               for c in ["600001.SH", "300003.SZ", "600006.SH", "600007.SH"]]
    quotes = [_quote("600001.SH", 10.5), _quote("300003.SZ", 3.0),
              {**_quote("000002.SZ", 9.0), "trade_date": "20261230"}]
    empty = lambda schema: spark.createDataFrame([], schema)
    return ms.RawFeeds(_rows(spark, schemas.BASIC_HISTORY, fund), _rows(spark, schemas.STOCK_LISTING, listing),
                       empty(schemas.NAME_HISTORY), empty(schemas.NEW_LISTINGS), empty(schemas.COMPANY_PROFILE),
                       _rows(spark, schemas.QUOTE_HISTORY, quotes))


def test_screens_keep_exactly_the_tradable_symbols(raw):
    master = ms.build_security_master(raw)
    kept = sorted(r["ts_code"] for r in master.collect())
    assert kept == ["000002.SZ", "000004.SZ", "300003.SZ", "600001.SH", "600011.SH", "600012.SH"]


def test_market_values_round_half_even(raw):
    row = ms.build_security_master(raw).filter(F.col("ts_code") == "600001.SH").first()
    assert (row["close"], row["TMC"], row["CMV"]) == (10.5, 26.2, 15.8)
    assert row["fullname"] == "F" and row["name"] == "Alpha"


def test_no_quote_on_latest_day_gives_null_close(raw):
    row = ms.build_security_master(raw).filter(F.col("ts_code") == "000002.SZ").first()
    assert row["close"] is None and row["TMC"] is None and row["CMV"] is None


def test_null_industry_survives_and_listing_does_not_fill_it(raw):
    row = ms.build_security_master(raw).filter(F.col("ts_code") == "300003.SZ").first()
    assert row["industry"] is None


def test_screen_flags_agree_with_master(raw):
    flags = ms.universe_screen(raw)
    kept = sorted(r["ts_code"] for r in flags.filter("kept").collect())
    assert kept == sorted(r["ts_code"] for r in ms.build_security_master(raw).collect())
    assert flags.filter(F.col("ts_code") == "600007.SH").first()["area_ok"] is False


def test_two_different_rows_in_one_feed_fail(spark, raw):
    listing = raw.stock_listing.unionByName(
        raw.stock_listing.filter(F.col("ts_code") == "688008.SH").unionByName(
            _rows(spark, schemas.STOCK_LISTING, [{"ts_code": "600001.SH", "symbol": "600001", "name": "Other"}])))
    broken = ms.RawFeeds(raw.basic_history, listing, raw.name_history, raw.new_listings, raw.company_profile,
                         raw.quote_history)
    with pytest.raises(Exception, match="two different rows"):
        ms.build_security_master(broken).collect()


def test_exact_repeat_rows_count_once(spark, raw):
    doubled = ms.RawFeeds(raw.basic_history.unionByName(raw.basic_history),
                          raw.stock_listing.unionByName(raw.stock_listing), raw.name_history, raw.new_listings,
                          raw.company_profile, raw.quote_history.unionByName(raw.quote_history))
    assert sorted(ms.build_security_master(doubled).collect()) == sorted(ms.build_security_master(raw).collect())


def test_resolve_columns_numbers_later_copies(spark):
    a = spark.createDataFrame([("600001.SH", "A", "x")], "ts_code string, name string, area string")
    b = spark.createDataFrame([("600001.SH", "B", "y")], "ts_code string, name string, city string")
    c = spark.createDataFrame([("600001.SH", "C")], "ts_code string, name string")
    out = dict(ms.resolve_columns([("a", a), ("b", b), ("c", c)]))
    assert out["a"].columns == ["ts_code", "name", "area"]
    assert out["b"].columns == ["ts_code", "name_1", "city"]
    assert out["c"].columns == ["ts_code", "name_2"]


def test_conflicting_rows_fail_even_where_a_filter_would_drop_them(spark):
    from pyspark.sql import functions as F

    from barsmith.operators.master import align_feeds

    a = spark.createDataFrame([("1", 5)], "ts_code string, x int")
    b = spark.createDataFrame([("2", 1), ("2", 2)], "ts_code string, y int")
    aligned = align_feeds([("a", a), ("b", b)])
    with pytest.raises(Exception, match="two different rows"):
        aligned.filter(F.col("a").isNotNull() & F.col("b").isNotNull()).count()
    with pytest.raises(Exception, match="two different rows"):
        aligned.filter(F.col("b")["y"] > 5).select("ts_code").collect()
