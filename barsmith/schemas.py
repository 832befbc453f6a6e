"""Declared schemas of the vendor feeds and of the two products.

Every feed is read with one of these schemas and never with inference: inference
would turn the symbol ``000001`` into the number ``1`` and guess date columns.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "ts_code"

# The nine measures of a daily or period bar, in table order.
MEASURES = ["open", "high", "low", "close", "pre_close", "change", "pct_chg", "vol", "amount"]

# Bar cycles in the order the bar table lists them.
CYCLES = ["daily", "weekly", "monthly", "quarterly", "yearly"]
PERIOD_CYCLES = CYCLES[1:]

BAR_KEY = ["ts_code", "trade_date", "cycle"]


_TYPES = {"STRING": T.StringType(), "DOUBLE": T.DoubleType(), "BIGINT": T.LongType(), "DATE": T.DateType()}


def _fields(spec: str) -> T.StructType:
    """A struct from ``name TYPE, ...`` pairs; all fields nullable."""
    pairs = [item.split() for item in spec.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in pairs])


QUOTE_HISTORY = _fields(
    "ts_code STRING, trade_date STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "pre_close DOUBLE, change DOUBLE, pct_chg DOUBLE, vol DOUBLE, amount DOUBLE, file_name STRING"
)

STOCK_LISTING = _fields(
    "ts_code STRING, symbol STRING, name STRING, area STRING, industry STRING, market STRING, "
    "list_date STRING, act_name STRING, act_ent_type STRING, fullname STRING, enname STRING, "
    "exchange STRING, is_hs STRING"
)

COMPANY_PROFILE = _fields(
    "ts_code STRING, chairman STRING, manager STRING, reg_capital DOUBLE, province STRING, city STRING, "
    "website STRING, email STRING, business_scope STRING, employees BIGINT, introduction STRING, "
    "setup_date STRING, main_business STRING"
)

NAME_HISTORY = _fields(
    "ts_code STRING, name STRING, start_date STRING, end_date STRING, ann_date STRING, change_reason STRING"
)

NEW_LISTINGS = _fields(
    "ts_code STRING, sub_code STRING, name STRING, ipo_date STRING, issue_date STRING, amount DOUBLE, "
    "market_amount DOUBLE, price DOUBLE, pe DOUBLE, limit_amount DOUBLE, funds DOUBLE, ballot DOUBLE"
)

BASIC_HISTORY = _fields(
    "trade_date STRING, ts_code STRING, industry STRING, area STRING, pe DOUBLE, float_share DOUBLE, "
    "total_share DOUBLE, total_assets DOUBLE, liquid_assets DOUBLE, fixed_assets DOUBLE, reserved DOUBLE, "
    "eps DOUBLE, bvps DOUBLE, pb DOUBLE, list_date STRING, undp DOUBLE, per_undp DOUBLE, rev_yoy DOUBLE, "
    "profit_yoy DOUBLE, gpr DOUBLE, npr DOUBLE, holder_num BIGINT, name STRING"
)

BARS = _fields(
    "ts_code STRING, trade_date DATE, cycle STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "pre_close DOUBLE, change DOUBLE, pct_chg DOUBLE, vol DOUBLE, amount DOUBLE"
)

# Daily rows after delivery resolution: one row per symbol and trading day.
RESOLVED_QUOTES = _fields(
    "ts_code STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "pre_close DOUBLE, change DOUBLE, pct_chg DOUBLE, vol DOUBLE, amount DOUBLE, file_name STRING"
)

DAILY = _fields(
    "ts_code STRING, trade_date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "pre_close DOUBLE, change DOUBLE, pct_chg DOUBLE, vol DOUBLE, amount DOUBLE"
)

# Daily rows in the archive of one snapshot per trading day, named yyyyMMdd.
ARCHIVED_QUOTES = T.StructType([*DAILY.fields, T.StructField("snapshot", T.StringType())])

SECURITY_MASTER = _fields(
    "ts_code STRING, name STRING, industry STRING, fullname STRING, area STRING, city STRING, "
    "close DOUBLE, TMC DOUBLE, CMV DOUBLE, list_date DATE, ipo_date DATE, ann_date DATE, "
    "change_reason STRING, act_name STRING, act_ent_type STRING, chairman STRING, manager STRING, "
    "business_scope STRING, employees BIGINT, introduction STRING, main_business STRING, "
    "total_assets DOUBLE, liquid_assets DOUBLE, bvps DOUBLE, pb DOUBLE, undp DOUBLE, "
    "profit_yoy DOUBLE, holder_num BIGINT"
)

# When each extract file reached the landing area.
EXTRACT_LANDINGS = T.StructType([T.StructField("file_name", T.StringType()),
                                 T.StructField("landed_at", T.TimestampNTZType())])

# Landed pages of the feeds that are fetched page by page. An item has the fields of all three, NULL where not its own.
PAGED_FEEDS = {"company": COMPANY_PROFILE, "name_changes": NAME_HISTORY, "new_listings": NEW_LISTINGS}
PAGED_ITEM = T.StructType(list({f.name: f for schema in PAGED_FEEDS.values() for f in schema.fields}.values()))
FEED_PAGES = T.StructType([
    *_fields("page_file STRING, feed STRING, batch STRING, page_limit BIGINT, page_offset BIGINT").fields,
    T.StructField("items", T.ArrayType(PAGED_ITEM))])

# Landed quote rows set aside with the names of the rules they break.
QUARANTINE = T.StructType(list(QUOTE_HISTORY.fields) + [T.StructField("reasons", T.ArrayType(T.StringType()))])

# One row per landed extract file.
EXTRACT_INVENTORY = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("extract_date", T.DateType()),
    T.StructField("rows", T.LongType()), T.StructField("symbols", T.LongType()),
    T.StructField("first_trade_date", T.DateType()), T.StructField("last_trade_date", T.DateType()),
])

# Raw feed tables by their landed name.
FEEDS = {
    "quote_history": QUOTE_HISTORY,
    "stock_listing": STOCK_LISTING,
    "company_profile": COMPANY_PROFILE,
    "name_history": NAME_HISTORY,
    "new_listings": NEW_LISTINGS,
    "basic_history": BASIC_HISTORY,
    "stored_bars": BARS,
    "extract_landings": EXTRACT_LANDINGS,
    "feed_pages": FEED_PAGES,
}
