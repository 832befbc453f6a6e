"""The security master: six feeds aligned on the symbol and screened to a tradable universe.

Alignment is one union of the feeds followed by one aggregate per symbol, not a
chain of five full outer joins: the joins would re-shuffle the growing wide
table after every step, while the aggregate shuffles each feed row once, with a
partial aggregate first. The same aggregate takes the least and the greatest
row of every feed per symbol; when they differ, a symbol has two different rows
in one feed and the job fails. Screens run on the checked key, so Catalyst
cannot push them below that check.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schemas
from barsmith.functions import exact_sum, round_half_even, starts_with_any, try_parse_date
from barsmith.operators import feeds as fd

# Board screen: main boards of Shanghai and Shenzhen, without the science board.
BOARD_PREFIXES = ("6", "3", "0")
BOARD_EXCLUDED = ("68",)
# Risk-warning marker in a security name, matched as ASCII and case-sensitively.
RISK_MARKER = "ST"

# Where each master column comes from.
MASTER_SOURCES = {
    "fundamentals": ["name", "industry", "area", "list_date", "total_assets", "liquid_assets", "bvps", "pb",
                     "undp", "profit_yoy", "holder_num"],
    "listing": ["fullname", "act_name", "act_ent_type"],
    "name_changes": ["ann_date", "change_reason"],
    "ipos": ["ipo_date"],
    "company": ["city", "chairman", "manager", "business_scope", "employees", "introduction", "main_business"],
    "quotes": ["close"],
}
MASTER_DATES = ("list_date", "ipo_date", "ann_date")


@dataclass
class RawFeeds:
    """The six landed feed tables behind the master."""

    basic_history: DataFrame
    stock_listing: DataFrame
    name_history: DataFrame
    new_listings: DataFrame
    company_profile: DataFrame
    quote_history: DataFrame


def master_feeds(raw: RawFeeds) -> list[tuple[str, DataFrame]]:
    """Each feed as the master takes it, in join order (fundamentals, listing,
    name changes, IPOs, company, quotes); on a shared column name the earlier
    feed is the one ``MASTER_SOURCES`` reads.

    The listing, IPO and company feeds are not de-duplicated here: alignment
    compares each symbol's least and greatest row, so exact repeats already
    count once there, and a separate ``distinct`` would only add a shuffle.
    """
    return [
        ("fundamentals", fd.latest_fundamentals(raw.basic_history)),
        ("listing", fd.exclude_prefixes(raw.stock_listing, fd.LISTING_EXCLUDED)),
        ("name_changes", fd.latest_name_change(raw.name_history)),
        ("ipos", fd.exclude_prefixes(raw.new_listings, fd.IPO_EXCLUDED)),
        ("company", fd.exclude_prefixes(raw.company_profile, fd.COMPANY_EXCLUDED)),
        ("quotes", fd.latest_quotes_from_extracts(raw.quote_history)),
    ]


def align_feeds(feeds: Sequence[tuple[str, DataFrame]], key: str = "ts_code") -> DataFrame:
    """One row per key found in any feed, with each feed's row as a struct column (NULL if absent).

    A key with two different rows left in one feed fails the job.
    """
    row_types = {name: T.StructType([f for f in df.schema.fields if f.name != key]) for name, df in feeds}
    parts = []
    for name, df in feeds:
        cols = [F.col(key)]
        for other, _ in feeds:
            if other == name:
                cols.append(F.struct(*[F.col(f.name) for f in row_types[name].fields]).alias(other))
            else:
                cols.append(F.lit(None).cast(row_types[other]).alias(other))
        parts.append(df.select(*cols))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    aggs = []
    for name, _ in feeds:
        aggs += [F.min(name).alias(f"_least_{name}"), F.max(name).alias(name)]
    grouped = stacked.groupBy(key).agg(*aggs)
    conflict = None
    for name, _ in feeds:
        differs = ~F.col(f"_least_{name}").eqNullSafe(F.col(name))
        test = F.when(differs, F.lit(f"{name}: ")).otherwise(F.lit(""))
        conflict = test if conflict is None else F.concat(conflict, test)
    error = F.raise_error(F.concat(F.lit("two different rows in one feed for "), F.col(key), F.lit(" in "), conflict))
    # Every column carries the check, so no filter on one of them can pass a conflict by.
    return grouped.select(*[F.when(conflict != "", error).otherwise(F.col(c)).alias(c) for c in [key, *[n for n, _ in feeds]]])


def resolve_columns(feeds: Sequence[tuple[str, DataFrame]], key: str = "ts_code") -> list[tuple[str, DataFrame]]:
    """Renames shared column names so a flat join of the feeds is unambiguous.

    The first feed keeps a name; its copy in the n-th later feed that repeats it
    becomes ``name_n``. The key keeps its name everywhere.
    """
    seen: dict[str, int] = {}
    out = []
    for name, df in feeds:
        renames = {}
        for c in df.columns:
            if c == key:
                continue
            if c in seen:
                seen[c] += 1
                renames[c] = f"{c}_{seen[c]}"
            else:
                seen[c] = 0
        out.append((name, df.withColumnsRenamed(renames) if renames else df))
    return out


def board_ok(code: str | Column = "ts_code") -> Column:
    return starts_with_any(code, BOARD_PREFIXES) & ~starts_with_any(code, BOARD_EXCLUDED)


def name_ok(name: Column) -> Column:
    """A name passes when it is not NULL and holds no ASCII 'ST' (so 'st' and full-width pass)."""
    return F.coalesce(~name.contains(RISK_MARKER), F.lit(False))


def screen_flags(aligned: DataFrame) -> DataFrame:
    """Which master screens each aligned symbol passes, and whether it is kept."""
    f = F.col("fundamentals")
    return aligned.select(
        "ts_code",
        F.coalesce(board_ok(), F.lit(False)).alias("board_ok"),
        f["area"].isNotNull().alias("area_ok"),
        name_ok(f["name"]).alias("name_ok"),
    ).withColumn("kept", F.col("board_ok") & F.col("area_ok") & F.col("name_ok"))


def market_values(total_share: Column, float_share: Column, close: Column) -> tuple[Column, Column]:
    """Total and circulating market value, to one place; NULL if a factor is NULL."""
    return round_half_even(total_share * close, 1), round_half_even(float_share * close, 1)


def master_from_aligned(aligned: DataFrame) -> DataFrame:
    """Derives market values, applies the screens and conforms to the 28-column master."""
    cols = {"ts_code": F.col("ts_code")}
    for feed, names in MASTER_SOURCES.items():
        for c in names:
            cols[c] = F.col(feed)[c]
    for c in MASTER_DATES:
        cols[c] = try_parse_date(cols[c])
    f = F.col("fundamentals")
    tmc, cmv = market_values(f["total_share"], f["float_share"], cols["close"])
    cols["TMC"], cols["CMV"] = tmc, cmv
    keep = board_ok() & f["area"].isNotNull() & name_ok(f["name"])
    return aligned.filter(keep).select(
        *[cols[fl.name].cast(fl.dataType).alias(fl.name) for fl in schemas.SECURITY_MASTER.fields])


def build_security_master(raw: RawFeeds) -> DataFrame:
    """Six raw feeds to the screened 28-column security master, one row per tradable symbol."""
    return master_from_aligned(align_feeds(master_feeds(raw)))


def cut_feeds_as_of(raw: RawFeeds, as_of: str) -> RawFeeds:
    """The feeds as they stood on ``as_of`` (``yyyyMMdd``), for a point-in-time master.

    Drops fundamentals snapshots dated later, name changes announced later (an
    unknown announcement date stays) and quote extracts dated later. Listing,
    company and IPO feeds carry no history and are used whole.
    """
    from barsmith.functions import extract_date_text
    return RawFeeds(
        basic_history=raw.basic_history.filter(F.col("trade_date") <= as_of),
        stock_listing=raw.stock_listing,
        name_history=raw.name_history.filter(F.col("ann_date").isNull() | (F.col("ann_date") <= as_of)),
        new_listings=raw.new_listings,
        company_profile=raw.company_profile,
        quote_history=raw.quote_history.filter(extract_date_text("file_name") <= as_of),
    )


def master_as_of(raw: RawFeeds, as_of: str) -> DataFrame:
    """The security master as the feeds stood on a past date, for survivorship-free research."""
    return build_security_master(cut_feeds_as_of(raw, as_of))


def universe_screen(raw: RawFeeds) -> DataFrame:
    """For every aligned symbol, the screens it passes and whether the master keeps it."""
    return screen_flags(align_feeds(master_feeds(raw)))


# Feed tables in the order their coverage flags are listed.
COVERAGE_FLAGS = [
    ("basic_history", "in_fundamentals"),
    ("stock_listing", "in_listing"),
    ("name_history", "in_name_changes"),
    ("new_listings", "in_ipos"),
    ("company_profile", "in_company"),
    ("quote_history", "in_quotes"),
]


def feed_coverage(raw: RawFeeds) -> DataFrame:
    """For every code in any raw feed, which feeds carry it; no prefix filter applies."""
    parts = []
    for table, flag in COVERAGE_FLAGS:
        df = getattr(raw, table)
        parts.append(df.select("ts_code", *[F.lit(f == flag).alias(f) for _, f in COVERAGE_FLAGS]))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return (stacked.filter(F.col("ts_code").isNotNull()).groupBy("ts_code")
            .agg(*[F.bool_or(f).alias(f) for _, f in COVERAGE_FLAGS]))


# Attributes both the listing feed and the fundamentals carry; the fundamentals win.
SHARED_ATTRIBUTES = ["name", "industry", "area", "list_date"]


def feed_conflicts(raw: RawFeeds) -> DataFrame:
    """Shared attributes where the listing disagrees with the winning fundamentals.

    NULL against a value differs; NULL against NULL does not. A symbol with two
    different listing rows fails the job.
    """
    aligned = align_feeds([("fundamentals", fd.latest_fundamentals(raw.basic_history)),
                           ("listing", fd.exclude_prefixes(raw.stock_listing, fd.LISTING_EXCLUDED))])
    both = aligned.filter(F.col("fundamentals").isNotNull() & F.col("listing").isNotNull())
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col("fundamentals")[c].cast("string").alias("fundamentals_value"),
                               F.col("listing")[c].cast("string").alias("listing_value"))
                      for c in SHARED_ATTRIBUTES])
    return (both.select("ts_code", F.inline(pairs))
            .filter(~F.col("fundamentals_value").eqNullSafe(F.col("listing_value"))))


def risk_flagged_symbols(basic: DataFrame) -> DataFrame:
    """Symbols whose latest fundamentals name carries a risk warning ('ST' or '*ST')."""
    latest = fd.latest_fundamentals(basic)
    return (latest.filter(F.col("name").contains(RISK_MARKER))
            .select("ts_code", "name", "trade_date",
                    F.when(F.col("name").contains("*" + RISK_MARKER), F.lit("*ST")).otherwise(F.lit("ST"))
                    .alias("flag")))


def market_caps(basic: DataFrame, quotes_raw: DataFrame) -> DataFrame:
    """Total and circulating market value from the latest share counts and the latest close."""
    latest = fd.latest_fundamentals(basic).select("ts_code", "total_share", "float_share")
    close = fd.latest_quotes_from_extracts(quotes_raw).select("ts_code", "close")
    joined = latest.join(close, "ts_code", "left")
    tmc, cmv = market_values(F.col("total_share"), F.col("float_share"), F.col("close"))
    return joined.select("ts_code", "close", "total_share", "float_share", tmc.alias("TMC"), cmv.alias("CMV"))


def industry_cap_summary(master: DataFrame) -> DataFrame:
    """Per industry of the master (NULL its own group): symbols, priced symbols, total values."""
    return (master.groupBy("industry")
            .agg(F.count(F.lit(1)).alias("symbols"),
                 F.count("close").alias("priced"),
                 exact_sum("TMC").alias("total_TMC"),
                 exact_sum("CMV").alias("total_CMV")))


# DuckDB statements over the raw tables that state what the master queries return.

def _master_ctes(basic: str = "basic_history", names: str = "name_history", quotes: str = "quote_history") -> str:
    from barsmith.operators.feeds import (
        COMPANY_FEED_SQL,
        IPO_FEED_SQL,
        LATEST_FUNDAMENTALS_SQL,
        LATEST_NAME_CHANGE_SQL,
        LATEST_QUOTES_BODY,
        LISTING_FEED_SQL,
    )
    from barsmith.operators.quotes import RESOLVED_QUOTES_CTE
    return f"""
{RESOLVED_QUOTES_CTE.replace('FROM quote_history', f'FROM {quotes}')},
f AS ({LATEST_FUNDAMENTALS_SQL.replace('FROM basic_history', f'FROM {basic}')}),
l AS ({LISTING_FEED_SQL}),
n AS ({LATEST_NAME_CHANGE_SQL.replace('FROM name_history', f'FROM {names}')}),
i AS ({IPO_FEED_SQL}),
c AS ({COMPANY_FEED_SQL}),
q AS ({LATEST_QUOTES_BODY}),
codes AS (SELECT ts_code FROM f UNION SELECT ts_code FROM l UNION SELECT ts_code FROM n
          UNION SELECT ts_code FROM i UNION SELECT ts_code FROM c UNION SELECT ts_code FROM q),
aligned AS (
  SELECT codes.ts_code, f.name, f.industry, f.area, f.list_date, f.total_assets, f.liquid_assets, f.bvps, f.pb,
         f.undp, f.profit_yoy, f.holder_num, f.total_share, f.float_share, l.fullname, l.act_name,
         l.act_ent_type, n.ann_date, n.change_reason, i.ipo_date, c.city, c.chairman, c.manager,
         c.business_scope, c.employees, c.introduction, c.main_business, q.close
  FROM codes LEFT JOIN f USING (ts_code) LEFT JOIN l USING (ts_code) LEFT JOIN n USING (ts_code)
       LEFT JOIN i USING (ts_code) LEFT JOIN c USING (ts_code) LEFT JOIN q USING (ts_code))
"""


_MASTER_SELECT = """
SELECT ts_code, name, industry, fullname, area, city, close,
       round_even(total_share * close * 10, 0) / 10 + 0 AS TMC,
       round_even(float_share * close * 10, 0) / 10 + 0 AS CMV,
       try_strptime(list_date, '%Y%m%d')::DATE AS list_date,
       try_strptime(ipo_date, '%Y%m%d')::DATE AS ipo_date,
       try_strptime(ann_date, '%Y%m%d')::DATE AS ann_date,
       change_reason, act_name, act_ent_type, chairman, manager, business_scope, employees, introduction,
       main_business, total_assets, liquid_assets, bvps, pb, undp, profit_yoy, holder_num
FROM aligned
WHERE (starts_with(ts_code, '6') OR starts_with(ts_code, '3') OR starts_with(ts_code, '0'))
  AND NOT starts_with(ts_code, '68') AND area IS NOT NULL AND name IS NOT NULL AND NOT contains(name, 'ST')
"""


def master_sql(basic: str = "basic_history", names: str = "name_history", quotes: str = "quote_history") -> str:
    return f"WITH {_master_ctes(basic, names, quotes)} {_MASTER_SELECT}"


BUILD_SECURITY_MASTER_SQL = master_sql()

# The point-in-time cut of the master-as-of query, as DuckDB views of the raw tables.
MASTER_AS_OF_DATE = "20221230"


def master_as_of_sql(as_of: str) -> str:
    return (f"WITH basic_cut AS (SELECT * FROM basic_history WHERE trade_date <= '{as_of}'), "
            f"names_cut AS (SELECT * FROM name_history WHERE ann_date IS NULL OR ann_date <= '{as_of}'), "
            f"quotes_cut AS (SELECT * FROM quote_history "
            f"WHERE regexp_extract(file_name, '(\\d{{8}})\\.csv$', 1) <= '{as_of}'), "
            + _master_ctes("basic_cut", "names_cut", "quotes_cut") + _MASTER_SELECT)


MASTER_AS_OF_SQL = master_as_of_sql(MASTER_AS_OF_DATE)

UNIVERSE_SCREEN_SQL = f"""
WITH {_master_ctes()}
SELECT ts_code, board_ok, area_ok, name_ok, board_ok AND area_ok AND name_ok AS kept FROM (
  SELECT ts_code,
         coalesce((starts_with(ts_code, '6') OR starts_with(ts_code, '3') OR starts_with(ts_code, '0'))
                  AND NOT starts_with(ts_code, '68'), false) AS board_ok,
         area IS NOT NULL AS area_ok,
         coalesce(NOT contains(name, 'ST'), false) AS name_ok
  FROM aligned)
"""

FEED_COVERAGE_SQL = """
WITH codes AS (
  SELECT ts_code, 1 AS f FROM basic_history UNION ALL SELECT ts_code, 2 FROM stock_listing
  UNION ALL SELECT ts_code, 3 FROM name_history UNION ALL SELECT ts_code, 4 FROM new_listings
  UNION ALL SELECT ts_code, 5 FROM company_profile UNION ALL SELECT ts_code, 6 FROM quote_history)
SELECT ts_code, bool_or(f = 1) AS in_fundamentals, bool_or(f = 2) AS in_listing,
       bool_or(f = 3) AS in_name_changes, bool_or(f = 4) AS in_ipos, bool_or(f = 5) AS in_company,
       bool_or(f = 6) AS in_quotes
FROM codes WHERE ts_code IS NOT NULL GROUP BY ts_code
"""


def _feed_conflicts_sql() -> str:
    from barsmith.operators.feeds import LATEST_FUNDAMENTALS_SQL, LISTING_FEED_SQL
    pairs = " UNION ALL ".join(
        f"SELECT f.ts_code, '{c}' AS column_name, CAST(f.{c} AS VARCHAR) AS fundamentals_value, "
        f"CAST(l.{c} AS VARCHAR) AS listing_value FROM f JOIN l USING (ts_code) "
        f"WHERE f.{c} IS DISTINCT FROM l.{c}" for c in SHARED_ATTRIBUTES)
    return f"WITH f AS ({LATEST_FUNDAMENTALS_SQL}), l AS ({LISTING_FEED_SQL}) {pairs}"


FEED_CONFLICTS_SQL = _feed_conflicts_sql()


def _risk_flagged_sql() -> str:
    from barsmith.operators.feeds import LATEST_FUNDAMENTALS_SQL
    return f"""
SELECT ts_code, name, trade_date, CASE WHEN contains(name, '*ST') THEN '*ST' ELSE 'ST' END AS flag
FROM ({LATEST_FUNDAMENTALS_SQL}) WHERE contains(name, 'ST')
"""


RISK_FLAGGED_SYMBOLS_SQL = _risk_flagged_sql()


def _market_caps_sql() -> str:
    from barsmith.operators.feeds import LATEST_FUNDAMENTALS_SQL, LATEST_QUOTES_BODY
    from barsmith.operators.quotes import RESOLVED_QUOTES_CTE
    return f"""
WITH {RESOLVED_QUOTES_CTE}, f AS ({LATEST_FUNDAMENTALS_SQL}), q AS ({LATEST_QUOTES_BODY})
SELECT f.ts_code, q.close, f.total_share, f.float_share,
       round_even(f.total_share * q.close * 10, 0) / 10 + 0 AS TMC,
       round_even(f.float_share * q.close * 10, 0) / 10 + 0 AS CMV
FROM f LEFT JOIN q USING (ts_code)
"""


MARKET_CAPS_SQL = _market_caps_sql()

INDUSTRY_CAP_SUMMARY_SQL = f"""
WITH master AS ({BUILD_SECURITY_MASTER_SQL})
SELECT industry, count(*) AS symbols, count(close) AS priced,
       CAST(sum(CAST(TMC AS DECIMAL(28,6))) AS DOUBLE) AS total_TMC,
       CAST(sum(CAST(CMV AS DECIMAL(28,6))) AS DOUBLE) AS total_CMV
FROM master GROUP BY industry
"""
