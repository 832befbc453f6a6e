"""The six vendor feeds, each reduced to what the security master takes from it.

Every feed drops exact repeat rows (paging repeats) and its own code prefixes.
The versioned feeds keep one row per symbol: the latest snapshot or name change,
with a total order on the remaining columns so that ties resolve the same way on
every run. ``row_number() = 1`` plans as a window group limit, which keeps the
best row per symbol in each map task before the shuffle; a symbol with a huge
number of rows therefore does not land whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import starts_with_any
from barsmith.operators.quotes import resolve_quote_deliveries

# Code prefixes each feed excludes.
QUOTE_EXCLUDED = ("8", "9")
COMPANY_EXCLUDED = ("8",)
NAME_CHANGE_EXCLUDED = ("T", "A", "9", "8", "7")
IPO_EXCLUDED = ("8", "9")
LISTING_EXCLUDED = ("8",)
FUNDAMENTALS_EXCLUDED = ("8",)


def exclude_prefixes(df: DataFrame, prefixes: Iterable[str], col: str = "ts_code") -> DataFrame:
    """Drops rows whose code starts with any prefix; a NULL code is dropped too."""
    return df.filter(~starts_with_any(col, prefixes))


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Counts identical rows once. The partial aggregate removes copies before the shuffle."""
    return df.distinct()


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps the first row of each key under ``order``."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def dedupe_keep_last(df: DataFrame, key: str | Sequence[str], position: str | Sequence[str]) -> DataFrame:
    """Keeps each key's last row by explicit position columns, the first of them weighing most; NULL comes first."""
    position = [position] if isinstance(position, str) else position
    return latest_per_key(df, key, [F.desc_nulls_last(c) for c in position])


def _rest_ascending(df: DataFrame, skip: Iterable[str]) -> list[Column]:
    skip = set(skip)
    return [F.asc_nulls_last(c) for c in df.columns if c not in skip]


def listing_feed(listing: DataFrame) -> DataFrame:
    """Listing rows with paging repeats removed and code 8 excluded."""
    return exclude_prefixes(drop_exact_repeats(listing), LISTING_EXCLUDED)


def company_feed(company: DataFrame) -> DataFrame:
    """Company rows with paging repeats removed and code 8 excluded; text kept byte for byte."""
    return exclude_prefixes(drop_exact_repeats(company), COMPANY_EXCLUDED)


def ipo_feed(ipos: DataFrame) -> DataFrame:
    """New listings with paging repeats removed and codes 8 and 9 excluded; pending issues kept."""
    return exclude_prefixes(drop_exact_repeats(ipos), IPO_EXCLUDED)


def latest_fundamentals(basic: DataFrame) -> DataFrame:
    """Each symbol's latest snapshot; ties on the date go to the row least in the other columns."""
    kept = exclude_prefixes(basic, FUNDAMENTALS_EXCLUDED)
    order = [F.desc_nulls_last("trade_date")] + _rest_ascending(kept, ["ts_code", "trade_date"])
    return latest_per_key(kept, "ts_code", order)


def latest_name_change(names: DataFrame) -> DataFrame:
    """Each symbol's most recent name change by announcement date; NULL dates only as a last resort."""
    kept = exclude_prefixes(names, NAME_CHANGE_EXCLUDED)
    order = [F.desc_nulls_last("ann_date")] + [F.asc_nulls_last(c) for c in
                                               ("name", "start_date", "end_date", "change_reason")]
    return latest_per_key(kept, "ts_code", order)


# Where each column of the company directory comes from.
DIRECTORY_COLUMNS = {
    "name_changes": ["name", "ann_date", "change_reason"],
    "company": ["chairman", "manager", "city", "business_scope", "employees", "introduction", "main_business"],
    "new_listings": ["ipo_date", "price"],
}
DIRECTORY_EXCLUDED = {"company": COMPANY_EXCLUDED, "new_listings": IPO_EXCLUDED, "name_changes": NAME_CHANGE_EXCLUDED}


def company_directory(collected: DataFrame) -> DataFrame:
    """One current profile per symbol from the rows of all paged fetches.

    Each feed gives its last delivered row, by batch and position; of name changes
    the latest announced, and the last delivered only among equals. A feed's values
    come from that row unchanged. One window serves all feeds, since only name
    changes carry an announcement date.
    """
    excluded = F.lit(False)
    for feed, prefixes in DIRECTORY_EXCLUDED.items():
        excluded = excluded | ((F.col("feed") == feed) & starts_with_any("ts_code", prefixes))
    kept = collected.filter(F.col("ts_code").isNotNull() & ~excluded)
    last = dedupe_keep_last(kept, ["ts_code", "feed"], ["ann_date", "batch", "position"])
    by_feed = last.groupBy("ts_code").agg(*[F.max(F.when(F.col("feed") == feed, F.struct(*columns))).alias(feed)
                                            for feed, columns in DIRECTORY_COLUMNS.items()])
    return by_feed.select("ts_code", *[f"{feed}.{c}" for feed, columns in DIRECTORY_COLUMNS.items() for c in columns])


def latest_quotes(resolved: DataFrame) -> DataFrame:
    """Resolved quotes on the latest trading day, codes 8 and 9 excluded.

    A symbol that did not trade that day has no row. The latest day is a scalar
    subquery, so the filter is evaluated before anything downstream.
    """
    kept = exclude_prefixes(resolved, QUOTE_EXCLUDED)
    latest_day = kept.select(F.max("trade_date")).scalar()
    return kept.filter(F.col("trade_date") == latest_day).select(
        *[f.name for f in schemas.DAILY.fields])


def latest_quotes_from_extracts(raw: DataFrame) -> DataFrame:
    """``latest_quotes`` computed straight from the landed extracts.

    Resolution keeps every symbol-day, so the latest resolved day is the latest
    landed day, and only that day's rows need resolving. The day is found from
    the ``trade_date`` text (``yyyyMMdd`` orders like the date), which lets the
    filter reach the Parquet scan; everything else is read once.
    """
    kept = exclude_prefixes(raw, QUOTE_EXCLUDED)
    latest_day = kept.select(F.max("trade_date")).scalar()
    resolved = resolve_quote_deliveries(kept.filter(F.col("trade_date") == latest_day))
    return resolved.select(*[f.name for f in schemas.DAILY.fields])


# DuckDB statements over the raw tables that state what the feeds above return.

LISTING_FEED_SQL = "SELECT DISTINCT * FROM stock_listing WHERE NOT starts_with(ts_code, '8')"

COMPANY_FEED_SQL = "SELECT DISTINCT * FROM company_profile WHERE NOT starts_with(ts_code, '8')"

IPO_FEED_SQL = ("SELECT DISTINCT * FROM new_listings "
                "WHERE NOT (starts_with(ts_code, '8') OR starts_with(ts_code, '9'))")

_FUNDAMENTALS_REST = ", ".join(
    f"{c} ASC NULLS LAST" for c in [f.name for f in schemas.BASIC_HISTORY.fields] if c not in ("ts_code", "trade_date"))

LATEST_FUNDAMENTALS_SQL = f"""
SELECT * EXCLUDE (pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY ts_code ORDER BY trade_date DESC NULLS LAST, {_FUNDAMENTALS_REST}) AS pick
  FROM basic_history WHERE NOT starts_with(ts_code, '8'))
WHERE pick = 1
"""

LATEST_NAME_CHANGE_SQL = """
SELECT * EXCLUDE (pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY ts_code ORDER BY ann_date DESC NULLS LAST, name ASC NULLS LAST,
                               start_date ASC NULLS LAST, end_date ASC NULLS LAST,
                               change_reason ASC NULLS LAST) AS pick
  FROM name_history
  WHERE NOT (starts_with(ts_code, 'T') OR starts_with(ts_code, 'A') OR starts_with(ts_code, '9')
             OR starts_with(ts_code, '8') OR starts_with(ts_code, '7')))
WHERE pick = 1
"""

LATEST_QUOTES_BODY = """
SELECT ts_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount
FROM resolved
WHERE NOT (starts_with(ts_code, '8') OR starts_with(ts_code, '9'))
  AND trade_date = (SELECT max(trade_date) FROM resolved
                    WHERE NOT (starts_with(ts_code, '8') OR starts_with(ts_code, '9')))
"""


def _latest_quotes_sql() -> str:
    from barsmith.operators.quotes import RESOLVED_QUOTES_CTE
    return f"WITH {RESOLVED_QUOTES_CTE} {LATEST_QUOTES_BODY}"


LATEST_QUOTES_SQL = _latest_quotes_sql()


def _company_directory_sql() -> str:
    from barsmith.sources.paged import COLLECTED_ROWS_CTE
    ctes = [COLLECTED_ROWS_CTE]
    for feed, columns in DIRECTORY_COLUMNS.items():
        order = "ann_date DESC NULLS LAST, " if feed == "name_changes" else ""
        ctes.append(f"""last_{feed} AS (
  SELECT ts_code, {', '.join(columns)} FROM collected
  WHERE feed = '{feed}' AND NOT regexp_matches(ts_code, '^[{''.join(DIRECTORY_EXCLUDED[feed])}]')
  QUALIFY row_number() OVER (PARTITION BY ts_code ORDER BY {order}batch DESC, position DESC) = 1)""")
    return (f"WITH {', '.join(ctes)} SELECT * FROM last_name_changes FULL JOIN last_company USING (ts_code) "
            "FULL JOIN last_new_listings USING (ts_code)")


COMPANY_DIRECTORY_SQL = _company_directory_sql()
