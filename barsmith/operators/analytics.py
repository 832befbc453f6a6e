"""Reports over the bar table, the resolved quotes and the master.

Everything here is a grouped aggregate or a partitioned window; top-k and
latest-row selections use ``row_number()`` filters, which Spark plans as window
group limits that cut each group down inside every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import exact_sum, exact_sum_or_zero, round_half_even, try_parse_date
from barsmith.operators import feeds as fd
from barsmith.operators.master import align_feeds


def _moved() -> F.Column:
    """A bar that counts as a move: it has a percent change and a non-zero base."""
    return F.col("pct_chg").isNotNull() & (F.col("pre_close") != 0)


def top_movers(bars: DataFrame, k: int = 10) -> DataFrame:
    """The k largest percent changes per cycle and period; ties by code."""
    w = Window.partitionBy("cycle", "trade_date").orderBy(F.desc("pct_chg"), F.asc("ts_code"))
    return (bars.filter(_moved())
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("cycle", "trade_date", F.col("rank").cast("int").alias("rank"), "ts_code", "pct_chg", "close"))


def market_breadth(bars: DataFrame) -> DataFrame:
    """Advancers, decliners, unchanged and traded totals per cycle and period."""
    p = F.col("pct_chg")
    return (bars.groupBy("cycle", "trade_date")
            .agg(F.count(F.lit(1)).alias("symbols"),
                 F.count_if(p > 0).alias("advancers"),
                 F.count_if(p < 0).alias("decliners"),
                 F.count_if(p == 0).alias("unchanged"),
                 exact_sum_or_zero("vol").alias("vol"),
                 exact_sum_or_zero("amount").alias("amount")))


def industry_period_returns(bars: DataFrame, master: DataFrame) -> DataFrame:
    """Mean percent change of the moving members and traded amount per industry, cycle and period.

    The mean is the exact decimal sum of the members' percent changes divided by
    their count, so it does not depend on row order.
    """
    joined = bars.join(master.select("ts_code", "industry"), "ts_code")
    member = _moved()
    n = F.count_if(member)
    return (joined.groupBy("industry", "cycle", "trade_date")
            .agg(n.alias("members"),
                 exact_sum(F.when(member, F.col("pct_chg"))).alias("_sum"),
                 exact_sum_or_zero("amount").alias("amount"))
            .select("industry", "cycle", "trade_date", "members",
                    F.when(F.col("members") > 0, F.col("_sum") / F.col("members")).alias("mean_pct_chg"),
                    "amount"))


def market_days(symbol_days: DataFrame) -> DataFrame:
    """Every trading day on which any symbol has a quote, numbered in date order, with its neighbours.

    The table has at most one row per calendar day, so numbering it in one task
    and broadcasting it are bounded by the calendar, not by the data.
    """
    days = symbol_days.select("trade_date").distinct()
    in_order = Window.orderBy("trade_date")
    return (days.withColumn("day_index", F.row_number().over(in_order))
            .withColumn("prev_day", F.lag("trade_date").over(in_order))
            .withColumn("next_day", F.lead("trade_date").over(in_order)))


def trading_gaps(symbol_days: DataFrame) -> DataFrame:
    """Suspensions: maximal runs of market days inside a symbol's span with no quote.

    ``symbol_days`` holds (ts_code, trade_date) pairs; which days a symbol traded
    is all that matters, so landed or resolved rows give the same gaps. A gap
    lies between two consecutive rows of a symbol whose market-day numbers
    differ by more than one.
    """
    pairs = symbol_days.select("ts_code", "trade_date").distinct()
    indexed = pairs.join(F.broadcast(market_days(symbol_days)), "trade_date")
    w = Window.partitionBy("ts_code").orderBy("day_index")
    prev_index = F.lag("day_index").over(w)
    return (indexed.select("ts_code", "day_index", "prev_day",
                           prev_index.alias("_prev_index"), F.lag("next_day").over(w).alias("gap_start"))
            .filter(F.col("day_index") - F.col("_prev_index") > 1)
            .select("ts_code", "gap_start", F.col("prev_day").alias("gap_end"),
                    (F.col("day_index") - F.col("_prev_index") - 1).cast("long").alias("missing_days")))


def ipo_first_day(ipos_raw: DataFrame, resolved: DataFrame) -> DataFrame:
    """First trading day of each new listing on or after its issue date, and its close against the price.

    A symbol with two different rows in the IPO feed fails the job.
    """
    ipo = align_feeds([("ipo", fd.exclude_prefixes(ipos_raw, fd.IPO_EXCLUDED))]).select(
        "ts_code", F.col("ipo")["price"].alias("issue_price"),
        try_parse_date(F.col("ipo")["issue_date"]).alias("_issue"))
    ipo = ipo.filter(F.col("_issue").isNotNull() & F.col("issue_price").isNotNull())
    after = resolved.select("ts_code", "trade_date", "close").join(ipo, "ts_code").filter(
        F.col("trade_date") >= F.col("_issue"))
    first = (after.groupBy("ts_code")
             .agg(F.first("issue_price").alias("issue_price"),
                  F.min("trade_date").alias("first_trade_date"),
                  F.min_by("close", "trade_date").alias("first_close")))
    ret = round_half_even((F.col("first_close") - F.col("issue_price")) / F.col("issue_price") * F.lit(100.0), 2)
    return first.select("ts_code", "issue_price", "first_trade_date", "first_close",
                        F.when(F.col("first_close").isNotNull() & (F.col("issue_price") != 0), ret)
                        .alias("first_day_return"))


def symbol_activity_summary(resolved: DataFrame) -> DataFrame:
    """Per symbol: trading span, trading days, exact turnover totals and price extremes."""
    return (resolved.groupBy("ts_code")
            .agg(F.min("trade_date").alias("first_trade_date"),
                 F.max("trade_date").alias("last_trade_date"),
                 F.count(F.lit(1)).alias("trading_days"),
                 exact_sum_or_zero("vol").alias("total_vol"),
                 exact_sum_or_zero("amount").alias("total_amount"),
                 F.max("high").alias("max_high"),
                 F.min("low").alias("min_low")))


def cycle_volume_reconciliation(bars: DataFrame) -> DataFrame:
    """Per symbol, total volume in each cycle; unbalanced totals expose dropped periods."""
    sums = [exact_sum_or_zero(F.when(F.col("cycle") == c, F.col("vol"))).alias(f"{c}_vol")
            for c in schemas.CYCLES]
    out = bars.groupBy("ts_code").agg(*sums)
    first = F.col(f"{schemas.CYCLES[0]}_vol")
    balanced = None
    for c in schemas.CYCLES[1:]:
        test = F.col(f"{c}_vol") == first
        balanced = test if balanced is None else (balanced & test)
    return out.withColumn("balanced", balanced)


def latest_bar_per_cycle(bars: DataFrame) -> DataFrame:
    """Each symbol's most recent bar in every cycle, unfinished periods included."""
    w = Window.partitionBy("ts_code", "cycle").orderBy(F.desc("trade_date"))
    return (bars.withColumn("_latest", F.row_number().over(w)).filter(F.col("_latest") == 1)
            .drop("_latest"))


def bar_counts_by_cycle(bars: DataFrame) -> DataFrame:
    """Rows, distinct symbols and date span of each cycle."""
    return (bars.groupBy("cycle")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("ts_code").alias("symbols"),
                 F.min("trade_date").alias("first_date"),
                 F.max("trade_date").alias("last_date")))


def stale_bar_symbols(stored: DataFrame, master: DataFrame) -> DataFrame:
    """Stored symbols outside the master: their bar count and last stored daily date.

    The stored bars are reduced to one row per symbol before the anti-join.
    """
    per_symbol = (stored.groupBy("ts_code")
                  .agg(F.count(F.lit(1)).alias("bars"),
                       F.max(F.when(F.col("cycle") == "daily", F.col("trade_date"))).alias("last_daily_date")))
    return per_symbol.join(master.select("ts_code"), "ts_code", "left_anti")


# Rules a stored bar must keep, in the order reasons are listed.
BAR_RULES = ["bad_cycle", "not_period_end", "high_below_low"]


def bar_table_check(stored: DataFrame) -> DataFrame:
    """Stored rows breaking the bar table's own rules, with the broken rule names."""
    c, d = F.col("cycle"), F.col("trade_date")
    bad_cycle = ~F.coalesce(c.isin(*schemas.CYCLES), F.lit(False))
    month, day = F.month(d), F.dayofmonth(d)
    not_end = (F.when(c == "weekly", F.dayofweek(d) != 6)
               .when(c == "monthly", d != F.last_day(d))
               .when(c == "quarterly", ~month.isin(3, 6, 9, 12) | (d != F.last_day(d)))
               .when(c == "yearly", (month != 12) | (day != 31))
               .otherwise(F.lit(False)))
    breaks = [bad_cycle, F.coalesce(not_end, F.lit(False)), F.coalesce(F.col("high") < F.col("low"), F.lit(False))]
    reasons = F.array_compact(F.array(*[F.when(b, F.lit(n)) for b, n in zip(breaks, BAR_RULES)]))
    return (stored.select("ts_code", "trade_date", "cycle", reasons.alias("reasons"))
            .filter(F.size("reasons") > 0))


def column_statistics(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows in the table, NULLs, and exact distinct non-NULL values (doubles by value)."""
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"_n{i}"), F.count_distinct(c).alias(f"_d{i}")]
    stats = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("rows"),
                              (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
                              F.col(f"_d{i}").alias("distinct_values")) for i, c in enumerate(columns)])
    return stats.select(F.inline(rows))


def history_coverage(master: DataFrame, days: DataFrame, start: str, end: str) -> DataFrame:
    """Master symbols requested, found with history in [start, end], and failed.

    ``days`` needs only ``ts_code`` and a DATE ``trade_date``: resolution keeps
    every delivered symbol-day, so landed rows answer as well as resolved ones.
    """
    in_range = days.filter(F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    found = in_range.select("ts_code").distinct().withColumn("_found", F.lit(True))
    symbols = master.select("ts_code").distinct()
    joined = symbols.join(found, "ts_code", "left")
    return joined.agg(F.count(F.lit(1)).alias("requested"),
                      F.count_if(F.col("_found").isNotNull()).alias("found")).select(
        "requested", "found", (F.col("requested") - F.col("found")).alias("failed"))


def quoted_days(symbol_days: DataFrame) -> DataFrame:
    """Each symbol's quoted days as bitmaps, with the first day: ts_code, bucket, days, first_day.

    A bitmap takes 4 KB for 90 years, however often a day was delivered. Tables of
    several runs are put together with ``merge_quoted_days``.
    """
    number = F.unix_date("trade_date").cast("long") + 1
    return (symbol_days.groupBy("ts_code", F.bitmap_bucket_number(number).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("days"), F.min("trade_date").alias("first_day")))


def merge_quoted_days(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The days of both tables; those in both count once."""
    return (earlier.unionByName(later).groupBy("ts_code", "bucket")
            .agg(F.bitmap_or_agg("days").alias("days"), F.min("first_day").alias("first_day")))


def day_coverage(quoted: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per symbol the market days since its first quote, and how many of them it has and lacks.

    ``calendar`` has one row per market day (trade_date), so it is small at any size.
    """
    found = quoted.groupBy("ts_code").agg(F.min("first_day").alias("first_day"), F.sum(F.bitmap_count("days")).alias("found"))
    left = Window.orderBy(F.desc("trade_date"))
    since = calendar.select(F.col("trade_date").alias("first_day"), F.row_number().over(left).cast("long").alias("expected"))
    return found.join(F.broadcast(since), "first_day").select(
        "ts_code", "first_day", "expected", "found", (F.col("expected") - F.col("found")).alias("missing"))


def bar_merge_summary(changes: DataFrame) -> DataFrame:
    """Per cycle and merge action, how many keys a merge touches; the load report of a merge."""
    return changes.groupBy("cycle", "action").agg(F.count(F.lit(1)).alias("keys"))


def universe_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Symbols that entered or left the universe between two masters.

    ``name`` comes from the later master for an entry and from the earlier one
    for an exit. Symbols in both masters do not appear.
    """
    b = before.select("ts_code", F.col("name").alias("_before"), F.lit(True).alias("_in_before"))
    a = after.select("ts_code", F.col("name").alias("_after"), F.lit(True).alias("_in_after"))
    both = b.join(a, "ts_code", "full")
    change = (F.when(both["_in_before"].isNull(), F.lit("entered"))
              .when(both["_in_after"].isNull(), F.lit("left")))
    name = F.when(both["_in_after"].isNull(), both["_before"]).otherwise(both["_after"])
    return both.select("ts_code", change.alias("change"), name.alias("name")).filter(F.col("change").isNotNull())


def universe_spells(snapshots: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Each symbol's runs of consecutive snapshots in the universe.

    ``snapshots`` are masters with their ``snapshot_date``; ``dates`` (``yyyyMMdd``) are
    all dates that have one, so that a missing date between two ends a spell.
    """
    number = F.array_position(F.array(*map(F.lit, sorted(dates))), F.date_format("snapshot_date", "yyyyMMdd"))
    own = Window.partitionBy("ts_code").orderBy("snapshot_date")
    last = lambda c: F.max_by(c, "snapshot_date").alias(c)
    return (snapshots.select("ts_code", "snapshot_date", "name", "industry", "TMC", (number - F.row_number().over(own)).alias("run"))
            .groupBy("ts_code", "run")
            .agg(F.min("snapshot_date").alias("entered"), F.max("snapshot_date").alias("last_seen"),
                 F.count(F.lit(1)).alias("snapshots"), last("name"), last("industry"),
                 F.min_by("TMC", "snapshot_date").alias("first_TMC"), F.max_by("TMC", "snapshot_date").alias("last_TMC"))
            .drop("run"))


def table_summary(df: DataFrame, key: str = "ts_code") -> DataFrame:
    """Row count and distinct-key count of a table, as one row."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("symbols"))


def approx_distinct_symbols(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per extract date: exact rows and a HyperLogLog estimate of the distinct symbols."""
    from barsmith.functions import extract_date
    return (raw.groupBy(extract_date("file_name").alias("extract_date"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("ts_code", rsd).alias("symbols_estimate")))


def approx_return_quantiles(bars: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of percent change per cycle and period.

    ``percentile_approx`` returns values taken from the group; its rank error is
    at most n / accuracy.
    """
    q = F.percentile_approx("pct_chg", [0.05, 0.5, 0.95], accuracy)
    out = (bars.filter(_moved()).groupBy("cycle", "trade_date")
           .agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return out.select("cycle", "trade_date", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                      F.col("_q")[2].alias("p95"))


def top_volume_symbols(resolved: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Symbols carrying at least ``min_share`` of all traded volume, with their share.

    Volume is summed per symbol first (a partial aggregate per task), the total
    is a scalar subquery over those sums, and the shares are exact.
    """
    per_symbol = resolved.groupBy("ts_code").agg(exact_sum("vol").alias("_vol"))
    total = per_symbol.select(F.nullif(exact_sum("_vol"), F.lit(0.0))).scalar()
    return (per_symbol.withColumn("share_estimate", F.col("_vol") / total)
            .filter(F.col("share_estimate") >= min_share)
            .select("ts_code", "share_estimate"))


# DuckDB statements that state what the reports return. Each body reads a
# relation named in its docstring-like comment; the full statements, with the
# relation defined over the raw tables, are assembled where the relation is.

# Over ``ubars`` (the universe's bars).
TOP_MOVERS_BODY = """
SELECT cycle, trade_date, CAST(rk AS INTEGER) AS rank, ts_code, pct_chg, close FROM (
  SELECT *, row_number() OVER (PARTITION BY cycle, trade_date ORDER BY pct_chg DESC, ts_code ASC) AS rk
  FROM ubars WHERE pct_chg IS NOT NULL AND pre_close <> 0)
WHERE rk <= 10
"""

MARKET_BREADTH_BODY = """
SELECT cycle, trade_date, count(*) AS symbols, count(*) FILTER (WHERE pct_chg > 0) AS advancers,
       count(*) FILTER (WHERE pct_chg < 0) AS decliners, count(*) FILTER (WHERE pct_chg = 0) AS unchanged,
       coalesce(CAST(sum(CAST(vol AS DECIMAL(28,6))) AS DOUBLE), 0) AS vol,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(28,6))) AS DOUBLE), 0) AS amount
FROM ubars GROUP BY cycle, trade_date
"""

INDUSTRY_PERIOD_RETURNS_BODY = """
SELECT industry, cycle, trade_date, members,
       CASE WHEN members > 0 THEN s / members END AS mean_pct_chg, amount FROM (
  SELECT m.industry, b.cycle, b.trade_date,
         count(*) FILTER (WHERE b.pct_chg IS NOT NULL AND b.pre_close <> 0) AS members,
         CAST(sum(CAST(b.pct_chg AS DECIMAL(28,6))) FILTER (WHERE b.pct_chg IS NOT NULL AND b.pre_close <> 0)
              AS DOUBLE) AS s,
         coalesce(CAST(sum(CAST(b.amount AS DECIMAL(28,6))) AS DOUBLE), 0) AS amount
  FROM ubars b JOIN master m USING (ts_code) GROUP BY m.industry, b.cycle, b.trade_date)
"""

# Over ``resolved``.
TRADING_GAPS_BODY = """
, days AS (SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS idx
           FROM (SELECT DISTINCT trade_date FROM resolved)),
ix AS (SELECT r.ts_code, d.idx FROM resolved r JOIN days d USING (trade_date)),
g AS (SELECT ts_code, prev + 1 AS first_idx, idx - 1 AS last_idx FROM (
        SELECT ts_code, idx, lag(idx) OVER (PARTITION BY ts_code ORDER BY idx) AS prev FROM ix)
      WHERE idx - prev > 1)
SELECT g.ts_code, a.trade_date AS gap_start, b.trade_date AS gap_end, g.last_idx - g.first_idx + 1 AS missing_days
FROM g JOIN days a ON a.idx = g.first_idx JOIN days b ON b.idx = g.last_idx
"""

SYMBOL_ACTIVITY_SUMMARY_BODY = """
SELECT ts_code, min(trade_date) AS first_trade_date, max(trade_date) AS last_trade_date,
       count(*) AS trading_days,
       coalesce(CAST(sum(CAST(vol AS DECIMAL(28,6))) AS DOUBLE), 0) AS total_vol,
       coalesce(CAST(sum(CAST(amount AS DECIMAL(28,6))) AS DOUBLE), 0) AS total_amount,
       max(high) AS max_high, min(low) AS min_low
FROM resolved GROUP BY ts_code
"""

IPO_FIRST_DAY_BODY = """
, ipo AS (SELECT ts_code, price AS issue_price, try_strptime(issue_date, '%Y%m%d')::DATE AS issue
          FROM (SELECT DISTINCT * FROM new_listings
                WHERE NOT (starts_with(ts_code, '8') OR starts_with(ts_code, '9'))))
SELECT i.ts_code, any_value(i.issue_price) AS issue_price, min(r.trade_date) AS first_trade_date,
       arg_min(r.close, r.trade_date) AS first_close,
       round_even((arg_min(r.close, r.trade_date) - any_value(i.issue_price)) / any_value(i.issue_price)
                  * 100 * 100, 0) / 100 + 0 AS first_day_return
FROM ipo i JOIN resolved r ON r.ts_code = i.ts_code AND r.trade_date >= i.issue
WHERE i.issue IS NOT NULL AND i.issue_price IS NOT NULL
GROUP BY i.ts_code
"""

TOP_VOLUME_BODY = """
, v AS (SELECT ts_code, CAST(sum(CAST(vol AS DECIMAL(28,6))) AS DOUBLE) AS s FROM resolved GROUP BY ts_code)
SELECT ts_code, s / (SELECT CAST(sum(CAST(s AS DECIMAL(28,6))) AS DOUBLE) FROM v) AS share_estimate
FROM v WHERE s / (SELECT CAST(sum(CAST(s AS DECIMAL(28,6))) AS DOUBLE) FROM v) >= 0.01
"""

# Over ``bars`` (all symbols' bars).
BAR_MERGE_SUMMARY_BODY = """
SELECT cycle, action, count(*) AS keys FROM changes GROUP BY cycle, action
"""

UNIVERSE_CHANGES_BODY = """
SELECT coalesce(a.ts_code, b.ts_code) AS ts_code,
       CASE WHEN b.ts_code IS NULL THEN 'entered' ELSE 'left' END AS change,
       CASE WHEN a.ts_code IS NULL THEN b.name ELSE a.name END AS name
FROM before_master b FULL OUTER JOIN after_master a ON a.ts_code = b.ts_code
WHERE a.ts_code IS NULL OR b.ts_code IS NULL
"""

CYCLE_VOLUME_RECONCILIATION_BODY = """
SELECT *, daily_vol = weekly_vol AND daily_vol = monthly_vol AND daily_vol = quarterly_vol
          AND daily_vol = yearly_vol AS balanced FROM (
  SELECT ts_code,
""" + ",\n".join(
    f"    coalesce(CAST(sum(CAST(vol AS DECIMAL(28,6))) FILTER (WHERE cycle = '{c}') AS DOUBLE), 0) AS {c}_vol"
    for c in schemas.CYCLES) + """
  FROM bars GROUP BY ts_code)
"""

LATEST_BAR_PER_CYCLE_BODY = """
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY ts_code, cycle ORDER BY trade_date DESC) AS rk FROM bars)
WHERE rk = 1
"""

BAR_COUNTS_BY_CYCLE_BODY = """
SELECT cycle, count(*) AS rows, count(DISTINCT ts_code) AS symbols, min(trade_date) AS first_date,
       max(trade_date) AS last_date
FROM bars GROUP BY cycle
"""

# Over stored_bars.
BAR_TABLE_CHECK_SQL = """
SELECT * FROM (
  SELECT ts_code, trade_date, cycle, list_filter([
      CASE WHEN cycle IS NULL OR cycle NOT IN ('daily', 'weekly', 'monthly', 'quarterly', 'yearly')
           THEN 'bad_cycle' END,
      CASE WHEN (cycle = 'weekly' AND isodow(trade_date) <> 5)
             OR (cycle = 'monthly' AND trade_date <> last_day(trade_date))
             OR (cycle = 'quarterly' AND (month(trade_date) NOT IN (3, 6, 9, 12) OR trade_date <> last_day(trade_date)))
             OR (cycle = 'yearly' AND (month(trade_date) <> 12 OR day(trade_date) <> 31))
           THEN 'not_period_end' END,
      CASE WHEN coalesce(high < low, false) THEN 'high_below_low' END], lambda x: x IS NOT NULL) AS reasons
  FROM stored_bars)
WHERE len(reasons) > 0
"""

BAR_TABLE_STATISTICS_SQL = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) AS rows, count(*) - count({f.name}) AS nulls, "
    f"count(DISTINCT {f.name}) AS distinct_values FROM stored_bars" for f in schemas.BARS.fields)

# Over ``master`` and stored_bars.
STALE_BAR_SYMBOLS_BODY = """
SELECT ts_code, count(*) AS bars, max(trade_date) FILTER (WHERE cycle = 'daily') AS last_daily_date
FROM stored_bars WHERE ts_code NOT IN (SELECT ts_code FROM master) GROUP BY ts_code
"""

HISTORY_COVERAGE_BODY = """
SELECT count(*) AS requested, count(*) FILTER (WHERE found) AS found, count(*) FILTER (WHERE NOT found) AS failed
FROM (SELECT m.ts_code, EXISTS (SELECT 1 FROM resolved r WHERE r.ts_code = m.ts_code
                                AND r.trade_date BETWEEN DATE '2010-01-01' AND DATE '2026-12-31') AS found
      FROM master m)
"""

# Over a relation ``snapshots`` of masters, with ``number`` counting the snapshot dates.
UNIVERSE_SPELLS_BODY = """
SELECT ts_code, min(snapshot_date) AS entered, max(snapshot_date) AS last_seen, count(*) AS snapshots,
       arg_max_null(name, snapshot_date) AS name, arg_max_null(industry, snapshot_date) AS industry,
       arg_min_null(TMC, snapshot_date) AS first_TMC, arg_max_null(TMC, snapshot_date) AS last_TMC
FROM (SELECT *, number - row_number() OVER (PARTITION BY ts_code ORDER BY snapshot_date) AS run FROM snapshots)
GROUP BY ts_code, run
"""

DAY_COVERAGE_BODY = """
SELECT ts_code, first_day, expected, found, expected - found AS missing
FROM (SELECT ts_code, min(trade_date) AS first_day, count(*) AS found FROM resolved GROUP BY ts_code) s,
     LATERAL (SELECT count(DISTINCT trade_date) AS expected FROM resolved r WHERE r.trade_date >= s.first_day) m
"""
