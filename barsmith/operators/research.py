"""Research tables: adjusted bars, technical indicators, the monthly panel and factor portfolios.

Everything that follows a symbol through time is partitioned by ``ts_code`` over
resolved quotes, which hold one row per trading day, so a partition is bounded by
the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import last_non_null, parse_date, period_end, round_half_even
from barsmith.operators import bars as br
from barsmith.operators import feeds as fd
from barsmith.operators.master import board_ok, market_values, name_ok

PRICES = ["open", "high", "low", "close"]


def adjusted_quotes(resolved: DataFrame) -> DataFrame:
    """Resolved quotes with prices adjusted for dividends and splits.

    The vendor restates the last close in ``pre_close``, so ``pre_close`` over the
    symbol's last known close is the day's price ratio. Each day is multiplied by
    the ratios of all later days; the last day keeps its prices. A day with no
    usable pair of positive closes has ratio 1.
    """
    history = Window.partitionBy("ts_code").orderBy("trade_date")
    earlier = F.last("close", ignorenulls=True).over(history.rowsBetween(Window.unboundedPreceding, -1))
    usable = (F.col("close").isNotNull() & (F.col("pre_close") > 0) & (F.col("_earlier") > 0))
    later = (Window.partitionBy("ts_code").orderBy(F.desc("trade_date"))
             .rowsBetween(Window.unboundedPreceding, -1))
    factor = F.coalesce(F.product("_ratio").over(later), F.lit(1.0))
    return (br.deal_by_symbol(resolved)
            .withColumn("_earlier", earlier)
            .withColumn("_ratio", F.when(usable, F.col("pre_close") / F.col("_earlier")).otherwise(F.lit(1.0)))
            .withColumn("factor", factor)
            .drop("_earlier", "_ratio"))


def adjusted_bars(resolved: DataFrame, cycles: Sequence[str] = schemas.CYCLES) -> DataFrame:
    """Bars of the given cycles from adjusted daily prices; volumes and amounts stay as delivered."""
    days = adjusted_quotes(resolved).withColumns({p: F.col(p) * F.col("factor") for p in PRICES})
    bars = br.drop_incomplete_bars(br.aggregate_periods(br.period_rows(days, cycles)))
    return bars.select("ts_code", "trade_date", "cycle", *PRICES, "vol", "amount")


INDICATORS = ("ts_code string, trade_date date, cycle string, close double, ma5 double, ma20 double, ma60 double, "
              "dif double, dea double, macd double")


def macd_lines(close: pd.Series) -> tuple[pd.Series, pd.Series]:
    """The difference of a fast and a slow exponential average, and its own average."""
    def smooth(series: pd.Series, n: int) -> pd.Series:
        return series.ewm(span=n, adjust=False).mean()

    dif = smooth(close, 12) - smooth(close, 26)
    return dif, smooth(dif, 9)


def _indicators(bars: pd.DataFrame) -> pd.DataFrame:
    """Indicators of one symbol and cycle. Exponential averages depend on all earlier values in turn."""
    bars = bars.sort_values("trade_date", ignore_index=True)
    close = bars["close"]
    dif, dea = macd_lines(close)
    out = {f"ma{n}": close.rolling(n).mean() for n in (5, 20, 60)} | {"dif": dif, "dea": dea, "macd": 2 * (dif - dea)}
    return bars.assign(**{name: values.round(10) for name, values in out.items()})


def technical_indicators(bars: DataFrame) -> DataFrame:
    """Moving averages over 5, 20 and 60 bars and MACD (12, 26, 9) per symbol and cycle.

    Bars without a close are left out. A moving average is NULL until its window is full.
    """
    closes = bars.filter(F.col("close").isNotNull()).select("ts_code", "trade_date", "cycle", "close")
    found = closes.groupBy("ts_code", "cycle").applyInPandas(_indicators, INDICATORS)
    return found.withColumns({c: F.nanvl(c, F.lit(None).cast("double")) for c in ("ma5", "ma20", "ma60")})


SNAPSHOT = ["name", "industry", "area", "pb", "profit_yoy", "total_share"]


def _monthly_closes(resolved: DataFrame) -> DataFrame:
    """Per monthly bar its close and its adjusted close; months lacking a price are dropped as in the bars."""
    day = F.col("trade_date")
    complete = F.lit(True)
    for p in PRICES:
        complete = complete & (F.col(f"_{p}") > 0)
    return (adjusted_quotes(resolved)
            .groupBy("ts_code", period_end(day, "monthly").alias("month"))
            .agg(last_non_null("close", day).alias("close"),
                 last_non_null(F.col("close") * F.col("factor"), day).alias("adjusted"),
                 *[F.count(p).alias(f"_{p}") for p in PRICES])
            .filter(complete)
            .select("ts_code", F.col("month").alias("trade_date"), "close", "adjusted"))


def snapshots(basic: DataFrame) -> DataFrame:
    """One fundamentals row per symbol and snapshot date, chosen as for the master."""
    kept = fd.exclude_prefixes(basic, fd.FUNDAMENTALS_EXCLUDED)
    rest = [F.asc_nulls_last(c) for c in kept.columns if c not in ("ts_code", "trade_date")]
    day = parse_date("trade_date", "snapshot date")
    return (fd.latest_per_key(kept, ["ts_code", "trade_date"], rest)
            .select("ts_code", day.alias("trade_date"), F.struct(day.alias("date"), *SNAPSHOT).alias("snapshot")))


def in_universe(snapshot: Column) -> Column:
    """Whether a symbol with these fundamentals passes the screens of the security master; false without any."""
    passes = snapshot.isNotNull() & board_ok() & snapshot["area"].isNotNull() & name_ok(snapshot["name"])
    return F.coalesce(passes, F.lit(False))


def research_panel(resolved: DataFrame, basic: DataFrame) -> DataFrame:
    """Each symbol-month with the fundamentals known at its end and the return to the next month.

    Months and snapshots are stacked and sorted per symbol, and each month takes
    the last snapshot before it, so no month meets all snapshots of its symbol.
    """
    months = _monthly_closes(resolved).withColumn("is_month", F.lit(True))
    stacked = months.unionByName(snapshots(basic).withColumn("is_month", F.lit(False)), allowMissingColumns=True)
    # On one date the snapshot (false) sorts before the month that may use it.
    known = Window.partitionBy("ts_code").orderBy("trade_date", "is_month")
    following = F.lead("adjusted").over(Window.partitionBy("ts_code").orderBy("trade_date"))
    change = F.when(F.col("adjusted") != 0, (F.col("_next") - F.col("adjusted")) / F.col("adjusted") * 100)
    s = F.col("snapshot")
    tmc, _ = market_values(s["total_share"], s["total_share"], F.col("close"))
    return (stacked.withColumn("snapshot", F.last("snapshot", ignorenulls=True).over(known))
            .filter("is_month")
            .withColumn("_next", following)
            .select("ts_code", "trade_date", "close", s["date"].alias("snapshot_date"),
                    *[s[c].alias(c) for c in ("name", "industry", "pb", "profit_yoy")], tmc.alias("TMC"),
                    in_universe(s).alias("in_universe"),
                    round_half_even(change, 10).alias("next_return")))


# Factor -> the panel column that ranks it.
FACTORS = {"size": "TMC", "value": "pb", "growth": "profit_yoy"}


def factor_backtest(panel: DataFrame) -> DataFrame:
    """Monthly return and growth of equal-weighted quintile portfolios per factor.

    The universe of each month is ranked by the factor (ties by symbol) and cut
    into five; ``wealth`` compounds a quintile's mean returns from its first month.
    """
    pairs: list[Column] = [F.struct(F.lit(f).alias("factor"), F.col(c).alias("value")) for f, c in FACTORS.items()]
    rows = (panel.filter(F.col("in_universe") & F.col("next_return").isNotNull())
            .select("ts_code", "trade_date", "next_return", F.inline(F.array(*pairs)))
            .filter(F.col("value").isNotNull()))
    month = Window.partitionBy("factor", "trade_date")
    rank = F.row_number().over(month.orderBy("value", "ts_code"))
    means = (rows.withColumn("_rank", rank).withColumn("_n", F.count(F.lit(1)).over(month))
             .withColumn("quintile", F.ceil(F.col("_rank") * 5 / F.col("_n")).cast("int"))
             .groupBy("factor", "trade_date", "quintile")
             .agg(F.count(F.lit(1)).alias("symbols"), F.avg("next_return").alias("_mean")))
    so_far = (Window.partitionBy("factor", "quintile").orderBy("trade_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wealth = F.product(1 + F.col("_mean") / 100).over(so_far)
    return means.select("factor", "trade_date", "quintile", "symbols", round_half_even("_mean", 10).alias("mean_return"),
                        round_half_even(wealth, 10).alias("wealth"))


# DuckDB statements over the raw tables that state what the tables above hold.

def adjusted_ctes() -> str:
    from barsmith.operators.quotes import RESOLVED_QUOTES_CTE
    return f"""{RESOLVED_QUOTES_CTE},
paired AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ts_code ORDER BY trade_date
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
  FROM resolved),
ratios AS (
  SELECT *, CASE WHEN close IS NOT NULL AND pre_close > 0 AND earlier > 0 THEN pre_close / earlier ELSE 1 END AS ratio
  FROM paired),
factors AS (
  SELECT *, coalesce(product(ratio) OVER (PARTITION BY ts_code ORDER BY trade_date
                                          ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor
  FROM ratios),
adjusted AS (
  SELECT ts_code, trade_date, open * factor AS open, high * factor AS high, low * factor AS low,
         close * factor AS close, pre_close, change, pct_chg, vol, amount FROM factors)"""


ADJUSTED_BARS_SQL = f"""
WITH {adjusted_ctes()}
SELECT ts_code, trade_date, cycle, open, high, low, close, vol, amount FROM ({br.bars_sql('adjusted')})
"""

_PANEL_SQL = f"""
WITH {adjusted_ctes()},
months AS ({br._rollup_sql('monthly')}),
returns AS (
  SELECT ts_code, trade_date, (lead(close) OVER (PARTITION BY ts_code ORDER BY trade_date) / nullif(close, 0) - 1) * 100
         AS next_return
  FROM ({br._rollup_sql('monthly', 'adjusted')})),
picked AS (
  SELECT m.ts_code, m.trade_date, m.close, b.* EXCLUDE (ts_code, trade_date), b.trade_date AS snapshot_text,
         row_number() OVER (PARTITION BY m.ts_code, m.trade_date
                            ORDER BY b.trade_date DESC NULLS LAST, {fd._FUNDAMENTALS_REST}) AS pick
  FROM months m LEFT JOIN basic_history b
    ON b.ts_code = m.ts_code AND b.trade_date <= strftime(m.trade_date, '%Y%m%d') AND NOT starts_with(b.ts_code, '8'))
SELECT p.ts_code, p.trade_date, p.close, strptime(snapshot_text, '%Y%m%d')::DATE AS snapshot_date, name, industry, pb,
       profit_yoy, round_even(total_share * p.close * 10, 0) / 10 + 0 AS TMC,
       coalesce(regexp_matches(p.ts_code, '^(6[^8]|3|0)') AND area IS NOT NULL AND NOT contains(name, 'ST'), false)
         AS in_universe,
       round(next_return, 10) AS next_return
FROM picked p JOIN returns USING (ts_code, trade_date) WHERE pick = 1
"""

RESEARCH_PANEL_SQL = _PANEL_SQL

FACTOR_BACKTEST_SQL = f"""
WITH panel AS ({_PANEL_SQL}),
long AS (
  SELECT 'size' AS factor, TMC AS value, * FROM panel UNION ALL SELECT 'value', pb, * FROM panel
  UNION ALL SELECT 'growth', profit_yoy, * FROM panel),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY factor, trade_date ORDER BY value, ts_code) AS position,
         count(*) OVER (PARTITION BY factor, trade_date) AS n
  FROM long WHERE in_universe AND next_return IS NOT NULL AND value IS NOT NULL),
means AS (
  SELECT factor, trade_date, CAST((5 * position + n - 1) // n AS INT) AS quintile, count(*) AS symbols,
         avg(next_return) AS mean_return
  FROM ranked GROUP BY ALL)
SELECT factor, trade_date, quintile, symbols, round(mean_return, 10) AS mean_return,
       round(product(1 + mean_return / 100) OVER (PARTITION BY factor, quintile ORDER BY trade_date), 10) AS wealth
FROM means
"""
