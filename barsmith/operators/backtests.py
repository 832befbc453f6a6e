"""Trading rules, benchmarks, correlations and forecasts, all free of look-ahead.

What follows one symbol through time is partitioned by ``ts_code``, and what ranks
a market day or month by its date; neither group grows beyond the calendar or the
number of symbols.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from barsmith.functions import round_half_even
from barsmith.operators import bars as br
from barsmith.operators import feeds as fd
from barsmith.operators import research as rs

TRADES = "ts_code string, entry_date date, exit_date date, days long, return_pct double"


def _trades(days: pd.DataFrame) -> pd.DataFrame:
    """Trades of one symbol from its daily ``open`` and ``close``."""
    days = days.sort_values("trade_date", ignore_index=True)
    dif, dea = rs.macd_lines(days["close"])
    signal = ((2 * (dif - dea) / days["close"]).round(10) > 0).astype(float)
    # The signal of the evening before is traded at the open; without one the position stays.
    held = signal.shift(fill_value=0.0).where(days["open"] > 0).ffill().fillna(0.0).to_numpy()
    change = np.diff(held, prepend=0.0)
    bought, sold = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
    opens, dates = days["open"].to_numpy(), days["trade_date"].to_numpy()
    ends, prices, exits = sold, opens[sold], list(dates[sold])
    if len(bought) > len(sold):
        ends, prices, exits = np.append(sold, len(days) - 1), np.append(prices, days["close"].iloc[-1]), [*exits, None]
    return pd.DataFrame({"ts_code": days["ts_code"].iloc[0], "entry_date": dates[bought], "exit_date": exits,
                         "days": ends - bought, "return_pct": ((prices / opens[bought] - 1) * 100).round(10)})


def macd_backtest(resolved: DataFrame) -> DataFrame:
    """Every trade of the rule "hold while MACD is above zero", on adjusted prices.

    A signal is known at the close and traded at the next open. An open position
    has no exit date and is valued at the last close. Days without a positive close
    are left out; days without a positive open cannot be traded.
    """
    days = (rs.adjusted_quotes(resolved)
            .select("ts_code", "trade_date", *[(F.col(p) * F.col("factor")).alias(p) for p in ("open", "close")])
            .filter(F.col("close") > 0))
    return days.groupBy("ts_code").applyInPandas(_trades, TRADES)


def industry_indices(resolved: DataFrame, basic: DataFrame) -> DataFrame:
    """Daily indices of the market and of each industry, weighted by the market value of the day before.

    Members and share counts come from the last fundamentals dated before the day.
    ``level`` compounds an index's returns from 1000.
    """
    quotes = (resolved.filter((F.col("close") > 0) & (F.col("pre_close") > 0))
              .select("ts_code", "trade_date", "close", "pre_close", F.lit(True).alias("is_quote")))
    stacked = quotes.unionByName(rs.snapshots(basic).withColumn("is_quote", F.lit(False)), allowMissingColumns=True)
    # On one date the quote sorts before the snapshot, which it may not know yet.
    known = Window.partitionBy("ts_code").orderBy("trade_date", F.desc("is_quote"))
    s = F.col("snapshot")
    scopes = F.array(F.struct(F.lit("market").alias("scope"), F.lit(None).cast("string").alias("industry")),
                     F.struct(F.lit("industry").alias("scope"), s["industry"].alias("industry")))
    members = (stacked.withColumn("snapshot", F.last("snapshot", ignorenulls=True).over(known))
               .filter(F.col("is_quote") & rs.in_universe(s) & (s["total_share"] > 0))
               .select("trade_date", (s["total_share"] * F.col("pre_close")).alias("weight"),
                       (F.col("close") / F.col("pre_close") - 1).alias("change"), F.inline(scopes))
               .filter((F.col("scope") == "market") | F.col("industry").isNotNull()))
    days = (members.groupBy("scope", "industry", "trade_date")
            .agg(F.count(F.lit(1)).alias("members"), F.sum("weight").alias("market_value"),
                 F.sum(F.col("weight") * F.col("change")).alias("_gain"))
            .withColumn("_change", F.col("_gain") / F.col("market_value")))
    so_far = (Window.partitionBy("scope", "industry").orderBy("trade_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select("scope", "industry", "trade_date", "members", "market_value",
                       round_half_even(F.col("_change") * 100, 10).alias("return_pct"),
                       (F.product(1 + F.col("_change")).over(so_far) * 1000).alias("level"))


def weekly_returns(resolved: DataFrame) -> DataFrame:
    """Percent change of each symbol's adjusted weekly close from the week before; weeks after a gap have none."""
    weeks = rs.adjusted_bars(resolved, ["weekly"]).filter(F.col("close") > 0)
    chain = Window.partitionBy("ts_code").orderBy("trade_date")
    return (weeks.withColumn("_close", F.lag("close").over(chain)).withColumn("_date", F.lag("trade_date").over(chain))
            .filter(F.datediff("trade_date", "_date") == 7)
            .select("ts_code", "trade_date", round_half_even((F.col("close") / F.col("_close") - 1) * 100, 10).alias("return_pct")))


CORRELATIONS = "symbol_a string, symbol_b string, weeks long, covariance double, correlation double"
#: Symbols in a block. Two blocks with all their weeks meet in one task.
SYMBOL_BLOCK = 512
#: Below this share of a series' square sum, a variance is worked out again from the values themselves.
CANCELLED = 1e-4


def _matrix(series: pd.DataFrame, weeks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns per symbol and week, with NaN where there is none, and each symbol's mean."""
    out = np.full((len(series), len(weeks)), np.nan)
    for row, days, values in zip(out, series["weeks"], series["returns"]):
        row[np.searchsorted(weeks, days)] = values
    return out, np.nanmean(out, axis=1, keepdims=True)


def _correlate(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """Covariance and correlation of every symbol of ``a`` with every later one of ``b``, over their common weeks."""
    weeks = np.unique(np.concatenate([*a["weeks"], *b["weeks"]]))
    (x, x_mean), (y, y_mean) = _matrix(a, weeks), _matrix(b, weeks)
    has_x, has_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    dx, dy = np.nan_to_num(x - x_mean), np.nan_to_num(y - y_mean)
    names_a, names_b = a["ts_code"].to_numpy(), b["ts_code"].to_numpy()
    n = has_x @ has_y.T
    i, j = np.nonzero((n >= 2) & (names_a[:, None] < names_b[None, :]))
    n = n[i, j]
    sum_x, sum_y = (dx @ has_y.T)[i, j], (has_x @ dy.T)[i, j]
    square_x, square_y = (dx ** 2 @ has_y.T)[i, j], (has_x @ (dy ** 2).T)[i, j]
    both = (dx @ dy.T)[i, j] - sum_x * sum_y / n
    own_x, own_y = square_x - sum_x ** 2 / n, square_y - sum_y ** 2 / n
    for k in np.flatnonzero((own_x <= CANCELLED * square_x) | (own_y <= CANCELLED * square_y)):
        common = (has_x[i[k]] * has_y[j[k]]) > 0
        u, v = x[i[k], common], y[j[k], common]
        u, v = (np.zeros(len(w)) if np.all(w == w[0]) else w - w.mean() for w in (u, v))
        both[k], own_x[k], own_y[k] = u @ v, u @ u, v @ v
    flat = (own_x == 0) | (own_y == 0)
    correlation = np.where(flat, np.nan, both / np.sqrt(np.where(flat, 1.0, own_x) * np.where(flat, 1.0, own_y)))
    return pd.DataFrame({"symbol_a": names_a[i], "symbol_b": names_b[j], "weeks": n.astype("int64"),
                         "covariance": (both / (n - 1)).round(10) + 0.0, "correlation": correlation.clip(-1, 1).round(10) + 0.0})


def return_correlations(returns: DataFrame, block: int = SYMBOL_BLOCK) -> DataFrame:
    """Covariance and correlation of the returns of every two symbols with at least two common weeks.

    Symbols are dealt into blocks, and each pair of blocks is one task of matrix
    products, so a symbol's returns are sent once per block, not once per partner.
    The correlation is NULL if one of the two never changes over the common weeks.
    """
    n_blocks = returns.select("ts_code").distinct().count() // block + 1
    week = F.datediff("trade_date", F.lit("1970-01-01").cast("date"))
    series = (returns.groupBy("ts_code").agg(F.sort_array(F.collect_list(F.struct(week.alias("week"), "return_pct"))).alias("s"))
              .select("ts_code", F.col("s.week").alias("weeks"), F.col("s.return_pct").alias("returns"),
                      F.pmod(F.xxhash64("ts_code"), F.lit(n_blocks)).cast("int").alias("block")))
    dealt = (series.withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
             .withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}))

    def correlate(rows: pd.DataFrame) -> pd.DataFrame:
        a, b = rows[rows["block"] == rows["low"]], rows[rows["block"] == rows["high"]]
        if a.empty or b.empty:
            return pd.DataFrame(columns=CORRELATIONS.replace(",", "").split()[::2])
        if rows["low"].iloc[0] == rows["high"].iloc[0]:
            return _correlate(a, a)
        return pd.concat([_correlate(a, b), _correlate(b, a)])

    pairs = dealt.groupBy("low", "high").applyInPandas(correlate, CORRELATIONS)
    return pairs.withColumn("correlation", F.nanvl("correlation", F.lit(None).cast("double")))


FEATURES = ["TMC", "pb", "profit_yoy", "last_return"]


def _centred_rank(column: str) -> Column:
    """A value's place in its month from -0.5 to 0.5, equal values sharing their mean place; 0 for NULL."""
    month = Window.partitionBy("trade_date")
    ordered = month.orderBy(F.asc_nulls_last(column))
    n = F.count(column).over(month)
    place = (F.rank().over(ordered) + F.count(column).over(ordered)) / 2      # first and last place of the equal values
    return F.when(F.col(column).isNotNull() & (n > 1), (place - 1) / (n - 1) - 0.5).otherwise(F.lit(0.0))


@F.pandas_udf(ArrayType(DoubleType()))
def _ridge_weights(sums: pd.Series) -> pd.Series:
    """Weights of a ridge regression from the upper triangle of x'x, followed by x'y."""
    size = len(FEATURES) + 1
    upper = np.triu_indices(size)
    out = []
    for values in sums:
        squares = np.zeros((size, size))
        squares[upper] = values[:-size]
        squares = squares + np.triu(squares, 1).T + np.eye(size)
        out.append(np.linalg.solve(squares, values[-size:]))
    return pd.Series(out)


def return_forecast(panel: DataFrame) -> DataFrame:
    """Forecasts the next monthly return of every stock of the universe by a ridge regression on ranked features.

    The regression of a month learns from all returns known by then. Its sums are
    additive, so every return is added once, in the month it became known, and the
    months are accumulated. Months before the first known return have no forecast.
    """
    symbol = Window.partitionBy("ts_code").orderBy("trade_date")
    rows = (panel.withColumn("last_return", F.lag("next_return").over(symbol))
            .withColumn("known", F.lead("trade_date").over(symbol)).filter("in_universe"))
    rows = rows.select("ts_code", "trade_date", "known", "next_return", *[_centred_rank(c).alias(f"x_{c}") for c in FEATURES])
    x = [F.lit(1.0), *[F.col(f"x_{c}") for c in FEATURES]]
    products = [a * b for i, a in enumerate(x) for b in x[i:]] + [a * F.col("next_return") for a in x]
    names = [f"s{i}" for i in range(len(products))]
    learned = (rows.filter("next_return is not null").groupBy(F.col("known").alias("month"))
               .agg(F.count(F.lit(1)).alias("n"), *[F.sum(p).alias(s) for p, s in zip(products, names)]))
    # One row per month from here on, so one task accumulates them all.
    so_far = Window.orderBy("month").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    months = (learned.withColumn("asked", F.lit(False))
              .unionByName(rows.select(F.col("trade_date").alias("month"), F.lit(True).alias("asked")).distinct(),
                           allowMissingColumns=True)
              .select("month", "asked", F.sum("n").over(so_far).alias("train_rows"),
                      F.array(*[F.sum(s).over(so_far) for s in names]).alias("sums"))
              .filter("asked and train_rows > 0")
              .select(F.col("month").alias("trade_date"), "train_rows", _ridge_weights("sums").alias("weights")))
    forecast = sum((F.col("weights")[i] * v for i, v in enumerate(x)), F.lit(0.0))
    return rows.join(months, "trade_date").select("ts_code", "trade_date", round_half_even(forecast, 10).alias("forecast"),
                                                  "next_return", "train_rows")


# DuckDB statements over the raw tables that state what the tables above hold.

INDUSTRY_INDICES_SQL = f"""
WITH {rs.adjusted_ctes()},
picked AS (
  SELECT q.ts_code, q.trade_date, q.close, q.pre_close, b.* EXCLUDE (ts_code, trade_date),
         row_number() OVER (PARTITION BY q.ts_code, q.trade_date
                            ORDER BY b.trade_date DESC, {fd._FUNDAMENTALS_REST}) AS pick
  FROM resolved q JOIN basic_history b
    ON b.ts_code = q.ts_code AND b.trade_date < strftime(q.trade_date, '%Y%m%d')
  WHERE q.close > 0 AND q.pre_close > 0),
members AS (
  SELECT trade_date, industry, total_share * pre_close AS weight, close / pre_close - 1 AS change FROM picked
  WHERE pick = 1 AND regexp_matches(ts_code, '^(6[^8]|3|0)') AND area IS NOT NULL AND NOT contains(name, 'ST')
    AND total_share > 0),
days AS (
  SELECT scope, industry, trade_date, count(*) AS members, sum(weight) AS market_value,
         sum(weight * change) / sum(weight) AS change
  FROM (SELECT 'market' AS scope, NULL AS industry, trade_date, weight, change FROM members UNION ALL
        SELECT 'industry', industry, trade_date, weight, change FROM members WHERE industry IS NOT NULL)
  GROUP BY ALL)
SELECT scope, industry, trade_date, members, market_value, round(change * 100, 10) AS return_pct,
       1000 * product(1 + change) OVER (PARTITION BY scope, industry ORDER BY trade_date) AS level
FROM days
"""

RETURN_CORRELATIONS_SQL = f"""
WITH {rs.adjusted_ctes()},
weeks AS (SELECT ts_code, trade_date, close FROM ({br._rollup_sql('weekly', 'adjusted')}) WHERE close > 0),
returns AS (
  SELECT w.ts_code, w.trade_date, round((w.close / p.close - 1) * 100, 10) AS change
  FROM weeks w JOIN weeks p ON p.ts_code = w.ts_code AND p.trade_date = w.trade_date - 7)
SELECT a.ts_code AS symbol_a, b.ts_code AS symbol_b, count(*) AS weeks,
       round(covar_samp(a.change, b.change), 10) AS covariance,
       CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
            THEN round(corr(a.change, b.change), 10) END AS correlation
FROM returns a JOIN returns b ON b.trade_date = a.trade_date AND a.ts_code < b.ts_code
GROUP BY ALL HAVING count(*) >= 2
"""
