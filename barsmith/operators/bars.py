"""The bar table: daily rows plus weekly, monthly, quarterly and yearly OHLCV bars.

Plan shape. The daily input is hash-partitioned once by ``ts_code``. Every row is
then expanded into one (cycle, period end) pair per cycle, aggregated per
(ts_code, cycle, period end) and chained with ``lag`` per (ts_code, cycle). Both
the aggregate and the window are satisfied by the ``ts_code`` partitioning, so
the whole roll-up costs one exchange, and the partial aggregate before the final
one sees each symbol's consecutive days together. Partitioning by symbol is safe
here because the input holds one row per symbol and trading day: a symbol's rows
are bounded by the calendar, however many times its history was re-delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import (
    exact_sum_or_zero,
    first_non_null,
    last_non_null,
    parse_date,
    pct_change,
    period_end,
    price_change,
)
from barsmith.operators.tasks import tasks_for

BAR_COLUMNS = [f.name for f in schemas.BARS.fields]

#: Bytes of quotes that one task rolls up. Its hash tables and sorts take about 25 times as much memory.
TASK_BYTES = 8 << 20


def _as_date(df: DataFrame) -> DataFrame:
    if dict(df.dtypes)["trade_date"] == "string":
        return df.withColumn("trade_date", parse_date("trade_date", "trade_date"))
    return df


def deal_by_symbol(daily: DataFrame) -> DataFrame:
    """Hash-partitions ``daily`` by ``ts_code`` into tasks that stay small however large the table is.

    A small table is left to adaptive execution.
    """
    tasks = tasks_for(daily, TASK_BYTES)
    return daily.repartition("ts_code") if tasks is None else daily.repartition(tasks, "ts_code")


def period_rows(daily: DataFrame, cycles: Sequence[str] = schemas.PERIOD_CYCLES) -> DataFrame:
    """Each daily row once per cycle, tagged with the cycle and its period end.

    The 'daily' cycle, when asked for, is the row itself, dated on its own day.
    """
    d = F.col("trade_date")
    pairs = F.array(*[F.struct(F.lit(c).alias("cycle"), period_end(d, c).alias("period_end")) for c in cycles])
    return daily.select("ts_code", "trade_date", *schemas.MEASURES, F.inline(pairs))


def aggregate_periods(expanded: DataFrame) -> DataFrame:
    """One bar per symbol, cycle and period.

    For calendar cycles: open is the first non-NULL open by date, close the last
    non-NULL close, high and low the extremes, vol and amount exact sums of the
    non-NULL values (0 if none). A 'daily' group is a single trading day and keeps
    the vendor's nine measures as they are; a day that occurs twice fails the job.
    Daily rows ride in the same aggregate so that one scan and one shuffle of the
    daily input serve all five cycles.
    """
    d = F.col("trade_date")
    daily = F.col("cycle") == "daily"

    def daily_only(c: str) -> Column:
        return F.max(F.when(daily, F.col(c))).alias(f"_daily_{c}")

    def periods_only(c: str) -> Column:
        return F.when(~daily, F.col(c))

    agg = (expanded.groupBy("ts_code", "cycle", "period_end")
           .agg(first_non_null("open", d).alias("open"),
                F.max("high").alias("high"),
                F.min("low").alias("low"),
                last_non_null("close", d).alias("close"),
                exact_sum_or_zero(periods_only("vol")).alias("_sum_vol"),
                exact_sum_or_zero(periods_only("amount")).alias("_sum_amount"),
                *[daily_only(c) for c in ("pre_close", "change", "pct_chg", "vol", "amount")],
                F.count(F.lit(1)).alias("_days")))
    repeated = daily & (F.col("_days") > 1)
    checked_end = F.when(repeated, F.raise_error(F.concat(
        F.lit("repeated trading day in the daily input: "), F.col("ts_code"), F.lit(" "),
        F.col("period_end").cast("string")))).otherwise(F.col("period_end"))
    return agg.select(
        "ts_code", checked_end.alias("trade_date"), "cycle", "open", "high", "low", "close",
        F.col("_daily_pre_close").alias("pre_close"),
        F.col("_daily_change").alias("change"),
        F.col("_daily_pct_chg").alias("pct_chg"),
        F.when(daily, F.col("_daily_vol")).otherwise(F.col("_sum_vol")).alias("vol"),
        F.when(daily, F.col("_daily_amount")).otherwise(F.col("_sum_amount")).alias("amount"))


def drop_incomplete_bars(bars: DataFrame) -> DataFrame:
    """Drops a calendar period whose open, high, low or close is NULL; daily rows all stay."""
    complete = (F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull()
                & F.col("close").isNotNull())
    return bars.filter(F.col("trade_date").isNotNull() & ((F.col("cycle") == "daily") | complete))


def previous_close(bars: DataFrame) -> DataFrame:
    """pre_close is the previous kept bar's close in the same symbol and cycle, 0 for the first.

    change and pct_chg are recomputed from it and rounded half to even. Daily
    rows keep the vendor's pre_close, change and pct_chg.
    """
    chain = Window.partitionBy("ts_code", "cycle").orderBy("trade_date")
    daily = F.col("cycle") == "daily"
    pre = F.coalesce(F.lag("close").over(chain), F.lit(0.0))
    with_pre = bars.withColumn("pre_close", F.when(daily, F.col("pre_close")).otherwise(pre))
    return (with_pre
            .withColumn("change", F.when(daily, F.col("change"))
                        .otherwise(price_change("close", "pre_close")))
            .withColumn("pct_chg", F.when(daily, F.col("pct_chg"))
                        .otherwise(pct_change("close", "pre_close")))
            .select(*BAR_COLUMNS))


def resample(daily: DataFrame, cycles: Sequence[str] = schemas.PERIOD_CYCLES,
             partitioned: bool = False) -> DataFrame:
    """Bars of the given cycles, each built from the daily rows.

    ``partitioned=True`` says that the input is already hash-partitioned by
    ``ts_code``; otherwise it is repartitioned here, once for all cycles.
    """
    daily = _as_date(daily)
    if not partitioned:
        daily = deal_by_symbol(daily)
    bars = drop_incomplete_bars(aggregate_periods(period_rows(daily, cycles)))
    return previous_close(bars)


def weekly_bars(daily: DataFrame) -> DataFrame:
    """Saturday-to-Friday weeks, dated on the Friday."""
    return resample(daily, ["weekly"])


def monthly_bars(daily: DataFrame) -> DataFrame:
    return resample(daily, ["monthly"])


def quarterly_bars(daily: DataFrame) -> DataFrame:
    """Calendar quarters built from daily rows, never from finished months."""
    return resample(daily, ["quarterly"])


def yearly_bars(daily: DataFrame) -> DataFrame:
    return resample(daily, ["yearly"])


def daily_bars(daily: DataFrame) -> DataFrame:
    """Daily rows as bars: the vendor's nine measures unchanged, cycle 'daily'."""
    daily = _as_date(daily)
    return daily.select("ts_code", "trade_date", F.lit("daily").alias("cycle"), *schemas.MEASURES)


def stack_cycles(*frames: DataFrame) -> DataFrame:
    """Stacks bar frames of several cycles into one long table (UNION ALL by name)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def conform_bars(df: DataFrame) -> DataFrame:
    """Selects and casts the twelve bar columns in table order; a missing column fails."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BARS.fields])


def build_bars(daily: DataFrame) -> DataFrame:
    """Daily rows plus the four calendar roll-ups, as one bar table.

    Input that already carries a ``cycle`` column is bar data and is returned as
    it is (conformed to the bar schema). A repeated (ts_code, trade_date) in the
    daily input fails the job; the check is folded into the aggregate.
    """
    if "cycle" in daily.columns:
        return conform_bars(daily)
    return resample(daily, schemas.CYCLES)


def cycle_rank(c: str | Column = "cycle") -> Column:
    """Position of a cycle in the bar table's listing order."""
    c = F.col(c) if isinstance(c, str) else c
    out = F.lit(len(schemas.CYCLES))
    for i, name in reversed(list(enumerate(schemas.CYCLES))):
        out = F.when(c == name, F.lit(i)).otherwise(out)
    return out


def sort_bars(bars: DataFrame) -> DataFrame:
    """Orders bars daily, weekly, monthly, quarterly, yearly, then by symbol and date; for export."""
    return bars.orderBy(cycle_rank(), "ts_code", "trade_date")


# DuckDB statements that state what the roll-ups return, over the raw quote table.

_PERIOD_END_SQL = {
    "weekly": "trade_date + CAST((12 - isodow(trade_date)) % 7 AS INT)",
    "monthly": "last_day(trade_date)",
    "quarterly": "last_day(date_trunc('quarter', trade_date) + INTERVAL 2 MONTH)",
    "yearly": "make_date(year(trade_date), 12, 31)",
}


def _rollup_sql(cycle: str, source: str = "resolved") -> str:
    return f"""
SELECT ts_code, trade_date, cycle, open, high, low, close, pre_close,
       round_even((close - pre_close) * 100, 0) / 100 + 0 AS change,
       CASE WHEN pre_close <> 0 THEN round_even((close - pre_close) / pre_close * 100 * 100, 0) / 100 + 0
            ELSE 0 END AS pct_chg,
       vol, amount
FROM (
  SELECT *, coalesce(lag(close) OVER (PARTITION BY ts_code ORDER BY trade_date), 0) AS pre_close
  FROM (
    SELECT ts_code, ({_PERIOD_END_SQL[cycle]})::DATE AS trade_date, '{cycle}' AS cycle,
           arg_min(open, CASE WHEN open IS NOT NULL THEN trade_date END) AS open,
           max(high) AS high, min(low) AS low,
           arg_max(close, CASE WHEN close IS NOT NULL THEN trade_date END) AS close,
           coalesce(CAST(sum(CAST(vol AS DECIMAL(28,6))) AS DOUBLE), 0) AS vol,
           coalesce(CAST(sum(CAST(amount AS DECIMAL(28,6))) AS DOUBLE), 0) AS amount
    FROM {source} GROUP BY ts_code, {_PERIOD_END_SQL[cycle]})
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL)
"""


def bars_sql(source: str = "resolved") -> str:
    """All five cycles built from the daily rows named ``source``."""
    daily = (f"SELECT ts_code, trade_date, 'daily' AS cycle, open, high, low, close, pre_close, change, "
             f"pct_chg, vol, amount FROM {source}")
    return " UNION ALL ".join([daily] + [_rollup_sql(c, source) for c in schemas.PERIOD_CYCLES])


def _with_resolved(body: str) -> str:
    from barsmith.operators.quotes import RESOLVED_QUOTES_CTE
    return f"WITH {RESOLVED_QUOTES_CTE} {body}"


WEEKLY_BARS_SQL = _with_resolved(_rollup_sql("weekly"))
MONTHLY_BARS_SQL = _with_resolved(_rollup_sql("monthly"))
QUARTERLY_BARS_SQL = _with_resolved(_rollup_sql("quarterly"))
YEARLY_BARS_SQL = _with_resolved(_rollup_sql("yearly"))
BUILD_BARS_SQL = _with_resolved(bars_sql())
