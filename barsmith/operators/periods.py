"""Bars kept current from mergeable periods instead of whole histories.

A partial period is what a week, month, quarter or year needs to go on: its first
open and last close with their days, its extremes and its exact sums. Partials of
different days merge into one, so a new trading day costs its own rows. Only a
correction needs daily rows again, those of the corrected symbol's period, and a
bar's ``pre_close`` is linked again from the periods alone.

Known quotes carry the ``year`` of their day. Stored partitioned by it, a refresh
opens the years that hold corrections or deliveries and no others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import extract_date_text
from barsmith.functions.expressions import EXACT_SUM_TYPE
from barsmith.operators.bars import daily_bars, deal_by_symbol, drop_incomplete_bars, period_rows, previous_close

DAY = ["ts_code", "trade_date"]
PERIOD = ["ts_code", "cycle", "period_end"]


def with_year(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("year", F.year("trade_date"))


def _merged(rows: DataFrame) -> DataFrame:
    exact = lambda c: F.sum(c).cast(EXACT_SUM_TYPE).alias(c)
    return rows.groupBy(*PERIOD).agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("high").alias("high"),
                                     F.min("low").alias("low"), exact("vol"), exact("amount"))


def _expanded(daily: DataFrame) -> DataFrame:
    """Every daily row as a partial of each of its four periods."""
    dated = lambda c: F.when(F.col(c).isNotNull(), F.struct("trade_date", F.col(c).alias("price")))
    exact = lambda c: F.coalesce(F.col(c).cast(EXACT_SUM_TYPE), F.lit(0).cast(EXACT_SUM_TYPE)).alias(c)
    return period_rows(daily).select(*PERIOD, dated("open").alias("first"), dated("close").alias("last"), "high", "low",
                                     exact("vol"), exact("amount"))


def partial_periods(daily: DataFrame) -> DataFrame:
    """The partial period of every symbol, cycle and period in ``daily``, one row per symbol and day.

    The days are shuffled by symbol before each becomes part of four periods.
    """
    return _merged(_expanded(deal_by_symbol(daily)))


def merge_periods(*partials: DataFrame) -> DataFrame:
    """Partials of disjoint days as one table."""
    rows = partials[0]
    for p in partials[1:]:
        rows = rows.unionByName(p)
    return _merged(rows)


def period_bars(partials: DataFrame) -> DataFrame:
    """The bars of complete periods, each linked to the one before."""
    bars = partials.select("ts_code", F.col("period_end").alias("trade_date"), "cycle", F.col("first.price").alias("open"),
                           "high", "low", F.col("last.price").alias("close"), F.col("vol").cast("double").alias("vol"),
                           F.col("amount").cast("double").alias("amount"),
                           *[F.lit(None).cast("double").alias(c) for c in ("pre_close", "change", "pct_chg")])
    return previous_close(drop_incomplete_bars(bars))


def bars_from_periods(known: DataFrame, partials: DataFrame) -> DataFrame:
    """The bar table: the known daily quotes and the bars of their periods."""
    return daily_bars(known).unionByName(period_bars(partials))


def changed_days(known: DataFrame, delivered: DataFrame) -> DataFrame:
    """Resolved rows of new extracts that add to ``known`` or correct it, and whether the day is ``fresh``.

    A delivery counts if its extract is later than the known row's, by date and then
    name, and its measures differ. The join leaves out the year, which follows from the
    day, so that resolved deliveries stay where their resolution dealt them.
    """
    rank = lambda name: F.struct(extract_date_text(name), F.col(name))
    old = known.select(*DAY, F.struct(*schemas.MEASURES).alias("_known"), F.col("file_name").alias("_file"))
    fresh = F.col("_file").isNull()
    differs = ~F.struct(*schemas.MEASURES).eqNullSafe(F.col("_known"))
    return (with_year(delivered.join(old, DAY, "left"))
            .filter(fresh | ((rank("file_name") > rank("_file")) & differs))
            .select(*delivered.columns, "year", fresh.alias("fresh")))


def apply_changes(known: DataFrame, changes: DataFrame) -> DataFrame:
    """The known quotes with all changes."""
    return known.join(changes.select(*DAY, "year"), [*DAY, "year"], "left_anti").unionByName(changes.drop("fresh"))


def refresh_periods(partials: DataFrame, known: DataFrame, changes: DataFrame) -> DataFrame:
    """The partials after ``changes`` to ``known``, equal to those of all quotes after them.

    Fresh days are merged in. Periods with a corrected day are built again from their
    own daily rows; all other periods stay as they are.
    """
    corrected = period_rows(changes.filter(~F.col("fresh"))).select(*PERIOD).distinct()
    # A week may begin in the year before the one it ends in.
    first_day = F.when(F.col("cycle") == "weekly", F.date_sub("period_end", 6)).otherwise(F.col("period_end"))
    years = corrected.select("ts_code", F.explode(F.array(F.year("period_end"), F.year(first_day))).alias("year")).distinct()
    few = [r["year"] for r in years.select("year").distinct().collect()]        # calendar years
    years = F.broadcast(years)          # at most one row per symbol and calendar year, against all quotes
    theirs = apply_changes(known.filter(F.col("year").isin(few)).join(years, ["ts_code", "year"], "left_semi"),
                           changes.join(years, ["ts_code", "year"], "left_semi"))
    again = partial_periods(theirs).join(corrected, PERIOD, "left_semi")
    fresh = partial_periods(changes.filter("fresh")).join(corrected, PERIOD, "left_anti")
    kept = partials.join(corrected, PERIOD, "left_anti")
    grown = kept.join(fresh.select(*PERIOD), PERIOD, "left_semi")
    return (kept.join(fresh.select(*PERIOD), PERIOD, "left_anti").unionByName(again)
            .unionByName(merge_periods(grown, fresh)))
