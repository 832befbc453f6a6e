"""Bars kept current from partial periods equal a full rebuild, and a refresh reads only what changed."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest

from barsmith import schemas
from barsmith.operators import periods as pd
from barsmith.operators.bars import build_bars
from barsmith.operators.quotes import resolve_quote_deliveries
from barsmith.sources import storage


def extract(chosen: random.Random, day: dt.date, days: list[dt.date]) -> list[tuple]:
    """Made-up quotes of one extract file: random symbols and days, some measures missing."""
    rows = {}
    for _ in range(chosen.randint(5, 60)):
        d, code = chosen.choice(days), f"60000{chosen.randint(0, 3)}.SH"
        values = [None if chosen.random() < 0.1 else round(chosen.uniform(1, 20), 2) for _ in schemas.MEASURES]
        rows[code, d] = (code, f"{d:%Y%m%d}", *values, f"history_b{chosen.randint(0, 9):03d}_{day:%Y%m%d}.csv")
    return list(rows.values())


def rows(df) -> list:
    return sorted((tuple(r) for r in df.select(*[f.name for f in schemas.BARS.fields]).collect()), key=str)


@pytest.mark.parametrize("seed", range(4))
def test_refreshes_equal_a_rebuild(spark, seed):
    """Four extracts in random order of their dates; late old ones must not overwrite newer values."""
    chosen = random.Random(seed)
    days = [dt.date(2019, 12, 20) + dt.timedelta(i) for i in range(400)]
    root, everything = storage.new_run_dir(spark, "periods"), []
    known = partials = None
    for step in range(4):
        raw = extract(chosen, dt.date(2021, 1, chosen.randint(1, 28)), days)
        everything += raw
        delivered = resolve_quote_deliveries(spark.createDataFrame(raw, schemas.QUOTE_HISTORY))
        if known is None:
            new_known, new_partials = pd.with_year(delivered), pd.partial_periods(delivered)
        else:
            changes = pd.changed_days(known, delivered).cache()
            new_known, new_partials = pd.apply_changes(known, changes), pd.refresh_periods(partials, known, changes)
        new_known.write.partitionBy("year").parquet(f"{root}/known{step}")
        new_partials.write.parquet(f"{root}/partials{step}")
        known, partials = (spark.read.parquet(f"{root}/{name}{step}") for name in ("known", "partials"))
    rebuilt = build_bars(resolve_quote_deliveries(spark.createDataFrame(everything, schemas.QUOTE_HISTORY)).drop("file_name"))
    assert rows(pd.bars_from_periods(known, partials)) == rows(rebuilt)


def test_a_correction_reads_only_its_years(spark):
    root = storage.new_run_dir(spark, "periods")
    quotes = [("600000.SH", f"{y}0302", *[float(y)] * 9, "history_b000_20210101.csv") for y in range(2010, 2021)]
    known = pd.with_year(resolve_quote_deliveries(spark.createDataFrame(quotes, schemas.QUOTE_HISTORY)))
    known.write.partitionBy("year").parquet(f"{root}/known")
    known = spark.read.parquet(f"{root}/known")
    late = [("600000.SH", "20150302", *[1.0] * 9, "history_b000_20210201.csv")]
    changes = pd.changed_days(known, resolve_quote_deliveries(spark.createDataFrame(late, schemas.QUOTE_HISTORY)))
    changes.write.parquet(f"{root}/changes")
    changes = spark.read.parquet(f"{root}/changes")
    assert [r.fresh for r in changes.collect()] == [False]
    refreshed = pd.refresh_periods(pd.partial_periods(known), known, changes)
    plan = refreshed._jdf.queryExecution().optimizedPlan().toString() + refreshed._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*year#\d+ (IN \(2015\)|= 2015)", plan), plan
    assert refreshed.count() == 44


def test_quoted_days_merge_from_run_to_run(spark):
    """Two overlapping runs of made-up days, some before 1970 and after 2060, count like one."""
    from barsmith.operators.analytics import day_coverage, merge_quoted_days, quoted_days

    chosen = random.Random(9)
    days = [dt.date(1969, 1, 1) + dt.timedelta(i * 211) for i in range(170)]
    rows = [(f"60000{chosen.randint(0, 4)}.SH", chosen.choice(days)) for _ in range(600)]
    frame = lambda own: spark.createDataFrame(own, "ts_code string, trade_date date")
    merged = merge_quoted_days(quoted_days(frame(rows[:400])), quoted_days(frame(rows[300:])))
    expected = []
    for code in {c for c, _ in rows}:
        own = {d for c, d in rows if c == code}
        market = {d for _, d in rows if d >= min(own)}
        expected.append((code, min(own), len(market), len(own), len(market - own)))
    calendar = frame(rows).select("trade_date").distinct()
    assert sorted(tuple(r) for r in day_coverage(merged, calendar).collect()) == sorted(expected)
