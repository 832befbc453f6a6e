"""Physical plans keep their intended shape: few exchanges, pushed filters, no Python evaluation."""

from __future__ import annotations

import re

import pytest

from barsmith.operators import bars as br
from barsmith.operators import feeds as fd
from barsmith.operators import quotes as qt
from barsmith.operators.master import build_security_master
from barsmith.plans import jobs
from barsmith.plans import pipelines as pl
from barsmith.sources.tables import read_feed
from landed import scale_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    """The plan as ``explain("formatted")`` prints it, with every pushed filter spelled out."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchanges(plan: str) -> list[str]:
    return re.findall(r"Exchange (hashpartitioning\([^)]*\)|SinglePartition|rangepartitioning\([^)]*\))", plan)


@pytest.fixture(scope="module")
def raw(spark):
    return read_feed(spark, scale_dir("sf0.01"), "quote_history")


def test_bars_take_one_scan_and_two_exchanges(raw):
    plan = plan_of(br.build_bars(qt.resolve_quote_deliveries(raw).drop("file_name")))
    assert plan.count("FileScan parquet") == 1
    kinds = exchanges(plan)
    assert len(kinds) == 2, kinds
    assert any(k.startswith("hashpartitioning(ts_code") and "trade_date" in k for k in kinds)
    assert any(re.fullmatch(r"hashpartitioning\(ts_code#\d+, \d+\)", k) for k in kinds)


def test_resolution_limits_each_group_before_the_shuffle(raw):
    plan = plan_of(qt.resolve_quote_deliveries(raw))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_no_python_evaluation_anywhere(spark):
    sf_dir = scale_dir("sf0.01")
    for name in ("build_bars", "build_security_master", "universe_bars", "top_movers", "trading_gaps",
                 "refresh_bars", "bar_upsert_changes", "extract_novelty"):
        df = getattr(jobs, name)(spark, sf_dir)
        plan = plan_of(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_latest_day_filter_reaches_the_scan(raw):
    plan = formatted_plan(fd.latest_quotes_from_extracts(raw))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(trade_date,ScalarSubquery", plan), plan


def test_universe_is_narrowed_before_resolution(spark, raw):
    raw_feeds = jobs.raw_feeds(spark, scale_dir("sf0.01"))
    master = build_security_master(raw_feeds)
    df = pl.universe_history_from_extracts(master, raw, "2010-01-01", "2026-12-31")
    pushed = formatted_plan(df)
    assert "GreaterThanOrEqual(trade_date,20100101)" in pushed and "LessThanOrEqual(trade_date,20261231)" in pushed
    plan = plan_of(df)
    assert plan.index("WindowGroupLimit") < plan.index("Join"), "the semi-join must sit below delivery resolution"


def test_column_pruning_reaches_the_scan(raw):
    plan = plan_of(qt.extract_inventory(raw))
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", read_schema)) == {"ts_code", "trade_date", "file_name"}


def test_no_unpartitioned_window_outside_the_calendar(spark):
    sf_dir = scale_dir("sf0.01")
    frames = {
        "bars": jobs._bars(spark, sf_dir),
        "master": jobs._master(spark, sf_dir),
        "universe bars": jobs._universe_bars(spark, sf_dir),
        "top movers": jobs.top_movers(spark, sf_dir),
        "latest bar per cycle": jobs.latest_bar_per_cycle(spark, sf_dir),
        "extract novelty": jobs.extract_novelty(spark, sf_dir),
    }
    for name, df in frames.items():
        windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan_of(df))
        assert windows and all(w.strip() for w in windows), (name, windows)


def test_no_quotes_are_dealt_out_by_symbol_alone(spark, sf001):
    """Without a broadcast, one symbol's deliveries still spread over many tasks."""
    import re

    from barsmith.plans import pipelines
    from barsmith.sources.tables import Feeds

    quotes = Feeds(spark, sf001).quote_history
    symbols = quotes.select("ts_code").distinct()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history = pipelines.universe_history_from_extracts(symbols, quotes, "2010-01-01", "2030-01-01")
        plan = history._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any("_share" in d for d in dealt) and any("trade_date" in d for d in dealt)
    assert sum(re.fullmatch(r"ts_code#\d+, \d+", d) is not None for d in dealt) <= 1      # the symbols' own distinct
