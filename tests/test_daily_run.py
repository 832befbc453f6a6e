"""The daily run resumes stage by stage and a rerun changes nothing."""

from __future__ import annotations

from pathlib import Path

import pytest

from barsmith import schemas
from barsmith.operators.master import build_security_master
from barsmith.plans import jobs
from barsmith.plans import pipelines as pl
from barsmith.plans.jobs import raw_feeds
from barsmith.sources import storage
from barsmith.sources.tables import read_feed, read_parquet_table
from landed import scale_dir


def test_rerun_skips_every_stage_and_returns_the_same_rows(spark):
    sf_dir = scale_dir("sf0.001")
    raw = raw_feeds(spark, sf_dir)
    stored = read_feed(spark, sf_dir, "stored_bars")
    root = storage.new_run_dir(spark, "daily_run_test")
    first = pl.daily_market_run(spark, raw, stored, root, "2026-12-31")
    assert all(first.written.values())
    rows = sorted(read_parquet_table(spark, first.bar_table, schemas.BARS).collect())
    second = pl.daily_market_run(spark, raw, stored, root, "2026-12-31")
    assert not any(second.written.values())
    assert sorted(read_parquet_table(spark, second.bar_table, schemas.BARS).collect()) == rows


def test_resume_starts_at_the_first_stage_without_output(spark):
    sf_dir = scale_dir("sf0.001")
    raw = raw_feeds(spark, sf_dir)
    stored = read_feed(spark, sf_dir, "stored_bars")
    root = storage.new_run_dir(spark, "daily_run_resume")
    storage.write_snapshot(build_security_master(raw), f"{root}/master", "20261231")
    run = pl.daily_market_run(spark, raw, stored, root, "2026-12-31")
    assert run.written == {"master": False, "history": True, "bars": True, "bar_table": True}


def test_lazy_composition_equals_the_written_run(spark):
    sf_dir = scale_dir("sf0.001")
    raw = raw_feeds(spark, sf_dir)
    stored = read_feed(spark, sf_dir, "stored_bars")
    _, merged = pl.build_market_tables(raw, "2010-01-01", "2026-12-31", existing=stored)
    run = pl.daily_market_run(spark, raw, stored, storage.new_run_dir(spark, "lazy_vs_run"), "2026-12-31")
    assert sorted(merged.collect()) == sorted(read_parquet_table(spark, run.bar_table, schemas.BARS).collect())


def test_the_next_day_merges_into_the_last_bar_table(spark, capsys):
    sf_dir = scale_dir("sf0.001")
    raw, root = raw_feeds(spark, sf_dir), storage.new_run_dir(spark, "two_days")
    first = pl.daily_market_run(spark, raw, read_feed(spark, sf_dir, "stored_bars"), root, "2026-12-31")
    second = pl.daily_market_run(spark, raw, spark.createDataFrame([], schemas.BARS), root, "2027-01-04")
    assert all(second.written.values())
    rows = sorted(read_parquet_table(spark, first.bar_table, schemas.BARS).collect())
    assert sorted(read_parquet_table(spark, second.bar_table, schemas.BARS).collect()) == rows
    assert f"bar table 2027-01-04: {len(rows)} rows" in capsys.readouterr().out


@pytest.mark.parametrize("name", ["build_security_master", "fetch_universe_history", "export_master_csv", "daily_market_run",
                                  "replay_daily_runs", "archive_daily_quotes", "universe_history"])
def test_a_second_call_in_the_same_folder_writes_nothing(spark, name):
    work = storage.new_run_dir(spark, "twice")
    written = lambda: {p: p.stat().st_mtime_ns for p in Path(work).rglob("*")}
    first = sorted(getattr(jobs, name)(spark, scale_dir("sf0.001"), work).collect(), key=str)
    before = written()
    assert sorted(getattr(jobs, name)(spark, scale_dir("sf0.001"), work).collect(), key=str) == first
    assert before and written() == before


def test_readers_of_the_archive_pass_over_unfinished_runs(spark):
    root = storage.new_run_dir(spark, "archive_stopped")
    quotes = lambda close: spark.createDataFrame(
        [("600000.SH", "2024-01-02", close)], "ts_code string, trade_date string, close double").selectExpr(
        "ts_code", "to_date(trade_date) trade_date", *[f"close as {m}" for m in schemas.MEASURES])
    pl.archive_daily_quotes(spark, quotes(1.0), root)
    pl.archive_daily_quotes(spark, quotes(2.0), root)
    assert [r.close for r in pl.read_quote_archive(spark, root).collect()] == [2.0]
    Path(storage.version_path(root, 1), "_SUCCESS").unlink()          # as if the second run had been stopped
    assert [r.close for r in pl.read_quote_archive(spark, root).collect()] == [1.0]
    assert pl.archive_daily_quotes(spark, quotes(2.0), root) == ["20240102"]
    assert [r.close for r in pl.read_quote_archive(spark, root).collect()] == [2.0]
