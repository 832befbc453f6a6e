"""The command line runs a named job and the daily run on a folder of tables."""

from __future__ import annotations

from barsmith import schemas
from barsmith.__main__ import main
from barsmith.plans import jobs
from barsmith.sources import storage
from barsmith.sources.tables import read_parquet_table
from landed import scale_dir


def test_job_command_writes_the_job_result(spark):
    sf_dir = scale_dir("sf0.001")
    out = storage.new_run_dir(spark, "cli_job")
    assert main(["job", "weekly_bars", "--tables", sf_dir, "--out", out]) == 0
    written = read_parquet_table(spark, out, schemas.BARS)
    assert sorted(written.collect()) == sorted(jobs.weekly_bars(spark, sf_dir).collect())


def test_daily_run_command_writes_every_stage(spark):
    sf_dir = scale_dir("sf0.001")
    work = storage.new_run_dir(spark, "cli_run")
    assert main(["daily-run", "--tables", sf_dir, "--work", work, "--as-of", "2026-12-31"]) == 0
    for stage in ("master", "history", "bars", "bar_table"):
        assert storage.snapshot_dates(spark, f"{work}/{stage}") == ["20261231"]
