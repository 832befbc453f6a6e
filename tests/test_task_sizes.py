"""Tasks that roll quotes up keep their size: a larger table makes more of them."""

from __future__ import annotations

import re

import pytest

from barsmith.operators import bars as br
from barsmith.operators.quotes import resolve_quote_deliveries
from barsmith.plans import jobs
from barsmith.sources import storage
from landed import scale_dir


def tasks_by_symbol(df) -> list[int]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [int(n) for n in re.findall(r"hashpartitioning\(ts_code#\d+, (\d+)\), REPARTITION_BY_NUM", plan)]


def test_ten_times_the_quotes_make_ten_times_the_tasks(spark, monkeypatch):
    root = storage.new_run_dir(spark, "task_sizes")
    for n in (3_000, 30_000):
        (spark.range(n).selectExpr("concat(id % 300, '.SH') AS ts_code", "date_add(date'2020-01-01', int(id / 300)) AS trade_date",
                                   *[f"rand({i}) AS {m}" for i, m in enumerate(br.schemas.MEASURES)])
         .coalesce(1).write.parquet(f"{root}/{n}"))
    monkeypatch.setattr(br, "TASK_BYTES", 4096)
    few, many = (tasks_by_symbol(br.build_bars(spark.read.parquet(f"{root}/{n}")))[0] for n in (3_000, 30_000))
    assert few > spark.sparkContext.defaultParallelism
    assert 7 * few < many < 13 * few


@pytest.mark.parametrize("name", [
    "technical_indicators",
    "bar_counts_by_cycle",
    "adjusted_bars",
    "daily_market_run",
    "replay_daily_runs",
    "top_movers",
    "bar_merge_summary",
    "bar_upsert_changes",
    "upsert_bars",
    "cycle_volume_reconciliation",
    "approx_return_quantiles",
    "universe_bars",
    "market_breadth",
    "build_bars",
    "latest_bar_per_cycle",
    "industry_period_returns",
])
def test_jobs_deal_quotes_out_by_their_size(spark, monkeypatch, name):
    dealt, deal = [], br.deal_by_symbol
    monkeypatch.setattr(br, "TASK_BYTES", 2048)
    monkeypatch.setattr(br, "deal_by_symbol", lambda daily: dealt.append(deal(daily)) or dealt[-1])
    getattr(jobs, name)(spark, scale_dir("sf0.001"))
    assert dealt and all(tasks_by_symbol(df)[0] > spark.sparkContext.defaultParallelism for df in dealt)
