"""Every job with a fixed result returns exactly the rows of its DuckDB statement."""

from __future__ import annotations

import pytest

from barsmith.plans import jobs
from barsmith.plans.jobs_sql import QUERY_SQL
from compare import assert_same_rows
from landed import duck_views, scale_dir

NAMES = sorted(QUERY_SQL)

# Products and means of doubles depend on the order of the rows in their last digits.
FLOAT_TOLERANCE = {"adjusted_bars": 1e-9, "research_panel": 1e-9, "factor_backtest": 1e-9,
                   "industry_indices": 1e-9, "return_correlations": 1e-9}


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_job_matches_sql(spark, name, scale):
    sf_dir = scale_dir(scale)
    con = duck_views(sf_dir)
    result = getattr(jobs, name)(spark, sf_dir)
    assert_same_rows(result, con.sql(QUERY_SQL[name]), columns=result.columns,
                     float_tol=FLOAT_TOLERANCE.get(name, 0.0))


# Jobs that need the security master, which the odd tables cannot give: one
# symbol there has two different rows in the listing and company feeds.
NEEDS_MASTER = {
    "build_security_master", "daily_market_run", "export_master_csv", "feed_conflicts", "fetch_universe_history",
    "history_coverage", "industry_cap_summary", "industry_period_returns", "market_breadth", "master_as_of", "replay_daily_runs",
    "stale_bar_symbols", "top_movers", "universe_bars", "universe_changes", "universe_history", "universe_screen",
}


@pytest.mark.parametrize("name", [n for n in NAMES if n not in NEEDS_MASTER])
def test_job_matches_sql_on_odd_rows(spark, name):
    sf_dir = scale_dir("odd")
    result = getattr(jobs, name)(spark, sf_dir)
    assert_same_rows(result, duck_views(sf_dir).sql(QUERY_SQL[name]), columns=result.columns,
                     float_tol=FLOAT_TOLERANCE.get(name, 0.0))


@pytest.mark.parametrize("name", sorted(NEEDS_MASTER))
def test_two_different_feed_rows_fail_the_job(spark, name):
    with pytest.raises(Exception, match="two different rows in one feed"):
        getattr(jobs, name)(spark, scale_dir("odd")).collect()
