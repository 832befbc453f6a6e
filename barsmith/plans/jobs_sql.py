"""DuckDB statements that state what each job in ``jobs`` returns, over the raw tables.

They are the test oracle of the jobs: each statement reads the landed tables,
registered as views under their table names, and returns the rows the job of
the same name must return. Jobs whose result is approximate by design, or that
only have a purpose and no fixed result, have no statement here.
"""

from __future__ import annotations

from barsmith.operators import analytics as an
from barsmith.operators import backtests as bt
from barsmith.operators import bars as br
from barsmith.operators import feeds as fd
from barsmith.operators import master as ms
from barsmith.operators import quotes as qt
from barsmith.operators import research as rs
from barsmith.operators import upsert as up
from barsmith.plans import pipelines as pl
from barsmith.sources import paged

_RESOLVED = f"WITH {qt.RESOLVED_QUOTES_CTE}"
_MASTER = f"WITH {ms._master_ctes()}, master AS ({ms._MASTER_SELECT})"

PARSE_QUOTE_EXTRACTS_SQL = qt.PARSE_QUOTE_EXTRACTS_SQL
RESOLVE_QUOTE_DELIVERIES_SQL = qt.RESOLVE_QUOTE_DELIVERIES_SQL
LATEST_QUOTE_EXTRACT_SQL = qt.LATEST_QUOTE_EXTRACT_SQL
EXTRACT_INVENTORY_SQL = qt.EXTRACT_INVENTORY_SQL
VALIDATE_QUOTES_SQL = qt.VALIDATE_QUOTES_SQL
QUOTE_CORRECTIONS_SQL = qt.QUOTE_CORRECTIONS_SQL
EXTRACT_NOVELTY_SQL = qt.EXTRACT_NOVELTY_SQL

LATEST_QUOTES_SQL = fd.LATEST_QUOTES_SQL
COMPANY_FEED_SQL = fd.COMPANY_FEED_SQL
LATEST_NAME_CHANGE_SQL = fd.LATEST_NAME_CHANGE_SQL
IPO_FEED_SQL = fd.IPO_FEED_SQL
LISTING_FEED_SQL = fd.LISTING_FEED_SQL
COLLECT_PAGED_FEED_SQL = paged.COLLECT_PAGED_FEED_SQL
COMPANY_DIRECTORY_SQL = fd.COMPANY_DIRECTORY_SQL
LATEST_FUNDAMENTALS_SQL = fd.LATEST_FUNDAMENTALS_SQL

BUILD_SECURITY_MASTER_SQL = ms.BUILD_SECURITY_MASTER_SQL
EXPORT_MASTER_CSV_SQL = ms.BUILD_SECURITY_MASTER_SQL
MASTER_AS_OF_SQL = ms.MASTER_AS_OF_SQL
UNIVERSE_HISTORY_SQL = "WITH snapshots AS ({}) {}".format(" UNION ALL ".join(
    f"SELECT *, DATE '{year}-12-31' AS snapshot_date, {year} AS number FROM ({ms.master_as_of_sql(f'{year}1231')})"
    for year in range(2016, 2027)), an.UNIVERSE_SPELLS_BODY)
MARKET_CAPS_SQL = ms.MARKET_CAPS_SQL
UNIVERSE_SCREEN_SQL = ms.UNIVERSE_SCREEN_SQL
FEED_COVERAGE_SQL = ms.FEED_COVERAGE_SQL
FEED_CONFLICTS_SQL = ms.FEED_CONFLICTS_SQL
RISK_FLAGGED_SYMBOLS_SQL = ms.RISK_FLAGGED_SYMBOLS_SQL
INDUSTRY_CAP_SUMMARY_SQL = ms.INDUSTRY_CAP_SUMMARY_SQL

BUILD_BARS_SQL = br.BUILD_BARS_SQL
FOLD_RECENT_EXTRACTS_SQL = br.BUILD_BARS_SQL
EXPORT_BARS_CSV_SQL = br.BUILD_BARS_SQL
WEEKLY_BARS_SQL = br.WEEKLY_BARS_SQL
MONTHLY_BARS_SQL = br.MONTHLY_BARS_SQL
QUARTERLY_BARS_SQL = br.QUARTERLY_BARS_SQL
YEARLY_BARS_SQL = br.YEARLY_BARS_SQL
LATEST_BAR_PER_CYCLE_SQL = f"WITH {pl.BARS_CTES} {an.LATEST_BAR_PER_CYCLE_BODY}"
BAR_COUNTS_BY_CYCLE_SQL = f"WITH {pl.BARS_CTES} {an.BAR_COUNTS_BY_CYCLE_BODY}"
CYCLE_VOLUME_RECONCILIATION_SQL = f"WITH {pl.BARS_CTES} {an.CYCLE_VOLUME_RECONCILIATION_BODY}"
BARS_AS_OF_EXTRACT_SQL = pl.BARS_AS_OF_EXTRACT_SQL

FETCH_UNIVERSE_HISTORY_SQL = pl.FETCH_UNIVERSE_HISTORY_SQL
UNIVERSE_BARS_SQL = pl.UNIVERSE_BARS_SQL
HISTORY_COVERAGE_SQL = f"{_MASTER} {an.HISTORY_COVERAGE_BODY}"
TOP_MOVERS_SQL = f"WITH {pl.UNIVERSE_CTES} {an.TOP_MOVERS_BODY}"
MARKET_BREADTH_SQL = f"WITH {pl.UNIVERSE_CTES} {an.MARKET_BREADTH_BODY}"
INDUSTRY_PERIOD_RETURNS_SQL = f"WITH {pl.UNIVERSE_CTES} {an.INDUSTRY_PERIOD_RETURNS_BODY}"
DAILY_MARKET_RUN_SQL = pl.DAILY_MARKET_RUN_SQL

UPSERT_BARS_SQL = pl.UPSERT_BARS_SQL
UPSERT_BUCKETED_BARS_SQL = pl.UPSERT_BARS_SQL
CLUSTER_BARS_SQL = "SELECT * FROM stored_bars"
BAR_UPSERT_CHANGES_SQL = f"WITH {pl.BARS_CTES} {up.UPSERT_CHANGES_BODY}"
REFRESH_BARS_SQL = pl.REFRESH_BARS_SQL
BAR_MERGE_SUMMARY_SQL = (f"WITH {pl.BARS_CTES}, changes AS ({up.UPSERT_CHANGES_BODY}) "
                         f"{an.BAR_MERGE_SUMMARY_BODY}")
UNIVERSE_CHANGES_SQL = (f"WITH before_master AS ({ms.MASTER_AS_OF_SQL}), "
                        f"after_master AS ({ms.BUILD_SECURITY_MASTER_SQL}) {an.UNIVERSE_CHANGES_BODY}")
STALE_BAR_SYMBOLS_SQL = f"{_MASTER} {an.STALE_BAR_SYMBOLS_BODY}"
BAR_TABLE_CHECK_SQL = an.BAR_TABLE_CHECK_SQL
BAR_TABLE_STATISTICS_SQL = an.BAR_TABLE_STATISTICS_SQL

TRADING_GAPS_SQL = f"{_RESOLVED} {an.TRADING_GAPS_BODY}"
DAY_COVERAGE_SQL = f"{_RESOLVED} {an.DAY_COVERAGE_BODY}"
LATEST_STORED_DAY_SQL = "SELECT max(trade_date) AS trade_date FROM stored_bars"
IPO_FIRST_DAY_SQL = f"{_RESOLVED} {an.IPO_FIRST_DAY_BODY}"
SYMBOL_ACTIVITY_SUMMARY_SQL = f"{_RESOLVED} {an.SYMBOL_ACTIVITY_SUMMARY_BODY}"
APPROX_TOP_VOLUME_SYMBOLS_SQL = f"{_RESOLVED} {an.TOP_VOLUME_BODY}"

QUOTE_VERSIONS_SQL = qt.QUOTE_VERSIONS_SQL
REPAIR_QUOTES_SQL = qt.REPAIR_QUOTES_SQL
ARCHIVE_DAILY_QUOTES_SQL = pl.ARCHIVE_DAILY_QUOTES_SQL
REPLAY_DAILY_RUNS_SQL = pl.REPLAY_DAILY_RUNS_SQL
ADJUSTED_BARS_SQL = rs.ADJUSTED_BARS_SQL
RESEARCH_PANEL_SQL = rs.RESEARCH_PANEL_SQL
FACTOR_BACKTEST_SQL = rs.FACTOR_BACKTEST_SQL
INDUSTRY_INDICES_SQL = bt.INDUSTRY_INDICES_SQL
RETURN_CORRELATIONS_SQL = bt.RETURN_CORRELATIONS_SQL

# Job name -> statement, for every job with a fixed result.
QUERY_SQL = {
    name[: -len("_SQL")].lower(): value
    for name, value in list(globals().items())
    if name.endswith("_SQL") and isinstance(value, str) and not name.startswith("_")
}
