"""Runnable jobs: each reads the landed tables from a folder and returns its result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
table per feed (``quote_history.parquet``, ``stock_listing.parquet``, ...).
Jobs that write (snapshots, CSV exports, the bar table) write into a fresh
folder under the shared work folder named by ``spark.checkpoint.dir`` and
return what they wrote, read back. Those with dated snapshots also take the folder
as ``work``: a second call finds there what is done, and does only the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith import schemas
from barsmith.operators import analytics as an
from barsmith.operators import backtests as bt
from barsmith.operators import bars as br
from barsmith.operators import feeds as fd
from barsmith.operators import master as ms
from barsmith.operators import quotes as qt
from barsmith.operators import research as rs
from barsmith.operators import upsert as up
from barsmith.plans import pipelines as pl
from barsmith.sources import storage
from barsmith.sources.bar_table import BarTable, analyze_table
from barsmith.sources.bucketed import BucketedBarTable
from barsmith.sources.csv import scan_csv, write_csv
from barsmith.sources.layout import write_clustered
from barsmith.sources.paged import collect_pages
from barsmith.sources.tables import Feeds, greatest_value, read_parquet_table

# Run parameters of the daily job; each job below takes them as defaults.
AS_OF = "2026-12-31"
HISTORY_START = pl.HISTORY_START
HISTORY_END = AS_OF
REFRESH_CUTOFF = "20240101"
AS_OF_EXTRACT = "20201231"
MASTER_AS_OF = "20221230"
YEAR_ENDS = [f"{year}1231" for year in range(2016, 2027)]


def _feeds(spark: SparkSession, tables_dir: str) -> Feeds:
    return Feeds(spark, tables_dir)


def raw_feeds(spark: SparkSession, tables_dir: str) -> ms.RawFeeds:
    f = _feeds(spark, tables_dir)
    return ms.RawFeeds(f.basic_history, f.stock_listing, f.name_history, f.new_listings, f.company_profile,
                       f.quote_history)


def _resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.resolve_quote_deliveries(_feeds(spark, tables_dir).quote_history)


def _daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _resolved(spark, tables_dir).drop("file_name")


def _bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.build_bars(_daily(spark, tables_dir))


def _master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.build_security_master(raw_feeds(spark, tables_dir))


def _universe_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.universe_bars(_master(spark, tables_dir), _feeds(spark, tables_dir).quote_history, HISTORY_START,
                            HISTORY_END)


# Quote extracts

def parse_quote_extracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.parse_quote_extracts(_feeds(spark, tables_dir).quote_history)


def resolve_quote_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _resolved(spark, tables_dir)


def latest_quote_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.latest_quote_extract(_feeds(spark, tables_dir).quote_history)


def extract_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.extract_inventory(_feeds(spark, tables_dir).quote_history)


def validate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the passing and the failing rows to a table each and returns the failing ones."""
    passing, failing = qt.validate_quotes(_feeds(spark, tables_dir).quote_history)
    root = storage.new_run_dir(spark, "checked_quotes")
    passing.write.parquet(f"{root}/passing")
    failing.write.parquet(f"{root}/quarantine")
    return read_parquet_table(spark, f"{root}/quarantine", schemas.QUARANTINE)


def quote_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.quote_corrections(_feeds(spark, tables_dir).quote_history)


def quote_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return qt.quote_versions(f.quote_history, f.extract_landings)


def repair_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the repaired quotes and the list of symbol-days to fetch again; returns the quotes."""
    root = storage.new_run_dir(spark, "repaired_quotes")
    qt.repair_quotes(_feeds(spark, tables_dir).quote_history).write.parquet(f"{root}/quotes")
    repaired = spark.read.parquet(f"{root}/quotes")
    repaired.filter("status = 'refetch'").select("ts_code", "trade_date").write.parquet(f"{root}/refetch")
    return repaired


def archive_daily_quotes(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Archives every trading day's quotes as its own snapshot and returns the archive read back."""
    root = work or storage.new_run_dir(spark, "quote_archive")
    pl.archive_daily_quotes(spark, _resolved(spark, tables_dir), root)
    return pl.read_quote_archive(spark, root)


def extract_novelty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qt.extract_novelty(_feeds(spark, tables_dir).quote_history)


def approx_distinct_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_distinct_symbols(_feeds(spark, tables_dir).quote_history)


# Feeds and the master

def latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.latest_quotes_from_extracts(_feeds(spark, tables_dir).quote_history)


def company_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.company_feed(_feeds(spark, tables_dir).company_profile)


def latest_name_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.latest_name_change(_feeds(spark, tables_dir).name_history)


def ipo_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.ipo_feed(_feeds(spark, tables_dir).new_listings)


def collect_paged_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows of the feeds that are fetched page by page, put together from their landed pages."""
    return collect_pages(_feeds(spark, tables_dir).feed_pages)


def company_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current profile per company from the paged fetches."""
    return fd.company_directory(collect_paged_feed(spark, tables_dir))


def listing_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.listing_feed(_feeds(spark, tables_dir).stock_listing)


def latest_fundamentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.latest_fundamentals(_feeds(spark, tables_dir).basic_history)


def build_security_master(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Builds the master, writes it as the snapshot dated ``AS_OF`` (skipped if present), returns it."""
    master = _master(spark, tables_dir)
    root = work or storage.new_run_dir(spark, "master")
    path, _ = storage.write_snapshot(master, root, AS_OF.replace("-", ""))
    out = read_parquet_table(spark, path, schemas.SECURITY_MASTER)
    counts = an.table_summary(out).first()
    print(f"security master {AS_OF}: {counts['rows']} rows, {counts['symbols']} symbols")
    return out


def master_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.master_as_of(raw_feeds(spark, tables_dir), MASTER_AS_OF)


def universe_history(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Saves the master of every year end and returns each symbol's spells in the universe."""
    return pl.universe_history(spark, raw_feeds(spark, tables_dir), work or storage.new_run_dir(spark, "year_end_masters"), YEAR_ENDS)


def market_caps(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = _feeds(spark, tables_dir)
    return ms.market_caps(f.basic_history, f.quote_history)


def universe_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.universe_screen(raw_feeds(spark, tables_dir))


def feed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.feed_coverage(raw_feeds(spark, tables_dir))


def feed_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.feed_conflicts(raw_feeds(spark, tables_dir))


def risk_flagged_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.risk_flagged_symbols(_feeds(spark, tables_dir).basic_history)


def industry_cap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ms.industry_cap_summary(_master(spark, tables_dir))


# Bars

def build_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the five-cycle bar table, writes it partitioned by cycle, returns it read back."""
    table = BarTable(spark, storage.new_run_dir(spark, "bars"))
    path = table.replace_with(_bars(spark, tables_dir), analyze=False)
    return read_parquet_table(spark, path, schemas.BARS)


def weekly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.weekly_bars(_daily(spark, tables_dir))


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.monthly_bars(_daily(spark, tables_dir))


def quarterly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.quarterly_bars(_daily(spark, tables_dir))


def yearly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return br.yearly_bars(_daily(spark, tables_dir))


def latest_bar_per_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.latest_bar_per_cycle(_bars(spark, tables_dir))


def bar_counts_by_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.bar_counts_by_cycle(_bars(spark, tables_dir))


def cycle_volume_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.cycle_volume_reconciliation(_bars(spark, tables_dir))


def bars_as_of_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pl.bars_as_of_extract(_feeds(spark, tables_dir).quote_history, AS_OF_EXTRACT)


def export_bars_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the bars as headed CSV in table order, replacing the target; returns the file read back."""
    path = storage.new_run_dir(spark, "bars_csv")
    write_csv(br.sort_bars(_bars(spark, tables_dir)), path)
    return scan_csv(spark, path, schemas.BARS)


# Universe and the daily run

def fetch_universe_history(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The universe's resolved history as the snapshot dated ``AS_OF``, with coverage counts printed."""
    master = _master(spark, tables_dir)
    root = work or storage.new_run_dir(spark, "history")
    history = pl.universe_history_from_extracts(master, _feeds(spark, tables_dir).quote_history, HISTORY_START,
                                                HISTORY_END)
    path, _ = storage.write_snapshot(history, root, HISTORY_END.replace("-", ""))
    out = read_parquet_table(spark, path, schemas.DAILY)
    cov = an.history_coverage(master, out, HISTORY_START, HISTORY_END).first()
    print(f"history: {cov['requested']} requested, {cov['found']} found, {cov['failed']} failed")
    return out


def history_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    days = qt.parse_quote_extracts(_feeds(spark, tables_dir).quote_history).select("ts_code", "trade_date")
    return an.history_coverage(_master(spark, tables_dir), days, HISTORY_START, HISTORY_END)


def universe_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _universe_bars(spark, tables_dir)


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_movers(_universe_bars(spark, tables_dir))


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.market_breadth(_universe_bars(spark, tables_dir))


def industry_period_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.industry_period_returns(_universe_bars(spark, tables_dir), _master(spark, tables_dir))


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_return_quantiles(_universe_bars(spark, tables_dir))


def daily_market_run(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The whole run for ``AS_OF``; returns the bar table after the merge."""
    f = _feeds(spark, tables_dir)
    run = pl.daily_market_run(spark, raw_feeds(spark, tables_dir), f.stored_bars,
                              work or storage.new_run_dir(spark, "daily_run"), AS_OF, HISTORY_START)
    return read_parquet_table(spark, run.bar_table, schemas.BARS)


def replay_daily_runs(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The daily run replayed for ``REPLAY_DATES``; returns the bar table after the last."""
    path = pl.replay_daily_runs(spark, raw_feeds(spark, tables_dir), _feeds(spark, tables_dir).stored_bars,
                                work or storage.new_run_dir(spark, "replay"), pl.REPLAY_DATES, HISTORY_START)
    return read_parquet_table(spark, path, schemas.BARS)


# Research tables

def adjusted_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.adjusted_bars(_resolved(spark, tables_dir))


def technical_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.technical_indicators(_bars(spark, tables_dir))


def research_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.research_panel(_resolved(spark, tables_dir), _feeds(spark, tables_dir).basic_history)


def factor_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rs.factor_backtest(research_panel(spark, tables_dir))


def macd_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bt.macd_backtest(_resolved(spark, tables_dir))


def industry_indices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bt.industry_indices(_resolved(spark, tables_dir), _feeds(spark, tables_dir).basic_history)


def return_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the weekly returns, which are read twice, and correlates every two symbols."""
    path = storage.new_run_dir(spark, "weekly_returns")
    bt.weekly_returns(_resolved(spark, tables_dir)).write.parquet(path)
    return bt.return_correlations(spark.read.parquet(path))


def return_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the research panel, which is read for learning and for forecasting, and forecasts from it."""
    path = storage.new_run_dir(spark, "research_panel")
    research_panel(spark, tables_dir).write.parquet(path)
    return bt.return_forecast(spark.read.parquet(path))


# The stored bar table

def upsert_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges freshly built bars into the stored table as a new version and returns that version."""
    f = _feeds(spark, tables_dir)
    table = BarTable(spark, storage.new_run_dir(spark, "bar_table"))
    path = table.merge(_bars(spark, tables_dir), base=f.stored_bars)
    return read_parquet_table(spark, path, schemas.BARS)


def upsert_bucketed_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the bar table in buckets of symbols and merges freshly built bars into them."""
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = BucketedBarTable(spark, storage.new_run_dir(spark, "bucketed_bars"), buckets=buckets)
    table.merge(_bars(spark, tables_dir), base=_feeds(spark, tables_dir).stored_bars)
    return table.read()


def cluster_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the bars in files that span few symbols and few dates each, and returns what they hold."""
    path = storage.new_run_dir(spark, "clustered_bars")
    write_clustered(_feeds(spark, tables_dir).stored_bars, path, ["ts_code", "trade_date"],
                    int(spark.conf.get("spark.sql.shuffle.partitions")))
    return read_parquet_table(spark, path, schemas.BARS)


def bar_upsert_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return up.upsert_changes(_feeds(spark, tables_dir).stored_bars, _bars(spark, tables_dir))


def bar_merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cycle, how many keys merging freshly built bars into the stored table would insert, update,
    leave unchanged or keep."""
    return an.bar_merge_summary(up.upsert_changes(_feeds(spark, tables_dir).stored_bars, _bars(spark, tables_dir)))


def universe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols that entered or left the universe between the point-in-time master and today's."""
    raw = raw_feeds(spark, tables_dir)
    return an.universe_changes(ms.master_as_of(raw, MASTER_AS_OF), ms.build_security_master(raw))


def refresh_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Folds recent extracts into the stored table as a new version and returns that version."""
    f = _feeds(spark, tables_dir)
    table = BarTable(spark, storage.new_run_dir(spark, "bar_table"))
    path = table.replace_with(pl.refresh_bars(f.stored_bars, f.quote_history, REFRESH_CUTOFF), analyze=False)
    return read_parquet_table(spark, path, schemas.BARS)


def fold_recent_extracts(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The bars of all extracts, from stored periods of the earlier ones and the days that the later ones change."""
    return pl.fold_recent_extracts(spark, _feeds(spark, tables_dir).quote_history, work or storage.new_run_dir(spark, "periods"),
                                   REFRESH_CUTOFF)


def stale_bar_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.stale_bar_symbols(_feeds(spark, tables_dir).stored_bars, _master(spark, tables_dir))


def bar_table_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.bar_table_check(_feeds(spark, tables_dir).stored_bars)


def bar_table_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact per-column statistics of the stored bars; also stores catalog statistics for planning."""
    stored_path = f"{tables_dir.rstrip('/')}/stored_bars.parquet"
    analyze_table(spark, "barsmith_stored_bars", stored_path)
    return an.column_statistics(_feeds(spark, tables_dir).stored_bars)


# Resolved-quote reports

def trading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _feeds(spark, tables_dir).quote_history
    return an.trading_gaps(qt.parse_quote_extracts(raw).select("ts_code", "trade_date"))


def day_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many market days each symbol has and lacks since its first quote."""
    days = qt.parse_quote_extracts(_feeds(spark, tables_dir).quote_history).select("ts_code", "trade_date")
    return an.day_coverage(an.quoted_days(days), an.market_days(days).select("trade_date"))


def latest_stored_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest day in the stored bars, from the file footers."""
    latest = greatest_value(spark, f"{tables_dir.rstrip('/')}/stored_bars.parquet", "trade_date")
    return spark.createDataFrame([(latest,)], "trade_date date")


def ipo_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.ipo_first_day(_feeds(spark, tables_dir).new_listings, _resolved(spark, tables_dir))


def symbol_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.symbol_activity_summary(_resolved(spark, tables_dir))


def approx_top_volume_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.top_volume_symbols(_resolved(spark, tables_dir))


def export_master_csv(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Writes the master as the dated CSV snapshot (skipped if present) and returns it read back."""
    root = work or storage.new_run_dir(spark, "master_csv")
    path, _ = storage.write_snapshot(_master(spark, tables_dir), root, AS_OF.replace("-", ""), fmt="csv",
                                     **_csv_options())
    return scan_csv(spark, path, schemas.SECURITY_MASTER, multiline=True)


def _csv_options() -> dict:
    from barsmith.sources.csv import CSV_WRITE_OPTIONS
    return dict(CSV_WRITE_OPTIONS)
