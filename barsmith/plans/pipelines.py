"""End-to-end compositions: universe history, refresh, point-in-time rebuilds and the daily run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import extract_date_text
from barsmith.operators import periods
from barsmith.operators.analytics import universe_spells
from barsmith.operators.bars import build_bars
from barsmith.operators.feeds import QUOTE_EXCLUDED, exclude_prefixes
from barsmith.operators.master import RawFeeds, build_security_master, cut_feeds_as_of, master_as_of
from barsmith.operators.quotes import deliveries_of, resolve_quote_deliveries
from barsmith.operators.upsert import upsert
from barsmith.sources import storage
from barsmith.sources.bar_table import analyze_table
from barsmith.sources.tables import read_parquet_table

# History requested for every master symbol starts here unless told otherwise.
HISTORY_START = "2010-01-01"

DAILY_COLUMNS = [f.name for f in schemas.DAILY.fields]


def fetch_universe_history(master: DataFrame, resolved: DataFrame, start: str, end: str) -> DataFrame:
    """Resolved daily rows of the master's symbols with start <= trade_date <= end.

    The semi-join on the symbol and the date range are pushed below the delivery
    resolution by Catalyst, so only the universe's rows in range are resolved.
    """
    in_range = resolved.filter(F.col("trade_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return in_range.join(master.select("ts_code"), "ts_code", "left_semi").select(*DAILY_COLUMNS)


def universe_history_from_extracts(master: DataFrame, raw_quotes: DataFrame, start: str, end: str) -> DataFrame:
    """``fetch_universe_history`` computed from the landed extracts, narrowed before resolution.

    Resolution works per symbol-day, so keeping only the universe's symbols and
    the in-range days first gives the same rows while shuffling only those
    deliveries. The range is tested on the ``yyyyMMdd`` text, which orders like
    the date and reaches the Parquet scan as a pushed filter.
    """
    lo, hi = start.replace("-", ""), end.replace("-", "")
    in_range = raw_quotes.filter(F.col("trade_date").between(lo, hi))
    theirs = deliveries_of(in_range, master)
    return resolve_quote_deliveries(theirs).select(*DAILY_COLUMNS)


def universe_bars(master: DataFrame, raw_quotes: DataFrame, start: str, end: str) -> DataFrame:
    """Five-cycle bars of the master's symbols, built only from their in-range history."""
    return build_bars(universe_history_from_extracts(master, raw_quotes, start, end))


def bars_as_of_extract(raw_quotes: DataFrame, as_of_extract: str) -> DataFrame:
    """The bar table as it stood after extract date ``as_of_extract`` (``yyyyMMdd``)."""
    known = raw_quotes.filter(extract_date_text("file_name") <= as_of_extract)
    return build_bars(resolve_quote_deliveries(known).drop("file_name"))


def touched_symbols(raw_quotes: DataFrame, cutoff: str) -> DataFrame:
    """Symbols delivered by an extract dated after ``cutoff`` (``yyyyMMdd``)."""
    return raw_quotes.filter(extract_date_text("file_name") > cutoff).select("ts_code").distinct()


def rebuild_symbols(raw_quotes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Full bars of the given symbols from all their deliveries of every date.

    A corrected close changes the next kept bar's pre_close however far away, so
    a touched symbol is rebuilt whole. The semi-join runs before the resolution.
    """
    theirs = deliveries_of(raw_quotes, symbols)
    return build_bars(resolve_quote_deliveries(theirs).drop("file_name"))


def merge_for_symbols(stored: DataFrame, rebuilt: DataFrame, symbols: DataFrame) -> DataFrame:
    """Merges ``rebuilt`` bars of ``symbols`` into ``stored`` without shuffling the other symbols.

    Rows of symbols outside the set pass straight through (an anti-join against
    the symbol set, which Spark broadcasts when it is small); only the touched
    symbols' stored rows meet the rebuilt bars in the merge's shuffle.
    """
    codes = symbols.select("ts_code").distinct()
    untouched = stored.join(codes, "ts_code", "left_anti")
    theirs = stored.join(codes, "ts_code", "left_semi")
    return untouched.unionByName(upsert(theirs, rebuilt))


def refresh_bars(stored: DataFrame, raw_quotes: DataFrame, cutoff: str) -> DataFrame:
    """The bar table after folding in the extracts dated after ``cutoff``.

    Equal to merging a full rebuild of every touched symbol: untouched symbols
    keep their stored rows, touched ones gain or replace every rebuilt key.
    """
    touched = touched_symbols(raw_quotes, cutoff)
    return merge_for_symbols(stored, rebuild_symbols(raw_quotes, touched), touched)


def fold_recent_extracts(spark: SparkSession, raw_quotes: DataFrame, work_root: str, cutoff: str) -> DataFrame:
    """The bar table of all quotes, kept current through mergeable periods.

    The first run under ``work_root`` stores what the extracts up to ``cutoff``
    (``yyyyMMdd``) gave: resolved quotes by year, and partial periods. Every run folds
    the later extracts into these and reads only the years that they touch again.
    """
    root = work_root.rstrip("/")
    late = extract_date_text("file_name") > cutoff
    known_path, _ = storage.write_snapshot(periods.with_year(resolve_quote_deliveries(raw_quotes.filter(~late))),
                                           f"{root}/known", cutoff, partition_by="year")
    known = spark.read.parquet(known_path)
    partials_path, _ = storage.write_snapshot(periods.partial_periods(known), f"{root}/periods", cutoff)
    changes_path = f"{storage.new_run_dir(spark, 'changes')}"
    periods.changed_days(known, resolve_quote_deliveries(raw_quotes.filter(late))).write.parquet(changes_path)
    changes = spark.read.parquet(changes_path)
    return periods.bars_from_periods(periods.apply_changes(known, changes), periods.refresh_periods(
        spark.read.parquet(partials_path), known, changes))


def build_market_tables(raw: RawFeeds, start: str, as_of: str,
                        existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The whole run as one lazy composition: (security master, bar table after the merge).

    The master decides the universe, its history from ``start`` to ``as_of`` is
    resolved and rolled up, and the bars are merged into ``existing`` when given.
    Nothing is written; ``daily_market_run`` is the same run with a snapshot per stage.
    """
    master = build_security_master(raw)
    bars = build_bars(universe_history_from_extracts(master, raw.quote_history, start, as_of))
    return master, (upsert(existing, bars) if existing is not None else bars)


@dataclass
class RunResult:
    """Where the stages of one daily run left their outputs."""

    master: str
    history: str
    bars: str
    bar_table: str
    written: dict


def daily_market_run(spark: SparkSession, raw: RawFeeds, stored: DataFrame, work_root: str, as_of: str,
                     start: str = HISTORY_START) -> RunResult:
    """The whole daily run for one ``as_of`` (``yyyy-MM-dd``), restartable stage by stage.

    Each stage writes a snapshot dated ``as_of`` and is skipped when that
    snapshot is already committed, so a stopped run resumes at the first stage
    without output and a rerun changes nothing. Stages read the previous
    stage's snapshot, which also cuts the lineage. Any stage error fails the run.

    The bars are merged into the bar table of the latest earlier run under
    ``work_root``, or into ``stored`` if this is the first.
    """
    tag = as_of.replace("-", "")
    root = work_root.rstrip("/")
    written = {}

    master_path, written["master"] = storage.write_snapshot(build_security_master(raw), f"{root}/master", tag)
    master = read_parquet_table(spark, master_path, schemas.SECURITY_MASTER)

    history_path, written["history"] = storage.write_snapshot(
        universe_history_from_extracts(master, raw.quote_history, start, as_of), f"{root}/history", tag)
    history = read_parquet_table(spark, history_path, schemas.DAILY)

    found = history.select("ts_code").distinct()
    missing_path, _ = storage.write_snapshot(master.select("ts_code").join(found, "ts_code", "left_anti"),
                                             f"{root}/missing_history", tag)
    requested, failed = master.count(), spark.read.schema("ts_code STRING").parquet(missing_path).count()
    print(f"history {as_of}: {requested} symbols requested, {requested - failed} found, {failed} failed")

    bars_path, written["bars"] = storage.write_snapshot(
        build_bars(history), f"{root}/bars", tag, partition_by="cycle")
    bars = read_parquet_table(spark, bars_path, schemas.BARS)

    earlier = [d for d in storage.snapshot_dates(spark, f"{root}/bar_table") if d < tag]
    if earlier:
        stored = read_parquet_table(spark, storage.snapshot_path(f"{root}/bar_table", earlier[-1]), schemas.BARS)
    merged_path, written["bar_table"] = storage.write_snapshot(
        upsert(stored, bars), f"{root}/bar_table", tag, partition_by="cycle")
    if written["bar_table"]:
        analyze_table(spark, "barsmith_bars", merged_path, schemas.BAR_KEY)
    print(f"bar table {as_of}: {read_parquet_table(spark, merged_path, schemas.BARS).count()} rows")
    return RunResult(master_path, history_path, bars_path, merged_path, written)


def replay_daily_runs(spark: SparkSession, raw: RawFeeds, stored: DataFrame, work_root: str, dates: list[str],
                      start: str = HISTORY_START) -> str:
    """Runs the daily job for past dates in turn, each on the feeds as they stood then.

    Every run merges into the table that the run before left under ``work_root``
    and keeps its own as a dated snapshot. Finished stages are skipped, so a
    stopped replay resumes there. Returns the path of the last run's table.
    """
    for as_of in sorted(dates):
        known = cut_feeds_as_of(raw, as_of.replace("-", ""))
        path = daily_market_run(spark, known, stored, work_root, as_of, start).bar_table
    return path


def universe_history(spark: SparkSession, raw: RawFeeds, root: str, dates: Sequence[str]) -> DataFrame:
    """Every symbol's spells in the universe, from one master snapshot for each of ``dates`` (``yyyyMMdd``).

    A date whose snapshot under ``root`` is finished is skipped, so the next year costs
    one master and a stopped run goes on where it was.
    """
    for day in dates:
        if not storage.is_committed(spark, storage.snapshot_path(root, day)):
            storage.write_snapshot(master_as_of(raw, day), root, day)
    snapshots = storage.scan_snapshots(spark, root, since=min(dates), until=max(dates))
    return universe_spells(snapshots.filter(F.date_format("snapshot_date", "yyyyMMdd").isin(list(dates))), dates)


def read_quote_archive(spark: SparkSession, root: str) -> DataFrame:
    """Each archived day from the latest finished run that wrote it."""
    days = {}
    for version in storage.table_versions(spark, root):
        path = storage.version_path(root, version)
        days |= {name: f"{path}/{name}" for name in storage.list_children(spark, path) if name.startswith("snapshot=")}
    if not days:
        return spark.createDataFrame([], schemas.ARCHIVED_QUOTES)
    archive = spark.read.schema(schemas.ARCHIVED_QUOTES).option("basePath", root).parquet(*days.values())
    return archive.select(*[f.name for f in schemas.ARCHIVED_QUOTES.fields])


def archive_daily_quotes(spark: SparkSession, resolved: DataFrame, root: str) -> list[str]:
    """Keeps one snapshot per trading day under ``root``; returns the days it wrote.

    A day is written if it is new or if its rows differ from the archived ones,
    judged by their number and the sum of their hashes. Every run adds a version
    with the days it writes and removes none, so until it is finished readers find
    the days as they were, and a stopped run writes all of its days when repeated.
    """
    def digests(rows: DataFrame) -> DataFrame:
        row = F.xxhash64("ts_code", *[F.coalesce(F.col(m).cast("string"), F.lit("")) for m in schemas.MEASURES])
        return rows.groupBy("snapshot").agg(F.count(F.lit(1)).alias("rows"),
                                            F.sum(row.cast("decimal(20,0)")).alias("hashes"))

    days = (exclude_prefixes(resolved, QUOTE_EXCLUDED).select(*DAILY_COLUMNS)
            .withColumn("snapshot", F.date_format("trade_date", "yyyyMMdd")))
    changed = digests(days).join(digests(read_quote_archive(spark, root)), ["snapshot", "rows", "hashes"], "left_anti")
    names = sorted(r["snapshot"] for r in changed.select("snapshot").collect())      # one per trading day at most
    if names:
        # A fixed number of tasks: thousands of small day files take their time in opening, not in bytes.
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        (days.filter(F.col("snapshot").isin(names)).repartition(tasks, "snapshot")
         .write.mode("overwrite").partitionBy("snapshot").parquet(storage.next_version_path(spark, root)))
    return names


# DuckDB statements over the raw tables that state what the compositions return.

def _universe_ctes(start: str = HISTORY_START, end: str = "2026-12-31", **tables: str) -> str:
    from barsmith.operators.bars import bars_sql
    from barsmith.operators.master import _MASTER_SELECT, _master_ctes
    return f"""{_master_ctes(**tables)},
master AS ({_MASTER_SELECT}),
history AS (
  SELECT ts_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount FROM resolved
  WHERE ts_code IN (SELECT ts_code FROM master) AND trade_date BETWEEN DATE '{start}' AND DATE '{end}'),
ubars AS ({bars_sql('history')})"""


UNIVERSE_CTES = _universe_ctes()

FETCH_UNIVERSE_HISTORY_SQL = f"WITH {UNIVERSE_CTES} SELECT * FROM history"
UNIVERSE_BARS_SQL = f"WITH {UNIVERSE_CTES} SELECT * FROM ubars"


def _bars_ctes(quotes: str = "quote_history") -> str:
    from barsmith.operators.bars import bars_sql
    from barsmith.operators.quotes import RESOLVED_QUOTES_CTE
    return (f"{RESOLVED_QUOTES_CTE.replace('FROM quote_history', f'FROM {quotes}')}, "
            f"daily AS (SELECT * EXCLUDE (file_name) FROM resolved), bars AS ({bars_sql('daily')})")


BARS_CTES = _bars_ctes()

BARS_AS_OF_EXTRACT_DATE = "20201231"
BARS_AS_OF_EXTRACT_SQL = (
    "WITH known AS (SELECT * FROM quote_history "
    f"WHERE regexp_extract(file_name, '(\\d{{8}})\\.csv$', 1) <= '{BARS_AS_OF_EXTRACT_DATE}'), "
    + _bars_ctes("known") + " SELECT * FROM bars")

_UPSERT_BODY = """
SELECT * FROM bars
UNION ALL
SELECT s.* FROM stored_bars s
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ts_code = s.ts_code AND b.trade_date = s.trade_date
                  AND b.cycle = s.cycle)
"""

UPSERT_BARS_SQL = f"WITH {BARS_CTES} {_UPSERT_BODY}"

REFRESH_CUTOFF_DATE = "20240101"
REFRESH_BARS_SQL = (
    "WITH touched AS (SELECT DISTINCT ts_code FROM quote_history "
    f"WHERE regexp_extract(file_name, '(\\d{{8}})\\.csv$', 1) > '{REFRESH_CUTOFF_DATE}'), "
    "theirs AS (SELECT * FROM quote_history WHERE ts_code IN (SELECT ts_code FROM touched)), "
    + _bars_ctes("theirs") + _UPSERT_BODY)

DAILY_MARKET_RUN_SQL = f"WITH {UNIVERSE_CTES}, bars AS (SELECT * FROM ubars) {_UPSERT_BODY}"

REPLAY_DATES = ["2022-12-30", "2024-12-31", "2026-12-31"]


def _replay_sql() -> str:
    """Each run reads the feeds cut at its date and the table of the run before."""
    table, runs = "stored_bars", []
    for as_of in REPLAY_DATES:
        day = as_of.replace("-", "")
        ctes = _universe_ctes(end=as_of, basic="basic_cut", names="names_cut", quotes="quotes_cut")
        runs.append(f"""run_{day} AS (
  WITH basic_cut AS (SELECT * FROM basic_history WHERE trade_date <= '{day}'),
  names_cut AS (SELECT * FROM name_history WHERE ann_date IS NULL OR ann_date <= '{day}'),
  quotes_cut AS (SELECT * FROM quote_history WHERE regexp_extract(file_name, '(\\d{{8}})\\.csv$', 1) <= '{day}'),
  {ctes}, bars AS (SELECT * FROM ubars) {_UPSERT_BODY.replace('FROM stored_bars', f'FROM {table}')})""")
        table = f"run_{day}"
    return f"WITH {', '.join(runs)} SELECT * FROM {table}"


REPLAY_DAILY_RUNS_SQL = _replay_sql()

ARCHIVE_DAILY_QUOTES_SQL = f"""
WITH {BARS_CTES}
SELECT *, strftime(trade_date, '%Y%m%d') AS snapshot FROM daily WHERE NOT regexp_matches(ts_code, '^[89]')
"""
