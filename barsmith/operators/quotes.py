"""Quote extracts: parsing, delivery resolution, inventory, validation and corrections.

A quote extract re-sends a window of history, so one (ts_code, trade_date) can
arrive in many files and later files may correct earlier ones. Every operator
here is keyed by the symbol-day or by the file, never by the symbol alone: one
symbol may be re-fetched with every run and hold a large share of all rows,
while a symbol-day has at most one copy per extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.functions import extract_date, extract_date_text, parse_date, try_parse_date
from barsmith.operators.tasks import deal

M = schemas.MEASURES
DAY_KEY = ["ts_code", "trade_date"]


def parse_quote_extracts(raw: DataFrame) -> DataFrame:
    """Typed daily rows, one per landed row, with the extract date of the source file.

    ``trade_date`` and the date in ``file_name`` are parsed strictly: a value that
    is not a real ``yyyyMMdd`` date fails the job.
    """
    return raw.select(
        "ts_code",
        parse_date("trade_date", "trade_date").alias("trade_date"),
        *M,
        "file_name",
        extract_date("file_name").alias("extract_date"),
    )


def resolve_quote_deliveries(raw: DataFrame) -> DataFrame:
    """One current row per symbol and trading day.

    The row comes from the extract with the latest extract date and, among files
    of that date, from the greatest file name; its measures are taken as they
    are, NULLs included. The date is compared as its ``yyyyMMdd`` text, which
    orders like the date, so no row pays for parsing it. The ``row_number() = 1``
    filter plans as a window group limit, which keeps only the best row of each
    symbol-day in every map task before the shuffle, so a hot group of copies is
    cut down before it can land whole in one task. A large table is dealt out by
    symbol-day first, into tasks of bounded size: sorting whole file splits in front of
    the shuffle would cost more memory than a symbol-day's copies do.
    """
    typed = deal(raw.select("ts_code", parse_date("trade_date", "trade_date").alias("trade_date"), *M, "file_name"), *DAY_KEY)
    latest_first = Window.partitionBy(*DAY_KEY).orderBy(F.desc(extract_date_text("file_name")),
                                                         F.desc("file_name"))
    return (typed.withColumn("_pick", F.row_number().over(latest_first))
            .filter(F.col("_pick") == 1)
            .select(*[f.name for f in schemas.RESOLVED_QUOTES.fields]))


def latest_quote_extract(raw: DataFrame) -> DataFrame:
    """Every row of the files whose names carry the greatest extract date.

    The greatest date is a scalar subquery over the file names alone, so the
    filter runs right after the scan. An empty input fails.
    """
    date_text = extract_date_text("file_name")
    greatest = raw.select(F.max(date_text).alias("d")).select(
        F.when(F.col("d").isNull(), F.raise_error(F.lit("no quote extract to read")))
        .otherwise(F.col("d")))
    latest = raw.filter(date_text == greatest.scalar())
    return latest.select("ts_code", parse_date("trade_date", "trade_date").alias("trade_date"), *M,
                         "file_name")


SYMBOL_SHARES = 32


def deliveries_of(raw: DataFrame, symbols: DataFrame) -> DataFrame:
    """Deliveries of the given symbols, with each symbol's days spread over SYMBOL_SHARES shares.

    One symbol can hold a large part of all deliveries. Joined by symbol alone,
    they would meet in one task and stay there for the resolution.

    If the symbols are too many to broadcast, Spark can drop most other deliveries in
    front of the shuffle with a Bloom filter. It makes one only of a side that is
    filtered, hence the condition, which every code meets.
    """
    shares = symbols.filter(F.col("ts_code") >= "").select("ts_code").distinct().select(
        "ts_code", F.explode(F.sequence(F.lit(0), F.lit(SYMBOL_SHARES - 1))).alias("_share"))
    return (raw.withColumn("_share", F.pmod(F.hash("trade_date"), F.lit(SYMBOL_SHARES)))
            .join(shares, ["ts_code", "_share"], "left_semi").drop("_share"))


def extract_inventory(raw: DataFrame) -> DataFrame:
    """One row per landed file: its date, rows, distinct symbols and covered trading days."""
    day = parse_date("trade_date", "trade_date")
    return (raw.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("ts_code").alias("symbols"),
                 F.min(day).alias("first_trade_date"),
                 F.max(day).alias("last_trade_date"))
            .select("file_name", extract_date("file_name").alias("extract_date"), "rows", "symbols",
                    "first_trade_date", "last_trade_date"))


# Rules a landed quote row must keep, in the order reasons are listed.
QUOTE_RULES = ["bad_date", "missing_price", "high_below_low", "outside_range", "negative"]


def quote_rule_breaks() -> list:
    """One boolean column per rule in ``QUOTE_RULES``; a comparison with NULL breaks nothing."""
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    false = F.lit(False)
    return [
        try_parse_date("trade_date").isNull(),
        o.isNull() | h.isNull() | lo.isNull() | c.isNull(),
        F.coalesce(h < lo, false),
        F.coalesce((o < lo) | (o > h), false) | F.coalesce((c < lo) | (c > h), false),
        F.coalesce(F.col("vol") < 0, false) | F.coalesce(F.col("amount") < 0, false),
    ]


def with_quote_reasons(raw: DataFrame) -> DataFrame:
    breaks = quote_rule_breaks()
    reasons = F.array_compact(F.array(*[F.when(b, F.lit(name)) for b, name in zip(breaks, QUOTE_RULES)]))
    return raw.withColumn("reasons", reasons)


def validate_quotes(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits landed rows into (passing rows unchanged, failing rows with their reasons)."""
    checked = with_quote_reasons(raw)
    bad = F.size("reasons") > 0
    passing = checked.filter(~bad).drop("reasons")
    failing = checked.filter(bad)
    return passing, failing


def _deliveries(raw: DataFrame) -> DataFrame:
    """One row per symbol-day and file: rows repeated within a file are identical, so count once.

    The de-duplication is an aggregate, so copies collapse in each map task
    before any shuffle, however many copies one file holds.
    """
    typed = raw.select("ts_code", parse_date("trade_date", "trade_date").alias("trade_date"), *M, "file_name")
    # Copies within a file are identical, so the per-column maximum is the row
    # itself; fixed-width buffers keep this a hash aggregate.
    return (typed.groupBy(*DAY_KEY, "file_name")
            .agg(*[F.max(m).alias(m) for m in M])
            .select(*DAY_KEY, "file_name", F.struct(*M).alias("version"),
                    extract_date("file_name").alias("extract_date")))


def quote_corrections(raw: DataFrame) -> DataFrame:
    """Symbol-days delivered with at least two distinct tuples of the nine measures."""
    deliveries = _deliveries(raw)
    return (deliveries.groupBy(*DAY_KEY)
            .agg(F.count(F.lit(1)).alias("files"),
                 F.count_distinct("version").alias("versions"),
                 F.min("extract_date").alias("first_extract"),
                 F.max("extract_date").alias("last_extract"))
            .filter(F.col("versions") >= 2))


def extract_novelty(raw: DataFrame) -> DataFrame:
    """Per file, the symbol-days it delivered first, resent unchanged, or corrected.

    Files are ordered by extract date, then name; a delivery is compared with the
    nearest earlier delivery of the same symbol-day, NULL equal to NULL.
    """
    deliveries = _deliveries(raw)
    in_file_order = Window.partitionBy(*DAY_KEY).orderBy("extract_date", "file_name")
    prev = F.lag("version").over(in_file_order)
    first = F.row_number().over(in_file_order) == 1
    kind = (deliveries
            .withColumn("kind", F.when(first, "new")
                        .when(F.col("version").eqNullSafe(prev), "same")
                        .otherwise("corrected")))
    return (kind.groupBy("file_name")
            .agg(F.count_if(F.col("kind") == "new").alias("new_keys"),
                 F.count_if(F.col("kind") == "same").alias("same_keys"),
                 F.count_if(F.col("kind") == "corrected").alias("corrected_keys"))
            .select("file_name", extract_date("file_name").alias("extract_date"), "new_keys", "same_keys",
                    "corrected_keys"))


def quote_versions(raw: DataFrame, landings: DataFrame) -> DataFrame:
    """Every value a symbol-day ever had, with the landing times between which it was current.

    At any time the current delivery is, among those landed by then, the one of
    the latest extract; a late file with an older date changes nothing. Files
    without a landing time count as landed before all others (``known_from``
    NULL). Consecutive deliveries with equal measures are one version.
    """
    landed = _deliveries(raw).join(landings.select("file_name", "landed_at"), "file_name", "left")
    in_time = Window.partitionBy(*DAY_KEY).orderBy(F.asc_nulls_first("landed_at"))
    newest = F.max(F.struct("extract_date", "file_name", "version")).over(
        in_time.rangeBetween(Window.unboundedPreceding, Window.currentRow))["version"]
    began = (F.row_number().over(in_time) == 1) | ~F.col("current").eqNullSafe(F.lag("current").over(in_time))
    return (landed.withColumn("current", newest)
            .withColumn("_began", began).filter("_began")
            .select(*DAY_KEY, "current.*", F.col("landed_at").alias("known_from"),
                    F.lead("landed_at").over(in_time).alias("known_to")))


def repair_quotes(raw: DataFrame) -> DataFrame:
    """Per symbol-day its newest sound delivery, or its newest one if none is sound.

    ``status`` tells whether that is the 'current' delivery, an older one that
    replaces a broken one ('repaired'), or a broken one to fetch again ('refetch').
    Copies collapse in each map task, as both choices are aggregates.
    """
    sound = F.size("reasons") == 0
    age = [extract_date_text("file_name"), F.col("file_name")]
    best = (with_quote_reasons(raw)
            .groupBy("ts_code", parse_date("trade_date", "trade_date").alias("trade_date"))
            .agg(F.max_by(F.struct(*M, "file_name", sound.alias("sound")), F.struct(sound, *age)).alias("best"),
                 F.max(F.struct(*age, sound.alias("sound")))["sound"].alias("newest_sound")))
    status = (F.when(F.col("newest_sound"), "current").when(F.col("best.sound"), "repaired").otherwise("refetch"))
    return best.select(*DAY_KEY, *[F.col("best")[c].alias(c) for c in [*M, "file_name"]], status.alias("status"))


# DuckDB statements over the raw tables that state what the operators above
# return; the tests compare each operator with its statement.

EXTRACT_DATE_SQL = r"strptime(regexp_extract(file_name, '(\d{8})\.csv$', 1), '%Y%m%d')::DATE"

PARSE_QUOTE_EXTRACTS_SQL = f"""
SELECT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date,
       open, high, low, close, pre_close, change, pct_chg, vol, amount, file_name,
       {EXTRACT_DATE_SQL} AS extract_date
FROM quote_history
"""

RESOLVED_QUOTES_CTE = f"""resolved AS (
  SELECT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date,
         open, high, low, close, pre_close, change, pct_chg, vol, amount, file_name
  FROM (SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date
                                     ORDER BY {EXTRACT_DATE_SQL} DESC, file_name DESC) AS pick
        FROM quote_history)
  WHERE pick = 1
)"""

RESOLVE_QUOTE_DELIVERIES_SQL = f"WITH {RESOLVED_QUOTES_CTE} SELECT * FROM resolved"

LATEST_QUOTE_EXTRACT_SQL = f"""
SELECT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date,
       open, high, low, close, pre_close, change, pct_chg, vol, amount, file_name
FROM quote_history
WHERE {EXTRACT_DATE_SQL} = (SELECT max({EXTRACT_DATE_SQL}) FROM quote_history)
"""

EXTRACT_INVENTORY_SQL = f"""
SELECT file_name, {EXTRACT_DATE_SQL} AS extract_date, count(*) AS rows,
       count(DISTINCT ts_code) AS symbols,
       min(strptime(trade_date, '%Y%m%d')::DATE) AS first_trade_date,
       max(strptime(trade_date, '%Y%m%d')::DATE) AS last_trade_date
FROM quote_history GROUP BY file_name
"""

VALIDATE_QUOTES_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
      CASE WHEN try_strptime(trade_date, '%Y%m%d') IS NULL THEN 'bad_date' END,
      CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'missing_price' END,
      CASE WHEN coalesce(high < low, false) THEN 'high_below_low' END,
      CASE WHEN coalesce(open < low OR open > high, false) OR coalesce(close < low OR close > high, false)
           THEN 'outside_range' END,
      CASE WHEN coalesce(vol < 0, false) OR coalesce(amount < 0, false) THEN 'negative' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM quote_history)
WHERE len(reasons) > 0
"""

QUOTE_CORRECTIONS_SQL = f"""
WITH d AS (
  SELECT DISTINCT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date, file_name,
         {EXTRACT_DATE_SQL} AS extract_date,
         (open, high, low, close, pre_close, change, pct_chg, vol, amount) AS version
  FROM quote_history)
SELECT ts_code, trade_date, count(DISTINCT file_name) AS files, count(DISTINCT version) AS versions,
       min(extract_date) AS first_extract, max(extract_date) AS last_extract
FROM d GROUP BY ts_code, trade_date HAVING count(DISTINCT version) >= 2
"""

EXTRACT_NOVELTY_SQL = f"""
WITH d AS (
  SELECT DISTINCT ts_code, trade_date, file_name, {EXTRACT_DATE_SQL} AS extract_date,
         (open, high, low, close, pre_close, change, pct_chg, vol, amount) AS version
  FROM quote_history),
k AS (
  SELECT *, lag(version) OVER w AS prev, row_number() OVER w AS n
  FROM d WINDOW w AS (PARTITION BY ts_code, trade_date ORDER BY extract_date, file_name))
SELECT file_name, any_value(extract_date) AS extract_date,
       count(*) FILTER (WHERE n = 1) AS new_keys,
       count(*) FILTER (WHERE n > 1 AND version IS NOT DISTINCT FROM prev) AS same_keys,
       count(*) FILTER (WHERE n > 1 AND version IS DISTINCT FROM prev) AS corrected_keys
FROM k GROUP BY file_name
"""

QUOTE_VERSIONS_SQL = f"""
WITH d AS (
  SELECT DISTINCT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date, landed_at,
         right(file_name, 12) || file_name AS age,
         {{{', '.join(f"'{m}': {m}" for m in M)}}} AS version
  FROM quote_history LEFT JOIN extract_landings USING (file_name)),
times AS (SELECT DISTINCT ts_code, trade_date, landed_at FROM d),
known AS (
  SELECT t.ts_code, t.trade_date, t.landed_at, arg_max(d.version, d.age) AS version
  FROM times t JOIN d ON d.ts_code = t.ts_code AND d.trade_date = t.trade_date
                     AND (d.landed_at IS NULL OR d.landed_at <= t.landed_at)
  GROUP BY ALL),
began AS (
  SELECT * FROM known
  WINDOW w AS (PARTITION BY ts_code, trade_date ORDER BY landed_at NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR version IS DISTINCT FROM lag(version) OVER w)
SELECT ts_code, trade_date, {', '.join(f'version.{m} AS {m}' for m in M)}, landed_at AS known_from,
       lead(landed_at) OVER (PARTITION BY ts_code, trade_date ORDER BY landed_at NULLS FIRST) AS known_to
FROM began
"""

REPAIR_QUOTES_SQL = f"""
WITH broken AS ({VALIDATE_QUOTES_SQL}),
checked AS (
  SELECT *, right(file_name, 12) AS extract,
         NOT EXISTS (SELECT 1 FROM broken b WHERE b.ts_code = q.ts_code AND b.trade_date = q.trade_date
                     AND b.file_name = q.file_name) AS sound
  FROM quote_history q)
SELECT ts_code, strptime(trade_date, '%Y%m%d')::DATE AS trade_date, {', '.join(M)}, file_name,
       CASE WHEN first_value(sound) OVER (PARTITION BY ts_code, trade_date ORDER BY extract DESC, file_name DESC)
            THEN 'current' WHEN sound THEN 'repaired' ELSE 'refetch' END AS status
FROM checked
QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY sound DESC, extract DESC, file_name DESC) = 1
"""
