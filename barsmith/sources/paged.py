"""Paged vendor results: landed pages of limit/offset requests, put together into one table.

A fetch asks for ``page_limit`` rows at a growing ``page_offset`` until a page
comes back empty. Pages behind the empty one belong to an earlier, longer fetch
and are left out. A page that never landed is a loss and fails the job, as does a
fetch without an empty page, since it may have been cut short. A page may begin
with the last row of the page before; that row counts once.

The chain of offsets is followed on one small row per page (sizes and hashes), so
the items themselves are never gathered per fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAGE_KEY = ["feed", "batch", "page_offset"]


def _digest(item: Column) -> Column:
    """A hash of all fields by name; hashing the struct itself would pass over NULLs."""
    return F.xxhash64(F.to_json(item))


def page_chain(pages: DataFrame) -> DataFrame:
    """The pages before each fetch's empty page, and whether each begins with a row that it repeats."""
    fetch = Window.partitionBy("feed", "batch")
    in_order = fetch.orderBy("page_offset")
    brief = pages.select(*PAGE_KEY, "page_limit", F.size("items").alias("n"),
                         _digest(F.get("items", F.lit(0))).alias("head"), _digest(F.try_element_at("items", F.lit(-1))).alias("tail"))
    expected = F.coalesce(F.lag("page_offset").over(in_order) + F.lag("page_limit").over(in_order), F.lit(0))
    end, offset = F.col("end"), F.col("page_offset")
    name = F.concat_ws(" ", "feed", "batch")
    before_end = (F.when(end.isNull(), F.raise_error(F.concat(F.lit("no empty page ends the fetch "), name)))
                  .when((offset <= end) & (offset != F.col("expected")), F.raise_error(F.concat(
                      F.lit("page "), F.col("expected"), F.lit(" is missing or repeated in the fetch "), name)))
                  .otherwise(offset < end))
    return (brief.withColumn("end", F.min(F.when(F.col("n") == 0, offset)).over(fetch))
            .withColumn("expected", expected)
            .withColumn("repeats", F.coalesce(F.col("head") == F.lag("tail").over(in_order), F.lit(False)))
            .filter(before_end).select(*PAGE_KEY, "repeats"))


def collect_pages(pages: DataFrame) -> DataFrame:
    """Every row of the landed pages once: feed, batch, its position in the fetch, and the item's own columns."""
    rows = (pages.join(page_chain(pages), PAGE_KEY)
            .select("feed", "batch", "page_offset", "repeats", F.posexplode("items").alias("at", "item"))
            .filter((F.col("at") > 0) | ~F.col("repeats")))
    return rows.select("feed", "batch", (F.col("page_offset") + F.col("at")).alias("position"), "item.*")


# DuckDB statement of the collected rows, over the landed pages.

COLLECTED_ROWS_CTE = """collected AS (
  SELECT feed, batch, page_offset + i - 1 AS position, unnest(items[i]) FROM (
    SELECT *, unnest(range(1, len(items) + 1)) AS i FROM (
      SELECT *, min(CASE WHEN len(items) = 0 THEN page_offset END) OVER (PARTITION BY feed, batch) AS page_end,
             lag(items[-1]) OVER (PARTITION BY feed, batch ORDER BY page_offset) AS last_before
      FROM feed_pages)
    WHERE page_offset < page_end)
  WHERE i > 1 OR items[1] IS DISTINCT FROM last_before)"""

COLLECT_PAGED_FEED_SQL = f"WITH {COLLECTED_ROWS_CTE} SELECT * FROM collected"
