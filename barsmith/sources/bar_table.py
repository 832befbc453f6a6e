"""The bar table on files: versioned Parquet partitioned by cycle, with catalog statistics.

Parquet has no MERGE, so every load writes the merged table as the next version
and never overwrites the version it read; readers always take the greatest
committed version. After a load the version is registered as a catalog table
and analysed, so later plans can use its statistics.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from barsmith import schemas
from barsmith.operators.upsert import assert_keys_not_null, upsert
from barsmith.sources import storage
from barsmith.sources.tables import read_parquet_table


class BarTable:
    """A bar table rooted at ``root``, known to the catalog as ``name``."""

    def __init__(self, spark: SparkSession, root: str, name: str = "barsmith_bars"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name

    def ensure(self) -> str:
        """Creates the table as an empty first version if it has none; returns the current version."""
        current = storage.current_version_path(self.spark, self.root)
        if current is None:
            empty = self.spark.createDataFrame([], schemas.BARS)
            current = self._write(empty)
        return current

    def read(self) -> DataFrame:
        path = storage.current_version_path(self.spark, self.root)
        if path is None:
            raise FileNotFoundError(f"bar table {self.root} has no committed version")
        return read_parquet_table(self.spark, path, schemas.BARS)

    def _write(self, bars: DataFrame) -> str:
        path = storage.next_version_path(self.spark, self.root)
        (assert_keys_not_null(bars).select(*[f.name for f in schemas.BARS.fields])
         .write.mode("overwrite").partitionBy("cycle").parquet(path))
        return path

    def replace_with(self, bars: DataFrame, analyze: bool = True) -> str:
        """Writes ``bars`` as the next version, refreshes statistics if asked, returns the version's path."""
        path = self._write(bars)
        if analyze:
            self.analyze(path)
        return path

    def merge(self, updates: DataFrame, base: DataFrame | None = None) -> str:
        """Upserts ``updates`` into the current version (or ``base``) and writes the next version.

        A table without a version is created by this write (or, with no
        ``base``, as an empty first version that the merge then reads).
        """
        if base is None:
            self.ensure()
            base = self.read()
        return self.replace_with(upsert(base, updates))

    def analyze(self, path: str) -> None:
        """Points the catalog table at ``path`` and refreshes its size, row count and key statistics.

        The optimizer uses the key columns (joins, filters on symbol, date and
        cycle); sketching every measure as well would triple the cost of each
        load for statistics no plan reads.
        """
        analyze_table(self.spark, self.name, path, schemas.BAR_KEY)


def analyze_table(spark: SparkSession, name: str, path: str, columns: Sequence[str] | None = None) -> None:
    """Registers ``path`` as catalog table ``name`` and refreshes its statistics for the optimizer.

    Table-level size and row count are always computed; column statistics for
    ``columns``, or for all columns when none are named.

    A table of that name is replaced only if it is an external table (dropping
    one removes the catalog entry, never files); a managed table is an error.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is a managed table; choose another name for the bar table")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if any(c.isPartition for c in spark.catalog.listColumns(name)):
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    which = "ALL COLUMNS" if columns is None else "COLUMNS " + ", ".join(columns)
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR {which}")


def catalog_row_count(spark: SparkSession, name: str) -> int | None:
    """The row count that the last ``ANALYZE`` stored for catalog table ``name``, if any."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Statistics'").collect()
    if not rows:
        return None
    m = re.search(r"(\d+) rows", rows[0]["data_type"])
    return int(m.group(1)) if m else None
