"""A bar table stored in buckets of symbols, so that a merge shuffles only its updates.

Every version is written in as many buckets as the one before. The merge reads the
stored side bucket by bucket and deals only the updates out to match; each task
then writes one bucket. The catalog knows each version under a name of its own,
with its buckets, and readers go through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.operators.upsert import assert_keys_not_null
from barsmith.sources import storage
from barsmith.sources.bar_table import BarTable
from barsmith.sources.session import session_setting

BUCKET_KEY = "ts_code"
ORDER = ["cycle", "ts_code", "trade_date"]


class BucketedBarTable(BarTable):
    """A bar table under ``root`` in ``buckets`` buckets of symbols. The number is fixed for all its versions."""

    def __init__(self, spark: SparkSession, root: str, name: str = "barsmith_bucketed_bars", buckets: int = 64):
        super().__init__(spark, root, name)
        self.buckets = buckets

    def _catalog_name(self, path: str) -> str:
        """The version's table in the catalog, made known there if a session meets it for the first time."""
        name = f"{self.name}_{path.rpartition('=')[2]}"
        known = self.spark.catalog.tableExists(name)
        if known:
            at = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first()["data_type"]
            if at.rstrip("/").endswith(path.split(":", 1)[-1].lstrip("/")):
                return name
            self.spark.sql(f"DROP TABLE {name}")           # an external table: its files stay
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.BARS.fields)
        self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({BUCKET_KEY}) "
                       f"SORTED BY ({', '.join(ORDER)}) INTO {self.buckets} BUCKETS LOCATION '{path}'")
        return name

    def read(self) -> DataFrame:
        path = storage.current_version_path(self.spark, self.root)
        if path is None:
            raise FileNotFoundError(f"bar table {self.root} has no committed version")
        return self.spark.table(self._catalog_name(path))

    def _write(self, bars: DataFrame) -> str:
        """Writes the next version. Bars that are not dealt by symbol already are dealt once."""
        path = storage.next_version_path(self.spark, self.root)
        scratch = f"{self.name}_{path.rpartition('=')[2]}"
        if self.spark.catalog.tableExists(scratch):
            self.spark.sql(f"DROP TABLE {scratch}")
        (assert_keys_not_null(bars).select(*[f.name for f in schemas.BARS.fields])
         .write.mode("overwrite").bucketBy(self.buckets, BUCKET_KEY).sortBy(*ORDER).option("path", path)
         .saveAsTable(scratch))
        return path

    def replace_with(self, bars: DataFrame, analyze: bool = True) -> str:
        return self._store(bars.repartition(self.buckets, BUCKET_KEY), analyze)

    def _store(self, dealt: DataFrame, analyze: bool) -> str:
        path = self._write(dealt)
        if analyze:
            self.spark.sql(f"ANALYZE TABLE {self._catalog_name(path)} COMPUTE STATISTICS FOR COLUMNS {', '.join(schemas.BAR_KEY)}")
        return path

    def merged(self, updates: DataFrame) -> DataFrame:
        """The table after the merge. A key repeated in the updates fails the job."""
        keys, measures = schemas.BAR_KEY, schemas.MEASURES
        new = (updates.repartition(self.buckets, BUCKET_KEY).groupBy(*keys)
               .agg(*[F.max(m).alias(f"new_{m}") for m in measures], F.count("*").alias("times")))
        joined = self.read().join(new.hint("merge"), keys, "full")
        once = F.when(F.col("times") > 1, F.raise_error(F.concat(F.lit("repeated key in the updates: "), F.col("ts_code"))))
        value = lambda m: F.when(F.col("times").isNull(), F.col(m)).otherwise(F.col(f"new_{m}")).alias(m)
        return joined.select(F.coalesce(once.cast("string"), "ts_code").alias("ts_code"), *keys[1:], *map(value, measures))

    def merge(self, updates: DataFrame, base: DataFrame | None = None) -> str:
        """Upserts ``updates`` into the current version (``base`` becomes the first one) and writes the next."""
        if base is not None:
            self.replace_with(base, analyze=False)
        self.ensure()
        # By default Spark deals both sides anew unless they are split by all keys of the join.
        with session_setting(self.spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
            return self._store(self.merged(updates), analyze=True)
