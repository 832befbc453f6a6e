"""Reads the landed feed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith import schemas
from barsmith.sources.session import session_setting


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads Parquet with a declared schema and keeps exactly its columns, in its order.

    Extra columns in the files are ignored; a missing column fails the job.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in schema.fields])


def greatest_value(spark: SparkSession, path: str, column: str) -> object:
    """The greatest value of a date or number column, from the file footers alone; no row is read.

    Footers cut long text short, so a text column is an error.
    """
    with (session_setting(spark, "spark.sql.sources.useV1SourceList", ""),
          session_setting(spark, "spark.sql.parquet.aggregatePushdown", "true")):
        greatest = spark.read.parquet(path).agg(F.max(column))
        if "PushedAggregation: [MAX(" not in greatest._jdf.queryExecution().executedPlan().toString():
            raise ValueError(f"the footers of {path} do not give the greatest {column}")
        return greatest.first()[0]


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One landed feed, ``<root>/<name>.parquet``, with the schema declared for it."""
    schema = schemas.FEEDS[name]
    return read_parquet_table(spark, f"{root.rstrip('/')}/{name}.parquet", schema)


class Feeds:
    """The landed tables of one run, read lazily by name from a folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.FEEDS:
            return read_feed(self.spark, self.root, name)
        raise AttributeError(name)
