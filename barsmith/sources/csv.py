"""Headed CSV in and out, round-tripping commas, quotes, line breaks and leading zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Writer and reader options that keep text byte for byte: every field is
# quoted when needed, quotes are doubled, blanks are kept, NULL is an empty field.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Writes headed CSV, replacing what was at ``path`` by default."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Reads headed CSV with a declared schema, binding columns by header name.

    Every column is read as text first and cast afterwards, so a file whose
    columns come in another order still binds correctly and ``000001`` stays a
    string. ``multiline`` is needed only where text holds line breaks; such files
    cannot be split, so it is off by default.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", str(multiline).lower())
    text = reader.option("inferSchema", "false").csv(path)
    missing = [f.name for f in schema.fields if f.name not in text.columns]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    return text.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
