"""Small table operators: screens, conforming projections, tags, unions and latest-date filters."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions import starts_with_any


def board_filter(df: DataFrame, include: Iterable[str] = ("6", "3", "0"), exclude: Iterable[str] = ("68",),
                 col: str = "ts_code") -> DataFrame:
    """Keeps codes starting with an included prefix and with no excluded prefix."""
    return df.filter(starts_with_any(col, include) & ~starts_with_any(col, exclude))


def require_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drops rows with a NULL in any of ``cols``."""
    return df.dropna(subset=list(cols))


def exclude_flagged_names(df: DataFrame, marker: str = "ST", col: str = "name") -> DataFrame:
    """Drops names containing ``marker`` anywhere, case-sensitively; a NULL name is dropped too."""
    return df.filter(~F.col(col).contains(marker))


def date_range(df: DataFrame, start: str, end: str, col: str = "trade_date") -> DataFrame:
    """Keeps rows with start <= date <= end, both inclusive (``yyyy-MM-dd``)."""
    return df.filter(F.col(col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Selects the schema's columns in its order, cast to its types; a missing column fails."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def tag_rows(df: DataFrame, **constants) -> DataFrame:
    """Stamps constant columns, such as the cycle label, on every row."""
    return df.withColumns({k: F.lit(v) for k, v in constants.items()})


def restrict_to_universe(daily: DataFrame, universe: DataFrame, key: str = "ts_code") -> DataFrame:
    """Rows of ``daily`` whose symbol is in ``universe``; a semi-join, so no universe column is added.

    Spark's size checks decide between a broadcast and a shuffled join.
    """
    return daily.join(universe.select(key).distinct(), key, "left_semi")


def latest_date(df: DataFrame, col: str = "trade_date") -> DataFrame:
    """The table-wide greatest value of ``col``, as one row."""
    return df.select(F.max(col).alias(col))


def at_latest_date(df: DataFrame, col: str = "trade_date") -> DataFrame:
    """Rows on the table-wide latest date; the date is a scalar subquery, evaluated once."""
    return df.filter(F.col(col) == df.select(F.max(col)).scalar())


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Appends frames by column name, keeping duplicates; a column missing from a frame is NULL there."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
