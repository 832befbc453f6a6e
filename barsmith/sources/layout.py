"""File layouts in which a filter on any of several columns opens few files.

Sorting by symbol and then date serves filters on the symbol alone: every file holds
all dates. A space-filling curve (Z-order) serves both. Each column is cut into
ranges that hold about equally many rows, and the bits of the range numbers are
interleaved; rows near on the curve are near in every column. Files take one
stretch of the curve each, so their footers span few symbols and few dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Each column is cut into 2 to this power ranges.
BITS = 6


def _as_number(df: DataFrame, name: str) -> Column:
    """A number that orders like the column; of text, its first seven bytes."""
    kind = df.schema[name].dataType.simpleString()
    if kind == "string":
        return F.conv(F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), 1, 7)), 14, "0"), 16, 10).cast("double")
    return F.unix_date(name).cast("double") if kind == "date" else F.col(name).cast("double")


def _range_number(value: Column, bounds: list[float]) -> Column:
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < value)) if bounds else F.lit(0)


def curve_position(df: DataFrame, columns: Sequence[str], bits: int = BITS) -> Column:
    """Where each row of ``df`` lies on the curve through ``columns``. NULLs lie at the start."""
    numbers = df.select(*[_as_number(df, c).alias(c) for c in columns])
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    bounds = numbers.approxQuantile(list(columns), shares, 0.25 / (1 << bits))
    position = F.lit(0).cast("long")
    for at, (name, own) in enumerate(zip(columns, bounds)):
        number = _range_number(F.coalesce(_as_number(df, name), F.lit(float("-inf"))), own)
        for bit in range(bits):
            taken = F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("long")
            position = position + F.shiftleft(taken, bit * len(columns) + len(columns) - 1 - at)
    return position


def write_clustered(df: DataFrame, path: str, columns: Sequence[str], files: int, bits: int = BITS) -> None:
    """Writes ``df`` in about ``files`` Parquet files along the curve, each sorted by ``columns``."""
    placed = df.withColumn("_curve", curve_position(df, columns, bits))
    (placed.repartitionByRange(files, "_curve").sortWithinPartitions(*columns).drop("_curve")
     .write.mode("overwrite").parquet(path))
