"""Column helpers shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def starts_with_any(c: str | Column, prefixes: Iterable[str]) -> Column:
    """True when the text starts with any of the prefixes; NULL text gives NULL."""
    c = _col(c)
    cond = None
    for p in prefixes:
        test = c.startswith(p)
        cond = test if cond is None else (cond | test)
    return cond if cond is not None else F.lit(False)


def extract_date_text(file_name: str | Column) -> Column:
    """The eight characters before ``.csv`` at the end of an extract's file name.

    For a well-formed name these are the ``yyyyMMdd`` digits of the extract
    date, which order like the date; ``extract_date`` checks them strictly.
    """
    return F.substring(_col(file_name), -12, 8)


def parse_date(c: str | Column, what: str = "date") -> Column:
    """Parses ``yyyyMMdd`` text strictly: a value that is not a real date fails the job.

    NULL stays NULL. The failure does not depend on the session's ANSI setting.
    """
    c = _col(c)
    failure = F.when(c.isNotNull(), F.raise_error(F.concat(F.lit(f"unparseable {what}: "), c)))
    return F.coalesce(F.try_to_date(c, "yyyyMMdd"), failure.cast("date"))


def try_parse_date(c: str | Column) -> Column:
    """Parses ``yyyyMMdd`` text leniently: anything that is not a real date becomes NULL."""
    return F.try_to_date(_col(c), "yyyyMMdd")


def extract_date(file_name: str | Column) -> Column:
    """The extract date of a quote file, parsed strictly from its name."""
    name = _col(file_name)
    text = F.when(name.endswith(".csv"), extract_date_text(name)).otherwise(name)
    return parse_date(text, "extract date in file name")


def format_date(c: str | Column, pattern: str = "yyyy-MM-dd") -> Column:
    return F.date_format(_col(c), pattern)


def period_end(d: str | Column, cycle: str) -> Column:
    """The last calendar day of the period holding ``d``.

    Weeks run Saturday to Friday and are dated on the Friday; months, quarters and
    years on their last calendar day, which may lie after the last trading day.
    """
    d = _col(d)
    if cycle == "daily":
        return d
    if cycle == "weekly":
        # dayofweek: Sunday 1 .. Saturday 7; Friday is 6.
        return F.date_add(d, (F.lit(13) - F.dayofweek(d)) % 7)
    if cycle == "monthly":
        return F.last_day(d)
    if cycle == "quarterly":
        return F.last_day(F.make_date(F.year(d), F.quarter(d) * 3, F.lit(1)))
    if cycle == "yearly":
        return F.make_date(F.year(d), F.lit(12), F.lit(31))
    raise ValueError(f"unknown cycle {cycle!r}")


def round_half_even(c: str | Column, places: int) -> Column:
    """Rounds as NumPy does: scale by 10^places, round half to even, scale back.

    Adding 0.0 turns -0.0 into 0.0.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def price_change(close: str | Column, pre_close: str | Column) -> Column:
    return round_half_even(_col(close) - _col(pre_close), 2)


def pct_change(close: str | Column, pre_close: str | Column) -> Column:
    """Percent change from unrounded prices, to 2 places; 0 when the base is 0."""
    close, pre_close = _col(close), _col(pre_close)
    return (F.when(pre_close != 0, round_half_even((close - pre_close) / pre_close * F.lit(100.0), 2))
            .otherwise(F.lit(0.0)))


def fill_zero(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(0.0))


# Sums of doubles are taken as exact decimals, so neither row order nor
# partitioning can change the result. Inputs carry at most six decimals.
EXACT_SUM_TYPE = "decimal(28,6)"


def exact_sum(c: str | Column) -> Column:
    """Sum of the non-NULL values as an exact decimal sum turned back into a double; NULL if none."""
    return F.sum(_col(c).cast(EXACT_SUM_TYPE)).cast("double")


def exact_sum_or_zero(c: str | Column) -> Column:
    return F.coalesce(exact_sum(c), F.lit(0.0))


def first_non_null(value: str | Column, order: str | Column) -> Column:
    """Value of the row with the least ``order`` among rows whose value is not NULL."""
    value = _col(value)
    return F.min_by(value, F.when(value.isNotNull(), _col(order)))


def last_non_null(value: str | Column, order: str | Column) -> Column:
    """Value of the row with the greatest ``order`` among rows whose value is not NULL."""
    value = _col(value)
    return F.max_by(value, F.when(value.isNotNull(), _col(order)))


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    """True when the two values differ, NULL equal to NULL."""
    return ~_col(a).eqNullSafe(_col(b))
