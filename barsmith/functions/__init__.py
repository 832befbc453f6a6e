"""Column expressions: prefixes, dates, period ends, rounding and exact sums."""

from barsmith.functions.expressions import (
    exact_sum,
    exact_sum_or_zero,
    extract_date,
    extract_date_text,
    fill_zero,
    first_non_null,
    format_date,
    last_non_null,
    null_safe_differs,
    parse_date,
    pct_change,
    period_end,
    price_change,
    round_half_even,
    starts_with_any,
    try_parse_date,
)

__all__ = [
    "exact_sum",
    "exact_sum_or_zero",
    "extract_date",
    "extract_date_text",
    "fill_zero",
    "first_non_null",
    "format_date",
    "last_non_null",
    "null_safe_differs",
    "parse_date",
    "pct_change",
    "period_end",
    "price_change",
    "round_half_even",
    "starts_with_any",
    "try_parse_date",
]
