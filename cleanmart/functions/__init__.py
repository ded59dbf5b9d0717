"""Column expressions: tolerant parsing, keys, ratios and report formatting."""

from cleanmart.functions.columns import (
    DATE_SPELLINGS,
    NULL_TEXT,
    cast_columns,
    date_spelling,
    format_sample,
    month_start,
    parse_date,
    parse_date_lenient,
    parse_date_spelling,
    safe_decimal,
    safe_double,
    safe_ratio,
    show_null,
    surrogate_key,
    zero_fill,
)

__all__ = [
    "DATE_SPELLINGS",
    "NULL_TEXT",
    "cast_columns",
    "date_spelling",
    "format_sample",
    "month_start",
    "parse_date",
    "parse_date_lenient",
    "parse_date_spelling",
    "safe_decimal",
    "safe_double",
    "safe_ratio",
    "show_null",
    "surrogate_key",
    "zero_fill",
]
