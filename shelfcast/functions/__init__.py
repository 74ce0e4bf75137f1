"""Column expressions: lenient parsing of raw text, calendar parts and periods."""

from shelfcast.functions.dates import calendar_columns, parse_raw_date, period_start
from shelfcast.functions.numbers import (
    nan_to_null,
    parse_decimal,
    parse_whole,
    to_float,
    whole_as_text,
)

__all__ = [
    "calendar_columns",
    "nan_to_null",
    "parse_decimal",
    "parse_raw_date",
    "parse_whole",
    "period_start",
    "to_float",
    "whole_as_text",
]
