"""Numeric expressions for feed text and measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole(c: Column | str) -> Column:
    """Text read as a whole decimal integer (BIGINT); anything else, or overflow, is null."""
    col = _col(c)
    return F.when(col.rlike(WHOLE), col.try_cast("bigint"))


def parse_decimal(c: Column | str) -> Column:
    """Text read as a plain decimal number (DOUBLE); 'NaN', exponents, quotes or spaces give null."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL), col.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that null tests and fills treat both as missing."""
    col = _col(c)
    return F.nanvl(col, F.lit(None).cast("double"))


def to_float(c: Column | str) -> Column:
    """Single-precision number; unreadable values become null."""
    return _col(c).try_cast("float")


def whole_as_text(c: Column | str) -> Column:
    """An integer key in plain decimal text ('4417', never '4417.0' or '4.417E3')."""
    return _col(c).try_cast("bigint").cast("string")


def whole_sql(column: str) -> str:
    """``parse_whole`` as a DuckDB SQL expression."""
    return f"(CASE WHEN regexp_full_match({column}, '[+-]?[0-9]+') THEN TRY_CAST({column} AS BIGINT) END)"


def decimal_sql(column: str) -> str:
    """``parse_decimal`` as a DuckDB SQL expression."""
    return (f"(CASE WHEN regexp_full_match({column}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN TRY_CAST({column} AS DOUBLE) END)")
