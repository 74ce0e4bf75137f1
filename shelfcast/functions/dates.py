"""Date expressions.

Raw day texts arrive as ``YYYYMMDD`` or ``YYYY-MM-DD``. Anything else (spaces,
other layouts, impossible days such as ``20240230``) is a missing date. The
layout is checked with a pattern first, because a bare format parse accepts
partial texts such as ``2024``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampType

COMPACT_DAY = r"^[0-9]{8}\z"
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_raw_date(c: Column | str, source_type: DataType | None = None) -> Column:
    """Read a raw day as a DATE; dates and timestamps pass through, numbers are read as YYYYMMDD."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(source_type, DateType):
        return col
    if isinstance(source_type, TimestampType):
        return F.to_date(col)
    if source_type is not None and source_type.typeName() in ("double", "float"):
        col = F.when(col == F.floor(col), col.cast("bigint")).cast("string")
    text = col.cast("string")
    return (F.when(text.rlike(COMPACT_DAY), F.try_to_date(text, "yyyyMMdd"))
            .when(text.rlike(ISO_DAY), F.try_to_date(text, "yyyy-MM-dd")))


def calendar_columns(day: Column | str) -> dict[str, Column]:
    """Day of week (Monday 0 to Sunday 6) and month (1 to 12)."""
    col = F.col(day) if isinstance(day, str) else day
    return {"dow": F.weekday(col).cast("int"), "month": F.month(col).cast("int")}


def period_start(day: Column | str, days: int = 30) -> Column:
    """Start of the ``days``-long bucket counted from 1970-01-01 that holds ``day``."""
    if days < 1:
        raise ValueError("a period has at least one day")
    col = F.col(day) if isinstance(day, str) else day
    if days == 1:
        return col
    return F.date_from_unix_date((F.floor(F.unix_date(col) / days) * days).cast("int"))


def day_sql(column: str) -> str:
    """The same day rule as a DuckDB SQL expression, for reference queries over the raw tables."""
    return (f"(CASE WHEN regexp_full_match({column}, '[0-9]{{8}}') "
            f"THEN CAST(try_strptime({column}, '%Y%m%d') AS DATE) "
            f"WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({column}, '%Y-%m-%d') AS DATE) END)")
