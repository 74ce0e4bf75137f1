"""The model input: merged sales without the promotion line id, measures filled and clipped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

# Missing (null or NaN) becomes 0 in these columns ...
FILL_ZERO = ("Sales", "SalesValue", "OOS", "discount_percent")
# ... and then a negative value becomes 0, each column on its own.
CLIP_NEGATIVE = ("Sales", "SalesValue", "discount_percent")


def fill_missing(df: DataFrame, columns=FILL_ZERO) -> DataFrame:
    """Null or NaN -> 0 in ``columns``; other columns unchanged."""
    types = {f.name: f.dataType for f in df.schema.fields}
    filled = {}
    for c in columns:
        if c not in types:
            continue
        col = F.col(c)
        if isinstance(types[c], (DoubleType, FloatType)):
            col = F.nanvl(col, F.lit(None).cast(types[c]))
        filled[c] = F.coalesce(col, F.lit(0).cast(types[c]))
    return df.withColumns(filled) if filled else df


def clip_negative(df: DataFrame, columns=CLIP_NEGATIVE) -> DataFrame:
    """Negative -> 0 in ``columns``; rows are kept and nulls stay null."""
    types = {f.name: f.dataType for f in df.schema.fields}
    clipped = {c: F.when(F.col(c) < 0, F.lit(0).cast(types[c])).otherwise(F.col(c))
               for c in columns if c in types}
    return df.withColumns(clipped) if clipped else df


def sanitize(merged: DataFrame) -> DataFrame:
    """Drop ``ID``, zero-fill and clip the measures; one row per input row."""
    out = merged.drop("ID") if "ID" in merged.columns else merged
    return clip_negative(fill_missing(out))
