"""Column selection and naming that tolerate feeds with optional columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Alternative names some feeds deliver, mapped to the names the jobs use.
CANONICAL_NAMES = {
    "source_stock_date": "DateNo",
    "location_id": "StoreNo",
    "product_id": "IDX",
    "dateno": "DateNo",
    "Ous": "OOS",
}


def existing(df: DataFrame, candidates: Iterable[str]) -> list[str]:
    """The candidates present in ``df``, in candidate order."""
    present = set(df.columns)
    return [c for c in candidates if c in present]


def select_existing(df: DataFrame, candidates: Iterable[str]) -> DataFrame:
    """Keep the candidate columns that exist, in candidate order."""
    return df.select(*existing(df, candidates))


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns that exist."""
    return df.drop(*existing(df, names))


def canonical_names(df: DataFrame, mapping: Mapping[str, str] = CANONICAL_NAMES) -> DataFrame:
    """Rename alternative column names to the canonical ones (only those present)."""
    renames = {old: new for old, new in mapping.items() if old in df.columns and new not in df.columns}
    return df.withColumnsRenamed(renames) if renames else df


def with_null_columns(df: DataFrame, typed: Mapping[str, str]) -> DataFrame:
    """Add each missing column of ``typed`` (name -> SQL type) as a typed null."""
    missing = {n: F.lit(None).cast(t) for n, t in typed.items() if n not in df.columns}
    return df.withColumns(missing) if missing else df
