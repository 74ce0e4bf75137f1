"""Intermediate tables that survive a lost executor, in the folder the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfcast.session import run_dir

# Parquet's writer looks at its memory after 100 rows at the earliest, unless told otherwise.
FEW_ROWS_AT_ONCE = {"parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1, "parquet.block.size": 4 << 20}


def written(df: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    It cuts the lineage, so that a later failure repeats no earlier work, and gives
    Spark the table's true size when it chooses between a broadcast and a shuffle. With
    ``large_rows``, for rows of some MB each, tasks that write or read them hold only a few at a time.
    """
    path = run_dir(df.sparkSession, name)
    df.write.options(**FEW_ROWS_AT_ONCE if large_rows else {}).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
