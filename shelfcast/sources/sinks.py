"""Writers. Every output at a path replaces what an earlier run wrote there, once it is complete.

Each returns the folder of the version that it wrote; ``versions`` finds the current one by path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.versions import new_folder, publish


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Snappy Parquet."""
    folder = new_folder(path)
    writer = df.write.option("compression", "snappy")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return publish(df.sparkSession, path, folder)


def write_csv(df: DataFrame, path: str) -> str:
    """CSV with a header line."""
    folder = new_folder(path)
    df.write.option("header", True).csv(folder)
    return publish(df.sparkSession, path, folder)


def write_json(df: DataFrame, path: str) -> str:
    """JSON lines, one small report per file set."""
    folder = new_folder(path)
    df.coalesce(1).write.json(folder)
    return publish(df.sparkSession, path, folder)


def write_lines(df: DataFrame, path: str, order_by: str, line_col: str = "line") -> str:
    """A text file of ``line_col`` in ``order_by`` order across its part files."""
    folder = new_folder(path)
    df.orderBy(order_by).select(line_col).write.text(folder)
    return publish(df.sparkSession, path, folder)


def read_back(spark: SparkSession, path: str) -> DataFrame:
    """A written Parquet table, read again so later steps start from the file."""
    return spark.read.parquet(path)
