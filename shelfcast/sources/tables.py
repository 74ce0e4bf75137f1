"""The delivered tables, read from Parquet with column pruning and filter pushdown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The retail tables a data folder holds, one Parquet file or folder each.
RETAIL_TABLES = (
    "store_sales",
    "products",
    "chosen_products",
    "chosen_stores",
    "out_of_stock",
    "planogram_feed",
    "promotions",
    "feed_files",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir``, stored as ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the retail tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in RETAIL_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
