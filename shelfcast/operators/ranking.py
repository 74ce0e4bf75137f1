"""Rankings by line counts: busiest stores and each store's most frequent products.

Both rank by the number of sales lines, not units, and break ties by the smaller
key so that the result is a total order. Counting is a partial-then-final
aggregate, so a hot store or product is pre-aggregated on every map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def line_counts(sales: DataFrame, keys: tuple[str, ...] = ("StoreNo", "IDX")) -> DataFrame:
    """Rows per non-null key combination."""
    cond = None
    for k in keys:
        test = F.col(k).isNotNull()
        cond = test if cond is None else cond & test
    return sales.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))


def top_stores(counts: DataFrame, n: int | None = 2) -> DataFrame:
    """The ``n`` stores with most rows (``None``: all), ranked 1..n; from ``line_counts`` output."""
    per_store = counts.groupBy("StoreNo").agg(F.sum("rows").alias("rows"))
    ordered = per_store.orderBy(F.desc("rows"), F.asc("StoreNo"))
    if n is not None:
        if n < 1:
            raise ValueError("n must be positive, or None for all stores")
        ordered = ordered.limit(n)
    # The ranked set is at most n rows (or one row per store), so a global window is small.
    rank = F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("StoreNo")))
    return ordered.select("StoreNo", "rows", rank.cast("int").alias("rank"))


def top_products_per_store(counts: DataFrame, n: int | None = 200) -> DataFrame:
    """Per store, the ``n`` products with most rows (``None``: all), ranked 1..n.

    The rank filter lets Spark keep only the top ``n`` per store on each task
    before the exchange, so a store with a huge assortment never reaches one task whole.
    """
    order = Window.partitionBy("StoreNo").orderBy(F.desc("rows"), F.asc("IDX"))
    ranked = counts.select("StoreNo", "IDX", "rows", F.row_number().over(order).cast("int").alias("rank"))
    if n is not None:
        if n < 1:
            raise ValueError("n must be positive, or None for all products")
        ranked = ranked.where(F.col("rank") <= n)
    return ranked
