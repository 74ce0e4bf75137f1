"""Data-quality views over the cleaned feeds: where merged sales gets nulls or repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from shelfcast.operators.columns import canonical_names

DAY_KEY = ["StoreNo", "IDX", "DateNo"]


def unmatched_promotion_sales(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Sales lines with an ID that no promotion line has (promo 1, promotion columns null)."""
    ids = promotions.select("ID").where(F.col("ID").isNotNull()).distinct()
    return sales.where(F.col("ID").isNotNull()).join(ids, "ID", "left_anti").select(*sales.columns)


def promotion_date_mismatch(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Pairs of a promoted line and its promotion line where the day is outside DateStart..DateEnd."""
    lines = promotions.select("ID", "DateStart", "DateEnd")
    pairs = sales.where(F.col("ID").isNotNull()).select("DateNo", "StoreNo", "IDX", "ID").join(lines, "ID")
    inside = (F.col("DateNo") >= F.col("DateStart")) & (F.col("DateNo") <= F.col("DateEnd"))
    return pairs.where(~F.coalesce(inside, F.lit(False))).select(
        "DateNo", "StoreNo", "IDX", "ID", "DateStart", "DateEnd")


def _key_text(df: DataFrame, keys: list[str]) -> F.Column:
    parts = []
    for k in keys:
        col = F.col(k)
        if isinstance(df.schema[k].dataType, DateType):
            parts.append(F.date_format(col, "yyyy-MM-dd"))
        else:
            parts.append(col.cast("string"))
    return F.concat_ws("|", *parts)


def key_duplicates(df: DataFrame, keys: list[str], source: str) -> DataFrame:
    """Keys found in two or more rows: copies, and distinct full rows among them.

    Rows are first counted per distinct full row (pre-aggregated on every task),
    then per key.
    """
    full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = full.groupBy(*keys).agg(F.sum("_copies").alias("copies"),
                                      F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.where(F.col("copies") >= 2).select(
        F.lit(source).alias("source"), _key_text(df, keys).alias("key"),
        F.col("copies").cast("bigint"), F.col("distinct_rows").cast("bigint"))


def enrichment_key_duplicates(products: DataFrame, planogram: DataFrame, out_of_stock: DataFrame,
                              promotions: DataFrame) -> DataFrame:
    return (key_duplicates(products, ["IDX"], "products")
            .unionByName(key_duplicates(planogram, ["source_stock_date", "location_id", "product_id"],
                                        "planogram"))
            .unionByName(key_duplicates(out_of_stock, DAY_KEY, "out_of_stock"))
            .unionByName(key_duplicates(promotions, ["ID"], "promotions")))


def out_of_stock_without_sales(out_of_stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Stock-out days (store, product, day) with no sales line, and how often each was listed."""
    events = out_of_stock.groupBy(*DAY_KEY).agg(F.count(F.lit(1)).alias("events"))
    sold = sales.select(*DAY_KEY).distinct()
    return events.join(sold, DAY_KEY, "left_anti").select(*DAY_KEY, "events")


def price_coverage(sales: DataFrame, planogram: DataFrame) -> DataFrame:
    """Per store and day: sales_rows, priced_rows (with a price for that very day) and their ratio, coverage.

    Each sale counts once, however many prices are listed. Sales are counted per store, product
    and day before the join, so a busy store moves few rows.
    """
    key = ["StoreNo", "IDX", "DateNo"]
    counts = sales.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    priced = canonical_names(planogram).select(*key).distinct().withColumn("priced", F.lit(True))
    totals = counts.join(priced, key, "left").groupBy("StoreNo", "DateNo").agg(
        F.sum("n").alias("sales_rows"), F.sum(F.when(F.col("priced"), F.col("n")).otherwise(0)).alias("priced_rows"))
    return totals.withColumn("coverage", F.col("priced_rows") / F.col("sales_rows"))
