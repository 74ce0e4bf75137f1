"""Enrichment of sales lines with product, price, stock-out and promotion columns.

All joins are left equi-joins with the sales lines as the base: a line is never
lost, every matching enrichment row repeats it, no match gives nulls, and null
keys never match. The price and stock-out joins share the key (store, product,
day), so the sales side is exchanged once for both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import calendar_columns
from shelfcast.operators.columns import canonical_names

DAY_KEY = ["StoreNo", "IDX", "DateNo"]
PROMOTION_COLUMNS = {
    "ID_Promo": "bigint",
    "TypeExtention": "string",
    "ProductFunction": "string",
    "discount_percent": "double",
    "MechanismType": "string",
    "DateStart": "date",
    "DateEnd": "date",
}
# Output layout of merged sales; Price follows SalesValue when the feed carries it.
MERGED_COLUMNS = ["StoreNo", "IDX", "DateNo", "Sales", "SalesValue", "ID", "Brand", "DIV2",
                  "stock_price_net", "OOS", "promo", *PROMOTION_COLUMNS, "dow", "month"]


def merged_columns(has_price: bool) -> list[str]:
    cols = list(MERGED_COLUMNS)
    if has_price:
        cols.insert(cols.index("SalesValue") + 1, "Price")
    return cols


def join_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Brand and DIV2 from every catalogue row of the product."""
    return sales.join(products.select("IDX", "Brand", "DIV2"), "IDX", "left")


def join_planogram(sales: DataFrame, planogram: DataFrame) -> DataFrame:
    """stock_price_net from every price row of the exact store, product and day (no carry-forward)."""
    prices = canonical_names(planogram).select(*DAY_KEY, "stock_price_net")
    return sales.join(prices, DAY_KEY, "left")


def flag_out_of_stock(sales: DataFrame, out_of_stock: DataFrame) -> DataFrame:
    """OOS = 1 once per matching stock-out row, else one row with OOS = 0.

    The feed's own flag is ignored. Stock-outs are counted per key before the
    join, so the right side is unique and exchanged pre-aggregated; the count
    then repeats the line as often as the stock-out was listed.
    """
    events = (canonical_names(out_of_stock).groupBy(*DAY_KEY)
              .agg(F.count(F.lit(1)).alias("_events")))
    joined = sales.join(events, DAY_KEY, "left")
    flags = F.when(F.col("_events").isNull(), F.array(F.lit(0))).otherwise(
        F.array_repeat(F.lit(1), F.col("_events").cast("int")))
    return joined.withColumn("OOS", F.explode(flags)).drop("_events")


def join_promotions(sales: DataFrame, promotions: DataFrame | None) -> DataFrame:
    """promo = 1 when the line has an ID; promotion columns from every line with that ID.

    Lines without an ID (most of them) match nothing, but would all hash to one partition,
    so a second key spreads them. It is 0 for every line with an ID.
    """
    nulls = {c: F.lit(None).cast(t) for c, t in PROMOTION_COLUMNS.items()}
    if "ID" not in sales.columns:
        return sales.withColumn("ID", F.lit(None).cast("bigint")).withColumn(
            "promo", F.lit(0)).withColumns(nulls)
    if promotions is None:
        return sales.withColumn("promo", F.col("ID").isNotNull().cast("int")).withColumns(nulls)
    # The remainder by 1 is 0, but no constant: Spark would take a constant out of the join keys.
    lines = promotions.select("ID", F.pmod("ID", F.lit(1)).alias("_spread"), *PROMOTION_COLUMNS)
    spread = F.when(F.col("ID").isNull(), F.xxhash64(*DAY_KEY)).otherwise(F.lit(0))
    return (sales.withColumn("_spread", spread).join(lines, ["ID", "_spread"], "left").drop("_spread")
            .withColumn("promo", F.col("ID").isNotNull().cast("int")))


def add_calendar(sales: DataFrame) -> DataFrame:
    return sales.withColumns(calendar_columns("DateNo"))


def enrich_sales(sales: DataFrame, products: DataFrame, planogram: DataFrame, out_of_stock: DataFrame,
                 promotions: DataFrame | None) -> DataFrame:
    """Merged sales: each line times its product, price, stock-out and promotion matches."""
    has_price = "Price" in sales.columns
    out = join_promotions(sales, promotions)
    out = join_products(out, products)
    out = join_planogram(out, planogram)
    out = flag_out_of_stock(out, out_of_stock)
    out = add_calendar(out)
    return out.select(*merged_columns(has_price))
