"""Reports that analysts and buyers read beside the forecast, from cleaned feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.columns import canonical_names

PAIR = ["StoreNo", "IDX"]
DAY_KEY = [*PAIR, "DateNo"]


def weekly_store_sales(sales: DataFrame) -> DataFrame:
    """Units and value per store, product and ISO week (Monday to Sunday), rounded to 4 decimals.

    A null or NaN value is left out; a week without any value has a null ``value``.
    """
    value = F.nanvl("SalesValue", F.lit(None).cast("double"))
    return sales.groupBy(*PAIR, F.extract(F.lit("YEAROFWEEK"), "DateNo").alias("iso_year"),
                         F.weekofyear("DateNo").alias("iso_week")).agg(
        F.round(F.sum("Sales"), 4).alias("units"), F.round(F.sum(value), 4).alias("value"))


def stock_out_lost_units(out_of_stock: DataFrame, sales: DataFrame) -> DataFrame:
    """Units lost per stock-out day: what the store usually sells of the product less what it sold.

    ``usual`` is the mean over the pair's days with sales lines and no stock-out, null if it has
    none. Lines are summed per day first, so a window holds one row per day of a pair at most.
    """
    lines = sales.select(*DAY_KEY, "Sales", F.lit(False).alias("out"))
    events = out_of_stock.select(*DAY_KEY, F.lit(None).cast("double").alias("Sales"), F.lit(True).alias("out"))
    days = lines.unionByName(events).groupBy(*DAY_KEY).agg(F.sum("Sales").alias("sold"), F.max("out").alias("out"))
    usual = F.avg(F.when(~F.col("out"), F.col("sold"))).over(Window.partitionBy(*PAIR))
    rated = days.withColumn("usual", usual).where("out").fillna(0.0, ["sold"])
    lost = F.when(F.col("usual").isNotNull(), F.greatest(F.col("usual") - F.col("sold"), F.lit(0.0)))
    return rated.select(*DAY_KEY, "sold", "usual", lost.alias("lost"))


def stock_out_spells(lost_units: DataFrame) -> DataFrame:
    """Runs of consecutive stock-out days per store and product, with the units lost in each.

    ``lost_units`` has one row per stock-out day, as ``stock_out_lost_units`` returns them. The days of
    a run lie as far from their places in the pair's order as each other.
    """
    place = F.row_number().over(Window.partitionBy(*PAIR).orderBy("DateNo"))
    runs = lost_units.withColumn("run", F.date_sub("DateNo", place)).groupBy(*PAIR, "run")
    return runs.agg(F.min("DateNo").alias("first_day"), F.max("DateNo").alias("last_day"), F.count("DateNo").alias("days"),
                    F.sum("lost").alias("lost")).drop("run")


def promotion_uplift(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Units sold per campaign against what the same products usually sell without promotion.

    A product's usual units are its mean per line without a promotion id. Sales of products
    without such lines are counted in ``unrated_rows`` and left out of the other sums. Lines are
    summed per product and promotion id first, and only these sums are compared and joined.
    """
    sums = sales.groupBy("IDX", "ID").agg(F.count(F.lit(1)).alias("n"), F.sum("Sales").alias("sold"))
    usual = F.max(F.when(F.col("ID").isNull(), F.col("sold") / F.col("n"))).over(Window.partitionBy("IDX"))
    campaigns = promotions.select("ID", "ID_Promo").distinct()
    rated = F.col("usual").isNotNull()
    totals = sums.withColumn("usual", usual).join(campaigns, "ID").groupBy("ID_Promo").agg(
        F.sum("n").alias("sales_rows"),
        F.sum(F.when(rated, 0).otherwise(F.col("n"))).alias("unrated_rows"),
        F.coalesce(F.sum(F.when(rated, F.col("sold"))), F.lit(0.0)).alias("units"),
        F.coalesce(F.sum(F.col("usual") * F.col("n")), F.lit(0.0)).alias("expected_units"))
    return totals.withColumn("uplift", F.when(F.col("expected_units") > 0, F.col("units") / F.col("expected_units")))


def sales_with_last_price(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Each sale with the latest price of its store and product on or before its day.

    Of several prices on one day, the one with the largest ``line_no`` counts. Prices are carried
    forward over distinct days, never over sales lines, so a busy product has few rows in a window.
    """
    price = F.struct("line_no", F.col("DateNo").alias("price_date"), "stock_price_net")
    listed = canonical_names(prices).select(*DAY_KEY, price.alias("price"))
    days = listed.unionByName(sales.select(*DAY_KEY).distinct(), allowMissingColumns=True).groupBy(*DAY_KEY).agg(
        F.max("price").alias("price"))
    latest = F.last("price", ignorenulls=True).over(Window.partitionBy(*PAIR).orderBy("DateNo"))
    known = days.select(*DAY_KEY, latest.alias("price"))
    return sales.join(known, DAY_KEY, "left").select(*sales.columns, "price.price_date", "price.stock_price_net")
