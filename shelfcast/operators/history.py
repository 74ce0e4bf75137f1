"""What was known of each product in each store before a day's sales, to train honest forecasts on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.reports import DAY_KEY, PAIR, sales_with_last_price


def daily_demand_history(sales: DataFrame, out_of_stock: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per store, product and day with sales lines: that day's ``units``, and what came before.

    ``units_7`` and ``units_28`` sum the calendar days before the day, itself left out, and
    ``last_day`` is the latest earlier day with sales lines. The price is the last one known on
    the day. Lines, stock-outs and prices are each reduced to one row per day before they meet,
    so none multiplies another, and a window holds one row per day of a pair.
    """
    days = sales.groupBy(*DAY_KEY).agg(F.sum("Sales").alias("sold"), F.max(F.col("ID").isNotNull().cast("int")).alias("promo"))
    out = out_of_stock.select(*DAY_KEY, F.lit(1).alias("OOS")).distinct()
    known = sales_with_last_price(days, prices).join(out, DAY_KEY, "left")
    ordered = Window.partitionBy(*PAIR).orderBy(F.unix_date("DateNo"))

    def sold_before(n_days: int):
        return F.round(F.coalesce(F.sum("sold").over(ordered.rangeBetween(-n_days, -1)), F.lit(0.0)), 4).alias(f"units_{n_days}")

    return known.select(*DAY_KEY, F.round("sold", 4).alias("units"), "promo", F.coalesce("OOS", F.lit(0)).alias("OOS"),
                        "stock_price_net", sold_before(7), sold_before(28), F.lag("DateNo").over(ordered).alias("last_day"),
                        F.weekday("DateNo").alias("dow"))
