"""Promotions matched to sales by the days on which they run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def promotions_on_sale_day(sales: DataFrame, promotions: DataFrame) -> DataFrame:
    """Each sale with the ``campaigns`` that ran for its product on its day, and their ``best_discount``.

    Days lie in buckets of 1, 2, 4, ... days. A promotion is listed in the buckets just as long
    as it, two at most, whether it runs for a day or for ten years; a day is looked up once for
    each length that occurs. Only distinct days of a product are matched, not sales lines.
    """
    ranges = promotions.where("DateStart <= DateEnd AND ID_Promo IS NOT NULL AND IDX IS NOT NULL").select(
        "IDX", "ID_Promo", "DateStart", "DateEnd", F.nanvl("discount_percent", F.lit(None).cast("double")).alias("discount"),
        F.ceil(F.log2(F.datediff("DateEnd", "DateStart") + F.lit(1))).cast("int").alias("length")).distinct()
    # At most one value for each doubling of the longest promotion.
    lengths = [r["length"] for r in ranges.select("length").distinct().collect()]

    def bucket(day: str):
        return F.floor(F.unix_date(day) / F.pow(F.lit(2.0), "length"))

    listed = ranges.withColumn("bucket", F.explode(F.array_distinct(F.array(bucket("DateStart"), bucket("DateEnd")))))
    days = sales.select("IDX", "DateNo").distinct().withColumn("length", F.explode(F.array(*[F.lit(n) for n in lengths]).cast("array<int>")))
    running = (days.withColumn("bucket", bucket("DateNo")).join(listed, ["IDX", "length", "bucket"])
               .where(F.col("DateNo").between(F.col("DateStart"), F.col("DateEnd"))).groupBy("IDX", "DateNo")
               .agg(F.count_distinct("ID_Promo").alias("campaigns"), F.max("discount").alias("best_discount")))
    return sales.join(running, ["IDX", "DateNo"], "left").select(*sales.columns, F.coalesce("campaigns", F.lit(0)).cast("long").alias("campaigns"), "best_discount")
