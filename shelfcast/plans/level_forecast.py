"""Weekly forecasts for the chain, its stores, its categories and each store's categories, which add up.

Small groups vary much from week to week, so their shares of the chain come from the last year.
The chain itself is steady enough to follow its last quarter. Every forecast is a sum of the
finest ones, so all levels agree.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.weekly_forecast import HORIZON
from shelfcast.sources.sinks import read_back, write_parquet

SHARE_WEEKS, CHAIN_WEEKS = 52, 13
# Level and which of store and category it keeps.
LEVELS = {"all": (), "store": ("StoreNo",), "category": ("DIV2",), "store_category": ("StoreNo", "DIV2")}


def weekly_categories(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Units per store, category and week. A product's category is the first of its catalogue rows by code point, null without one."""
    categories = products.groupBy("IDX").agg(F.min("DIV2").alias("DIV2"))
    weekly = sales.groupBy("StoreNo", "IDX", F.trunc("DateNo", "week").alias("week_start")).agg(F.sum("Sales").alias("units"))
    return weekly.join(categories, "IDX", "left").groupBy("StoreNo", "DIV2", "week_start").agg(F.sum("units").alias("units"))


def rolled_up(rows: DataFrame, value: str) -> DataFrame:
    """``value`` of each week's stores and categories, summed for every level."""
    columns = {"StoreNo": "bigint", "DIV2": "string"}
    levels = F.array(*[F.struct(F.lit(level).alias("level"), *[(F.col(c) if c in kept else F.lit(None)).cast(t).alias(c) for c, t in columns.items()])
                       for level, kept in LEVELS.items()])
    return (rows.select("week_start", F.explode(levels).alias("group"), value).groupBy("week_start", "group").agg(F.sum(value).alias(value))
            .select("week_start", "group.*", value))


def predict(weekly: DataFrame, first: dt.date, monday: dt.date) -> DataFrame:
    """Expected units of every group at every level in the weeks from ``monday`` on, from the weeks before; never negative."""
    def mean(weeks: int):
        since = max(first, monday - dt.timedelta(weeks=weeks))
        return F.coalesce(F.sum(F.when(F.col("week_start") >= since, F.col("units"))), F.lit(0.0)) / ((monday - since).days // 7)

    known = weekly.where(F.col("week_start") < monday)
    groups = known.groupBy("StoreNo", "DIV2").agg(F.greatest(mean(SHARE_WEEKS), F.lit(0.0)).alias("mean"))
    chain = known.agg(F.greatest(mean(CHAIN_WEEKS), F.lit(0.0))).first()[0] or 0.0
    total = groups.agg(F.sum("mean")).first()[0] or 0.0
    weeks = F.array(*[F.lit(monday + dt.timedelta(weeks=i)) for i in range(HORIZON)])
    finest = groups.select("StoreNo", "DIV2", F.explode(weeks).alias("week_start"), (F.col("mean") * F.lit(chain / total if total else 0.0)).alias("prediction"))
    return rolled_up(finest, "prediction")


def errors(weekly: DataFrame, first: dt.date, monday: dt.date) -> DataFrame:
    """Per level, the RMSE over the weeks from ``monday`` on, forecast from those before."""
    actual = rolled_up(weekly.where(F.col("week_start") >= monday), "units").alias("a")
    scored = predict(weekly, first, monday).alias("p").join(
        actual, F.expr("p.week_start = a.week_start AND p.level = a.level AND p.StoreNo <=> a.StoreNo AND p.DIV2 <=> a.DIV2"), "left")
    return scored.groupBy("p.level").agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.coalesce("units", F.lit(0.0)), F.lit(2)))).alias("rmse"))


def write_forecast(spark: SparkSession, sales: DataFrame, products: DataFrame, out_dir: str) -> DataFrame:
    """Forecast the weeks after the latest sale at all levels; also writes the ``errors`` of the last known weeks. Empty without sales."""
    weekly = read_back(spark, write_parquet(weekly_categories(sales, products), f"{out_dir}/weekly_categories"))
    first, last = weekly.agg(F.min("week_start"), F.max("week_start")).first()
    if first is None:
        return rolled_up(weekly.withColumnRenamed("units", "prediction"), "prediction")
    monday = last + dt.timedelta(weeks=1)
    withheld = monday - dt.timedelta(weeks=HORIZON)
    if withheld > first:
        write_parquet(errors(weekly, first, withheld), f"{out_dir}/withheld_errors")
    return read_back(spark, write_parquet(predict(weekly, first, monday), f"{out_dir}/forecast"))
