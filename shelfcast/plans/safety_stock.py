"""Units that cover a coming week's demand nine times in ten, as a basis for safety stock.

Products that sell alike vary alike. Pairs of store and product are therefore put into groups of
similar mean weekly units, and each group's recent weeks, divided by their pair's mean, tell how
far demand rises above it. These ratios are kept as quantile sketches, which Spark merges across
tasks; weeks without sales are only counted. A pair's level is its mean times its group's ratio.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.plans.weekly_forecast import HORIZON, PAIR, weekly_units
from shelfcast.sources.sinks import read_back, write_parquet

COVERED = 0.9
RECENT = 26  # weeks whose ratios are learnt
STEPS = 200  # quantiles read from a sketch
GROUPS_PER_DOUBLING = 4


def pair_means(weekly: DataFrame, first: dt.date, monday: dt.date) -> DataFrame:
    """Mean weekly units of each pair from the week of ``first`` to before ``monday``, and its group; none without net sales."""
    weeks = (monday - first).days // 7
    means = weekly.where(F.col("week_start") < monday).groupBy(*PAIR).agg((F.sum("units") / weeks).alias("mean"))
    return means.withColumn("group", F.when(F.col("mean") > 0, F.floor(F.log2("mean") * GROUPS_PER_DOUBLING)))


def stock_levels(weekly: DataFrame, first: dt.date, monday: dt.date) -> DataFrame:
    """The level for each week from ``monday`` on of every pair with sales before it, beside its ``mean``."""
    since = max(first, monday - dt.timedelta(weeks=RECENT))
    means = pair_means(weekly, first, monday)
    sold = weekly.where((F.col("week_start") >= since) & (F.col("week_start") < monday) & (F.col("units") > 0)).join(means, PAIR)
    quantiles = F.percentile_approx(F.col("units") / F.col("mean"), [k / STEPS for k in range(STEPS + 1)], 10_000)
    ratios = sold.groupBy("group").agg(quantiles.alias("quantiles"), F.count("units").alias("sold"))
    weeks = means.groupBy("group").agg((F.count("mean") * ((monday - since).days // 7)).alias("weeks"))
    # A group that sells in fewer weeks than may stay uncovered needs no stock; else the quantile is taken among the weeks sold.
    place = 1 - (1 - COVERED) * F.col("weeks") / F.col("sold")
    ratio = F.when(place > 0, F.element_at("quantiles", F.least(F.ceil(place * STEPS) + 1, F.lit(STEPS + 1)).cast("int")))
    groups = ratios.join(weeks, "group").select("group", ratio.alias("ratio"))
    coming = F.array(*[F.lit(monday + dt.timedelta(weeks=i)) for i in range(HORIZON)])
    level = F.greatest(F.coalesce(F.col("mean") * F.col("ratio"), F.lit(0.0)), F.lit(0.0))
    return means.join(F.broadcast(groups), "group", "left").select(*PAIR, F.explode(coming).alias("week_start"), level.alias("stock_level"), "mean")


def coverage(weekly: DataFrame, first: dt.date, monday: dt.date) -> DataFrame:
    """How levels known by ``monday`` would have done in the weeks after it, beside plain means.

    ``covered_weeks`` and ``covered_units`` are shares. The losses weigh a missing unit nine times as much as a spare one.
    """
    rows = stock_levels(weekly, first, monday).join(weekly, [*PAIR, "week_start"], "left").withColumn("demand", F.coalesce("units", F.lit(0.0)))

    def loss(level: str):
        short = F.col("demand") - F.col(level)
        return F.avg(F.greatest(COVERED * short, (COVERED - 1) * short))

    wanted = F.greatest("demand", F.lit(0.0))
    return rows.agg(F.avg((F.col("demand") <= F.col("stock_level")).cast("double")).alias("covered_weeks"),
                    (F.sum(F.least(wanted, "stock_level")) / F.sum(wanted)).alias("covered_units"),
                    loss("stock_level").alias("loss"), loss("mean").alias("loss_of_means"))


def write_levels(spark: SparkSession, sales: DataFrame, out_dir: str) -> DataFrame:
    """Levels for the weeks after the latest sale, learnt from all sales; also writes the ``coverage`` of the last known weeks.

    Without sales there are no levels.
    """
    weekly = read_back(spark, write_parquet(weekly_units(sales), f"{out_dir}/weekly_units"))
    first, last = weekly.agg(F.min("week_start"), F.max("week_start")).first()
    if first is None:
        return weekly.select(*PAIR, "week_start", F.col("units").alias("stock_level"))
    monday = last + dt.timedelta(weeks=1)
    withheld = monday - dt.timedelta(weeks=HORIZON)
    if withheld > first:
        write_parquet(coverage(weekly, first, withheld), f"{out_dir}/coverage")
    return read_back(spark, write_parquet(stock_levels(weekly, first, monday).drop("mean"), f"{out_dir}/stock_levels"))
