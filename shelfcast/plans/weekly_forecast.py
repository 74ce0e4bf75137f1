"""Units that each store will sell of each product in the coming weeks, as a basis for ordering.

A linear model weighs a pair's long-run, quarterly and monthly means against those of its
product in all stores, so rarely sold pairs lean on their product. It learns from several
earlier Mondays, each with the means known by then and the units of the weeks that followed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.sinks import read_back, write_parquet

PAIR = ["StoreNo", "IDX"]
HORIZON = 4  # weeks
PAST_PERIODS = 3
TRAINING_MONDAYS = 8
FEATURES = ["mean", "quarter", "month", "product_mean", "product_quarter"]


def weekly_units(sales: DataFrame) -> DataFrame:
    """Units per store, product and week; a week is named by its Monday."""
    return sales.groupBy(*PAIR, F.trunc("DateNo", "week").alias("week_start")).agg(F.sum("Sales").alias("units"))


def known_by(weekly: DataFrame, mondays: list[dt.date], first: dt.date) -> DataFrame:
    """Per Monday and pair sold before it: weekly means until then, and of the weeks that follow (``label``)."""
    def mean(start: dt.date, end: dt.date):
        inside = (F.col("week_start") >= start) & (F.col("week_start") < end)
        return F.coalesce(F.sum(F.when(inside, F.col("units"))), F.lit(0.0)) / ((end - start).days // 7)

    def example(monday: dt.date):
        def since(weeks: int) -> dt.date:
            return max(first, monday - dt.timedelta(weeks=weeks))

        return F.struct(F.lit(monday).alias("monday"), (F.min("week_start") < monday).alias("known"),
                        mean(first, monday).alias("mean"), mean(since(13), monday).alias("quarter"),
                        mean(since(4), monday).alias("month"),
                        mean(monday, monday + dt.timedelta(weeks=HORIZON)).alias("label"))

    pairs = weekly.groupBy(*PAIR).agg(F.array(*[example(m) for m in mondays]).alias("examples"))
    product = Window.partitionBy("IDX", "monday")
    return (pairs.select(*PAIR, F.inline("examples")).where("known")
            .withColumns({"product_mean": F.avg("mean").over(product), "product_quarter": F.avg("quarter").over(product)}))


def fit(weekly: DataFrame, first: dt.date, monday: dt.date) -> LinearRegressionModel | None:
    """The model from all weeks before ``monday``; ``None`` if they are too few to learn from."""
    earlier = [monday - dt.timedelta(weeks=HORIZON * i) for i in range(1, TRAINING_MONDAYS + 1)]
    mondays = [m for m in earlier if m > first]
    if not mondays:
        return None
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        known_by(weekly.where(F.col("week_start") < monday), mondays, first))
    return LinearRegression(regParam=0.01).fit(rows.select("features", "label"))


def predict(weekly: DataFrame, first: dt.date, monday: dt.date) -> DataFrame:
    """Expected units, never negative, of every known pair in each week from ``monday`` on, beside its ``mean``."""
    past = weekly.where(F.col("week_start") < monday)
    model = fit(past, first, monday)
    rows = known_by(past, [monday], first)
    if model is None:
        rows = rows.withColumn("prediction", F.col("mean"))
    else:
        rows = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows))
    weeks = F.array(*[F.lit(monday + dt.timedelta(weeks=i)) for i in range(HORIZON)])
    return rows.select(*PAIR, F.explode(weeks).alias("week_start"),
                       F.greatest("prediction", F.lit(0.0)).alias("prediction"), "mean")


def withheld_errors(weekly: DataFrame, first: dt.date, monday: dt.date) -> DataFrame:
    """Errors over the weeks from ``monday`` on, forecast from those before: of the model and of plain means."""
    actual = F.coalesce("units", F.lit(0.0))
    scored = predict(weekly, first, monday).join(weekly, [*PAIR, "week_start"], "left")
    return scored.agg(F.count(F.lit(1)).alias("forecasts"), F.avg(F.col("prediction") - actual).alias("bias"),
                      *[F.sqrt(F.avg(F.pow(F.col(c) - actual, F.lit(2)))).alias(name)
                        for c, name in (("prediction", "rmse"), ("mean", "rmse_of_means"))])


def backtest(spark: SparkSession, sales: DataFrame, out_dir: str) -> DataFrame:
    """How the forecast would have done in the last three periods of four weeks, trained anew for each.

    One row per period with sales before it: ``first_week``, the number of ``forecasts``, their
    ``rmse`` and ``bias`` (positive if too high), and the ``mean_rmse`` of each pair's plain mean.
    """
    weekly = read_back(spark, write_parquet(weekly_units(sales), f"{out_dir}/weekly_units"))
    first, last = weekly.agg(F.min("week_start"), F.max("week_start")).first()
    periods = [last - dt.timedelta(weeks=HORIZON * i - 1) for i in range(PAST_PERIODS, 0, -1)] if first else []
    errors = spark.createDataFrame([], "first_week date, forecasts bigint, rmse double, bias double, mean_rmse double")
    for monday in periods:
        if monday > first:
            errors = errors.union(withheld_errors(weekly, first, monday).select(
                F.lit(monday).alias("first_week"), "forecasts", "rmse", "bias", "rmse_of_means"))
    return read_back(spark, write_parquet(errors, f"{out_dir}/errors"))


def write_forecast(spark: SparkSession, sales: DataFrame, out_dir: str) -> DataFrame:
    """Forecast the weeks after the latest sale; writes the weekly units, the withheld weeks' errors and the forecast.

    Without sales the forecast is empty.
    """
    weekly = read_back(spark, write_parquet(weekly_units(sales), f"{out_dir}/weekly_units"))
    first, last = weekly.agg(F.min("week_start"), F.max("week_start")).first()
    if first is None:
        return weekly.select(*PAIR, "week_start", F.col("units").alias("prediction"))
    monday = last + dt.timedelta(weeks=1)
    withheld = monday - dt.timedelta(weeks=HORIZON)
    if withheld > first:
        write_parquet(withheld_errors(weekly, first, withheld), f"{out_dir}/withheld_errors")
    return read_back(spark, write_parquet(predict(weekly, first, monday).drop("mean"), f"{out_dir}/forecast"))
