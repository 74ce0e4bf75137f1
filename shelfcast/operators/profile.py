"""Profiles of a table: null counts, column types, summary statistics, histogram, density.

Every profile is one aggregation pass (plus, for the histogram and density, a
first pass for the range, and for exact quartiles a pass over value counts); results
are small tables, never collected rows. To get all profiles of one table, count its values
once (``value_counts``) and derive the profiles from the counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, TimestampType

# Measure and date columns summarised by ``describe``; keys and ids are left out.
DESCRIBE_COLUMNS = ("Sales", "SalesValue", "stock_price_net", "OOS", "promo", "discount_percent",
                    "dow", "month", "DateNo", "DateStart", "DateEnd")
APPROX_COLUMNS = ("Sales", "SalesValue", "stock_price_net", "discount_percent")
QUARTILES = (0.25, 0.5, 0.75)


def _missing(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def _explode_structs(row: DataFrame, structs: list[Column], name: str = "_s") -> DataFrame:
    return row.select(F.explode(F.array(*structs)).alias(name)).select(f"{name}.*")


def column_stats(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark type name, nulls (NaN counted), non_null, rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(i + 1).cast("int").alias("position"), F.lit(f.name).alias("column"),
                        F.lit(f.dataType.simpleString()).alias("type"), F.col(f"_n{i}").alias("nulls"),
                        (F.col("_rows") - F.col(f"_n{i}")).alias("non_null"), F.col("_rows").alias("rows"))
               for i, f in enumerate(df.schema.fields)]
    return _explode_structs(row, structs)


def null_counts(df: DataFrame) -> DataFrame:
    return column_stats(df).select("column", "nulls")


def column_profile(df: DataFrame) -> DataFrame:
    return column_stats(df).select("position", "column", "type", "non_null", "rows")


def _measure(df: DataFrame, c: str) -> tuple[Column, bool]:
    """The column as a double (dates as days since 1970-01-01), NaN as null, and whether it is a date."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (DateType, TimestampType)):
        return F.unix_date(F.to_date(F.col(c))).cast("double"), True
    col = F.col(c).cast("double")
    return F.nanvl(col, F.lit(None).cast("double")), False


def value_counts(df: DataFrame) -> DataFrame:
    """How often each value occurs in each column: (column, x, n), from one pass over the table.

    ``x`` is null for missing values. Of columns that ``describe`` leaves out, only missing (null)
    and present values (0) are told apart.
    """
    def x(c: str) -> Column:
        return _measure(df, c)[0] if c in DESCRIBE_COLUMNS else F.when(~_missing(df, c), 0.0)

    cells = [F.struct(F.lit(c).alias("column"), x(c).alias("x")) for c in df.columns]
    return _explode_structs(df, cells).groupBy("column", "x").agg(F.count(F.lit(1)).alias("n"))


def counted_nulls(df: DataFrame, counts: DataFrame) -> DataFrame:
    """``null_counts`` of ``df`` from its ``value_counts``, in column order."""
    nulls = counts.groupBy("column").agg(F.coalesce(F.sum(F.when(F.col("x").isNull(), F.col("n"))), F.lit(0)).alias("nulls"))
    columns = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "position int, column string")
    return columns.join(nulls, "column", "left").orderBy("position").select("column", F.coalesce("nulls", F.lit(0)).alias("nulls"))


def counted_statistics(df: DataFrame, counts: DataFrame) -> DataFrame:
    """``describe`` of ``df`` from its ``value_counts``."""
    present = [c for c in DESCRIBE_COLUMNS if c in df.columns]
    measured = counts.where(F.col("column").isin(present) & F.col("x").isNotNull())
    ends = measured.groupBy("column").agg(F.min("x").alias("min"), F.max("x").alias("max"))  # one row per column
    above = F.col("x") - F.col("min")  # sums over the least value keep a constant column's deviation at 0
    count, total = F.sum("n"), F.sum(F.col("n") * above)
    spread = F.greatest(F.sum(F.col("n") * above * above) - total * total / count, F.lit(0.0))
    dates = [c for c in present if _measure(df, c)[1]]
    stats = measured.join(F.broadcast(ends), "column").groupBy("column").agg(
        count.alias("count"), (F.max("min") + total / count).alias("mean"), F.when(count > 1, F.sqrt(spread / (count - 1))).alias("std"),
        F.max("min").alias("min"), F.max("max").alias("max")).withColumn("std", F.when(~F.col("column").isin(dates), F.col("std")))
    every = df.sparkSession.createDataFrame([(c,) for c in present], "column string")
    return every.join(stats, "column", "left").join(quartiles_of(measured), "column", "left").select(
        "column", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max")


def exact_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``column``, q25, q50 and q75, interpolated linearly at position p(count - 1) of the sorted values.

    Values are counted first, then dealt to sorted ranges. A running count within each range,
    added to the totals of the ranges before it, places every value, so no task holds a whole
    column. The ranges are checkpointed, as a repeated sampling could draw them differently.
    """
    cells = [F.struct(F.lit(c).alias("column"), _measure(df, c)[0].alias("x")) for c in columns]
    return quartiles_of(_explode_structs(df, cells).where("x IS NOT NULL").groupBy("column", "x").agg(F.count(F.lit(1)).alias("n")))


def quartiles_of(counts: DataFrame) -> DataFrame:
    """``exact_quartiles`` from counted values (column, x, n)."""
    spark = counts.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = counts.repartitionByRange(ranges, "column", "x").withColumn("range", F.spark_partition_id()).checkpoint()

    earlier = Window.partitionBy("column").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = (dealt.groupBy("column", "range").agg(F.sum("n").alias("in_range"))
              .select("column", "range", F.coalesce(F.sum("in_range").over(earlier), F.lit(0)).alias("before"),
                      F.sum("in_range").over(Window.partitionBy("column")).alias("total")))
    running = F.sum("n").over(Window.partitionBy("column", "range").orderBy("x"))
    placed = dealt.withColumn("running", running).join(totals, ["column", "range"]).withColumn("end", F.col("before") + F.col("running"))

    def quartile(p: float) -> Column:
        position = F.lit(p) * (F.col("total") - 1)

        def value_at(place: Column) -> Column:
            return F.max(F.when((place < F.col("end")) & (place >= F.col("end") - F.col("n")), F.col("x")))

        low, high = value_at(F.floor(position)), value_at(F.ceil(position))
        return low + (high - low) * F.max(position - F.floor(position))

    return placed.groupBy("column").agg(*[quartile(p).alias(f"q{p * 100:.0f}") for p in QUARTILES])


def describe(df: DataFrame, columns: Sequence[str] = DESCRIBE_COLUMNS, approx: bool = False,
             accuracy: int = 10000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column, nulls ignored.

    Quartiles are exact (see ``exact_quartiles``). With ``approx`` they come from a
    bounded-memory sketch, in the same pass as the rest, whose rank error is at most
    count / ``accuracy``.
    """
    present = [c for c in columns if c in df.columns]
    aggs = []
    for i, c in enumerate(present):
        x, is_date = _measure(df, c)
        quart = F.percentile_approx(x, list(QUARTILES), accuracy) if approx else F.array().cast("array<double>")
        std = F.lit(None).cast("double") if is_date else F.stddev_samp(x)
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), std.alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), quart.alias(f"q{i}"), F.max(x).alias(f"hi{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("count"),
                        F.col(f"m{i}").alias("mean"), F.col(f"s{i}").cast("double").alias("std"),
                        F.col(f"lo{i}").alias("min"),
                        F.get(F.col(f"q{i}"), 0).cast("double").alias("q25"),
                        F.get(F.col(f"q{i}"), 1).cast("double").alias("q50"),
                        F.get(F.col(f"q{i}"), 2).cast("double").alias("q75"),
                        F.col(f"hi{i}").alias("max"))
               for i, c in enumerate(present)]
    stats = _explode_structs(row, structs)
    if approx:
        return stats
    names = stats.columns
    return stats.drop("q25", "q50", "q75").join(exact_quartiles(df, present), "column", "left").select(*names)


def _range(df: DataFrame, column: str):
    x = F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))
    return df.agg(F.count(x).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi"),
                  F.stddev_samp(x).alias("s")).first()


def counted_range(statistics: DataFrame, column: str = "Sales"):
    """What ``histogram`` and ``density`` need to know of a column, from its row of statistics."""
    return statistics.where(F.col("column") == column).select(
        F.col("count").alias("n"), F.col("min").alias("lo"), F.col("max").alias("hi"), F.col("std").alias("s")).first()


def histogram(spark: SparkSession, df: DataFrame, column: str = "Sales", bins: int = 20, stats=None, weight: str | None = None) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, the last bin closed, empty bins included.

    A constant column uses bins from value - 0.5 to value + 0.5. The range (two
    numbers) is computed first and used as literals in the counting pass. With ``stats`` (see
    ``counted_range``) it is known, and each row of ``df`` may stand for ``weight`` values.
    """
    stats = stats or _range(df, column)
    lo, hi = stats["lo"], stats["hi"]
    x = F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))
    if lo is None:
        start, width = None, None
        bin_of = F.lit(None).cast("int")
    elif hi > lo:
        start, width = lo, (hi - lo) / bins
        bin_of = F.least(F.floor((x - F.lit(lo)) * bins / F.lit(hi - lo)), F.lit(bins - 1)).cast("int")
    else:
        start, width = lo - 0.5, 1.0 / bins
        bin_of = F.lit(bins // 2).cast("int")
    counts = df.where(x.isNotNull()).groupBy(bin_of.alias("bin")).agg(F.sum(weight or F.lit(1)).alias("count"))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = grid.join(F.broadcast(counts), "bin", "left")
    if start is None:
        lower = upper = F.lit(None).cast("double")
    elif hi > lo:
        lower = F.lit(lo) + F.col("bin") * F.lit(hi - lo) / bins
        upper = F.lit(lo) + (F.col("bin") + 1) * F.lit(hi - lo) / bins
    else:
        lower = F.lit(start) + F.col("bin") * F.lit(width)
        upper = F.lit(start) + (F.col("bin") + 1) * F.lit(width)
    return out.select("bin", lower.cast("double").alias("lower"), upper.cast("double").alias("upper"),
                      F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))


def density(spark: SparkSession, df: DataFrame, column: str = "Sales", points: int = 200,
            bins: int = 20, stats=None, weight: str | None = None) -> DataFrame:
    """Gaussian kernel density at ``points`` grid points from min to max, and scaled to bin counts.

    Bandwidth is the sample std times n^(-1/5). Values are first counted per
    distinct value; then one aggregation sums every grid point's kernel over
    those counts (one sum per grid point), so no value-by-point pairs are formed.
    No rows when the std is 0 or there are fewer than two values. ``stats`` and ``weight``
    are those of ``histogram``.
    """
    schema = "point int, x double, density double, scaled double"
    stats = stats or _range(df, column)
    n, lo, hi, s = stats["n"], stats["lo"], stats["hi"], stats["s"]
    if n is None or n < 2 or s is None or s == 0 or hi == lo:
        return spark.createDataFrame([], schema)
    h = s * n ** (-1.0 / 5.0)
    grid = [lo + k * (hi - lo) / (points - 1) for k in range(points)]
    x = F.nanvl(F.col(column).cast("double"), F.lit(None).cast("double"))
    values = df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.sum(weight or F.lit(1)).alias("w"))
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    sums = [F.sum(F.col("w") * F.exp(-0.5 * F.pow((F.lit(g) - F.col("v")) / F.lit(h), 2))).alias(f"k{k}")
            for k, g in enumerate(grid)]
    row = values.agg(*sums)
    structs = [F.struct(F.lit(k).alias("point"), F.lit(g).alias("x"),
                        (F.col(f"k{k}") * F.lit(norm)).alias("density"))
               for k, g in enumerate(grid)]
    out = _explode_structs(row, structs)
    scale = n * (hi - lo) / bins
    return out.select(F.col("point").cast("int"), F.col("x").cast("double"), F.col("density").cast("double"),
                      (F.col("density") * F.lit(scale)).cast("double").alias("scaled"))
