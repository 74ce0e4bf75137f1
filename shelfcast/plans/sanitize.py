"""The model input and its profile: sanitized sales, null counts, statistics, histogram, density."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import profile
from shelfcast.operators.sanitize import sanitize
from shelfcast.plans.merge import MERGED_SALES_ALL_SQL, MERGED_SALES_SQL
from shelfcast.sources.sinks import read_back, write_csv, write_parquet

STATISTICS = ("count", "mean", "std", "min", "q25", "q50", "q75", "max")


def statistics_by_name(described: DataFrame) -> DataFrame:
    """The describe table turned so that each statistic is a row and each column a column."""
    columns = [r["column"] for r in described.select("column").collect()]
    long = described.select("column", *[F.col(s).cast("double") for s in STATISTICS]).unpivot(
        ["column"], list(STATISTICS), "statistic", "value")
    wide = long.groupBy("statistic").pivot("column", columns).agg(F.first("value"))
    order = F.array_position(F.array(*[F.lit(s) for s in STATISTICS]), F.col("statistic"))
    return wide.orderBy(order)


def write_sanitized(spark: SparkSession, merged: DataFrame, out_dir: str, with_profile: bool = True) -> DataFrame:
    """Write the sanitized table to ``out_dir/sanitized_sales`` and, with ``with_profile``,
    null counts and statistics as CSV and the Sales histogram and density tables."""
    table = read_back(spark, write_parquet(sanitize(merged), f"{out_dir}/sanitized_sales"))
    if with_profile:
        # One pass over the table; all profiles come from the counts of its values.
        counts = read_back(spark, write_parquet(profile.value_counts(table), f"{out_dir}/profile/value_counts"))
        statistics = read_back(spark, write_parquet(profile.counted_statistics(table, counts), f"{out_dir}/profile/column_statistics"))
        units = counts.where("column = 'Sales'").select(F.col("x").alias("Sales"), "n")
        known = profile.counted_range(statistics)
        write_csv(profile.counted_nulls(table, counts), f"{out_dir}/profile/null_counts")
        write_csv(statistics_by_name(statistics), f"{out_dir}/profile/statistics")
        write_parquet(profile.histogram(spark, units, stats=known, weight="n"), f"{out_dir}/profile/sales_histogram")
        write_parquet(profile.density(spark, units, stats=known, weight="n"), f"{out_dir}/profile/sales_density")
    return table


# Reference SQL (DuckDB) for the sanitized table and its profiles.
def _sanitized_sql(merged_sql: str) -> str:
    def filled(c: str) -> str:
        return f"CASE WHEN {c} IS NULL OR isnan({c}) OR {c} < 0 THEN 0.0 ELSE {c} END AS {c}"

    return f"""WITH merged AS ({merged_sql}),
sanitized AS (
  SELECT StoreNo, IDX, DateNo, {filled('Sales')}, {filled('SalesValue')}, Brand, DIV2, stock_price_net,
         coalesce(OOS, 0) AS OOS, promo, ID_Promo, TypeExtention, ProductFunction, {filled('discount_percent')},
         MechanismType, DateStart, DateEnd, dow, month
  FROM merged)"""


SANITIZED_VIEW_SQL = _sanitized_sql(MERGED_SALES_SQL)
SANITIZED_ALL_VIEW_SQL = _sanitized_sql(MERGED_SALES_ALL_SQL)
SANITIZED_SALES_SQL = f"{SANITIZED_VIEW_SQL}\nSELECT * FROM sanitized"
SANITIZED_SALES_ALL_SQL = f"{SANITIZED_ALL_VIEW_SQL}\nSELECT * FROM sanitized"

# Column layout of the sanitized table with the Spark type names.
SANITIZED_TYPES = (("StoreNo", "bigint"), ("IDX", "bigint"), ("DateNo", "date"), ("Sales", "double"),
                   ("SalesValue", "double"), ("Brand", "string"), ("DIV2", "string"),
                   ("stock_price_net", "double"), ("OOS", "int"), ("promo", "int"), ("ID_Promo", "bigint"),
                   ("TypeExtention", "string"), ("ProductFunction", "string"), ("discount_percent", "double"),
                   ("MechanismType", "string"), ("DateStart", "date"), ("DateEnd", "date"), ("dow", "int"),
                   ("month", "int"))


def _missing_sql(c: str, t: str) -> str:
    return f"{c} IS NULL OR isnan({c})" if t == "double" else f"{c} IS NULL"


NULL_COUNTS_SQL = SANITIZED_VIEW_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_missing_sql(c, t)}) AS nulls FROM sanitized"
    for c, t in SANITIZED_TYPES)

COLUMN_PROFILE_SQL = SANITIZED_VIEW_SQL + "\n" + "\nUNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS \"column\", '{t}' AS type, "
    f"count(*) FILTER (WHERE NOT ({_missing_sql(c, t)})) AS non_null, count(*) AS rows FROM sanitized"
    for i, (c, t) in enumerate(SANITIZED_TYPES))


def _describe_sql(view_sql: str, columns, exact: bool = True) -> str:
    dates = {"DateNo", "DateStart", "DateEnd"}
    parts = []
    for c in columns:
        x = f"CAST(date_diff('day', DATE '1970-01-01', {c}) AS DOUBLE)" if c in dates else f"CAST({c} AS DOUBLE)"
        std = "CAST(NULL AS DOUBLE)" if c in dates else f"stddev_samp({x})"
        q = "quantile_cont" if exact else "quantile_disc"
        parts.append(
            f"SELECT '{c}' AS \"column\", count({x}) AS count, avg({x}) AS mean, {std} AS std, min({x}) AS min, "
            f"{q}({x}, 0.25) AS q25, {q}({x}, 0.5) AS q50, {q}({x}, 0.75) AS q75, max({x}) AS max FROM sanitized")
    return view_sql + "\n" + "\nUNION ALL ".join(parts)


DESCRIBE_STATS_SQL = _describe_sql(SANITIZED_VIEW_SQL, profile.DESCRIBE_COLUMNS)
DESCRIBE_STATS_ALL_STORES_SQL = _describe_sql(SANITIZED_ALL_VIEW_SQL, profile.DESCRIBE_COLUMNS)

SALES_HISTOGRAM_SQL = f"""{SANITIZED_VIEW_SQL},
r AS (SELECT min(Sales) AS lo, max(Sales) AS hi FROM sanitized),
b AS (SELECT CAST(CASE WHEN hi > lo THEN least(floor((Sales - lo) * 20 / (hi - lo)), 19) ELSE 10 END AS INTEGER)
             AS bin FROM sanitized, r),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range(20))
SELECT g.bin,
       CASE WHEN hi > lo THEN lo + g.bin * (hi - lo) / 20 ELSE (lo - 0.5) + g.bin * 0.05 END AS lower,
       CASE WHEN hi > lo THEN lo + (g.bin + 1) * (hi - lo) / 20 ELSE (lo - 0.5) + (g.bin + 1) * 0.05 END AS upper,
       count(b.bin) AS count
FROM grid g CROSS JOIN r LEFT JOIN b ON b.bin = g.bin
GROUP BY g.bin, lo, hi"""

SALES_DENSITY_SQL = f"""{SANITIZED_VIEW_SQL},
st AS (SELECT count(Sales) AS n, min(Sales) AS lo, max(Sales) AS hi, stddev_samp(Sales) AS sd FROM sanitized),
bw AS (SELECT *, sd * pow(n, -0.2) AS h FROM st WHERE n >= 2 AND sd > 0),
grid AS (SELECT CAST(range AS INTEGER) AS point, lo + range * (hi - lo) / 199 AS x FROM bw, range(200))
SELECT point, x,
       sum(exp(-0.5 * pow((x - Sales) / h, 2))) / (n * h * sqrt(2 * pi())) AS density,
       sum(exp(-0.5 * pow((x - Sales) / h, 2))) / (n * h * sqrt(2 * pi())) * n * (hi - lo) / 20 AS scaled
FROM grid, bw, sanitized
GROUP BY point, x, n, h, lo, hi"""
