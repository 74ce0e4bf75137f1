"""Scaled sales: units and value scaled within product and period, across stores."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.scale import SCALED_COLUMNS, scale_within_periods
from shelfcast.plans.cleaning import CLEANED_FEEDS_SQL
from shelfcast.sources.sinks import read_back, write_parquet


def write_scaled(spark: SparkSession, clean_sales: DataFrame, out_dir: str, days: int = 30,
                 method: str = "minmax", name: str = "sales_standardized",
                 columns: Sequence[str] = SCALED_COLUMNS, noise: Mapping[str, float] | None = None) -> DataFrame:
    """Write the sales with ``columns`` scaled to ``out_dir/<name>`` and return them."""
    scaled = scale_within_periods(clean_sales, columns, days, method, noise=noise)
    return read_back(spark, write_parquet(scaled, f"{out_dir}/{name}"))


def _scaled_sql(days: int, method: str) -> str:
    if days == 1:
        period = "DateNo"
    else:
        period = (f"CAST(DATE '1970-01-01' + CAST({days} * floor(date_diff('day', DATE '1970-01-01', DateNo)"
                  f" / {days}.0) AS INTEGER) AS DATE)")
    aggs, cols = [], []
    for c in ("Sales", "SalesValue"):
        aggs.append(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}, avg({c}) AS mu_{c}, stddev_pop({c}) AS sd_{c}")
        value = (f"({c} - lo_{c}) / (hi_{c} - lo_{c})" if method == "minmax" else f"({c} - mu_{c}) / sd_{c}")
        cols.append(f"CASE WHEN {c} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0 ELSE {value} END AS {c}")
    return f"""WITH {CLEANED_FEEDS_SQL},
periods AS (SELECT *, {period} AS period_start FROM clean_sales),
stats AS (SELECT IDX, period_start, {', '.join(aggs)} FROM periods GROUP BY IDX, period_start)
SELECT DateNo, StoreNo, IDX, {', '.join(cols)}, ID, period_start
FROM periods JOIN stats USING (IDX, period_start)"""


STANDARDIZED_SALES_SQL = _scaled_sql(30, "minmax")
STANDARDIZED_SALES_DAILY_SQL = _scaled_sql(1, "minmax")
SCALE_ZSCORE_SQL = _scaled_sql(30, "zscore")
