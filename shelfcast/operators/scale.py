"""Scaling of measures within product and period groups, across stores.

Group statistics come from a grouped aggregate (partial on every task, so a hot
product never lands whole in one task) joined back to the rows on the group key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.dates import period_start

SCALED_COLUMNS = ("Sales", "SalesValue")


def _with_period(df: DataFrame, days: int) -> DataFrame:
    return df.withColumn("period_start", period_start(F.to_date(F.col("DateNo")), days))


def _value(c: str):
    return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))


def scale_within_periods(df: DataFrame, columns: Sequence[str] = SCALED_COLUMNS, days: int = 30,
                         method: str = "minmax", group: Sequence[str] = ("IDX",),
                         noise: Mapping[str, float] | None = None) -> DataFrame:
    """Scale ``columns`` within (group, period); adds ``period_start``.

    ``minmax``: (x - min) / (max - min); ``zscore``: (x - mean) / population std.
    Both give 0 when the group's non-null values are all equal, or differ by less than the
    column's ``noise``; null stays null.
    """
    if method not in ("minmax", "zscore"):
        raise ValueError("method is 'minmax' or 'zscore'")
    rows = _with_period(df, days)
    keys = [*group, "period_start"]
    aggs = []
    for i, c in enumerate(columns):
        v = _value(c)
        aggs += [F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
        if method == "zscore":
            aggs += [F.avg(v).alias(f"_mu{i}"), F.stddev_pop(v).alias(f"_sd{i}")]
    stats = rows.groupBy(*keys).agg(*aggs)
    joined = rows.join(stats, keys, "left")
    scaled = {}
    for i, c in enumerate(columns):
        v = _value(c)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        if method == "minmax":
            value = (v - lo) / (hi - lo)
        else:
            value = (v - F.col(f"_mu{i}")) / F.col(f"_sd{i}")
        scaled[c] = F.when(v.isNull(), F.lit(None).cast("double")).when(
            (hi == lo) | (hi - lo < (noise or {}).get(c, 0.0)), F.lit(0.0)).otherwise(value)
    return joined.withColumns(scaled).select(*df.columns, "period_start")
