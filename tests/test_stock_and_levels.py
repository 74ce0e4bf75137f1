"""Safety stock and forecasts by level: how they do in withheld weeks, and the laws they keep."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from shelfcast import jobs
from shelfcast.plans import level_forecast, safety_stock
from shelfcast.session import run_dir
from shelfcast.sources.versions import read_current


def test_levels_cover_demand_in_withheld_weeks(spark, mid_dir):
    out = run_dir(spark, "stock_test")
    rows = jobs.safety_stock_levels(spark, mid_dir, out).collect()
    pairs = jobs.clean_sales(spark, mid_dir, out).select("StoreNo", "IDX").distinct().count()
    assert len(rows) == 4 * pairs == len({(r.StoreNo, r.IDX, r.week_start) for r in rows})
    assert all(r.stock_level >= 0 and math.isfinite(r.stock_level) and r.week_start.weekday() == 0 for r in rows)
    withheld = read_current(spark, f"{out}/coverage").first()
    print(withheld)
    assert withheld.covered_weeks >= 0.85 and withheld.loss <= 0.8 * withheld.loss_of_means


def test_a_steady_seller_needs_its_usual_units(spark):
    # Invented sales: ten units each week of one product, five units in every 20th week of others.
    start = dt.date(2024, 1, 1)
    lines = [(start + dt.timedelta(weeks=w), 1, 7, 10.0) for w in range(40)]
    lines += [(start + dt.timedelta(weeks=w), 1, 100 + i, 5.0) for i in range(20) for w in range(i, 40, 20)]
    sales = spark.createDataFrame([*lines, (start, 1, 8, -1.0)], "DateNo date, StoreNo long, IDX long, Sales double")
    got = {r.IDX: r.stock_level for r in safety_stock.write_levels(spark, sales, run_dir(spark, "stock_test")).collect()}
    assert got[7] == pytest.approx(10) and got[8] == 0 and all(got[100 + i] == 0 for i in range(20))
    assert safety_stock.write_levels(spark, sales.limit(0), run_dir(spark, "stock_test")).collect() == []


def test_finer_forecasts_add_up_to_coarser_ones(spark, mid_dir):
    out = run_dir(spark, "levels_test")
    rows = jobs.forecast_by_level(spark, mid_dir, out).collect()
    sums: dict = defaultdict(float)
    for r in rows:
        assert r.prediction >= 0 and math.isfinite(r.prediction)
        if r.level == "store_category":
            for level, key in (("all", (None, None)), ("store", (r.StoreNo, None)), ("category", (None, r.DIV2)), ("store_category", (r.StoreNo, r.DIV2))):
                sums[r.week_start, level, *key] += r.prediction
    assert len(rows) == len(sums)
    assert all(r.prediction == pytest.approx(sums[r.week_start, r.level, r.StoreNo, r.DIV2]) for r in rows)
    found = {r.level: r.rmse for r in read_current(spark, f"{out}/withheld_errors").collect()}
    print(found)
    # The same weeks, if every store's category got the mean of all.
    weekly = read_current(spark, f"{out}/weekly_categories").toPandas()
    weeks = sorted(weekly["week_start"].unique())
    table = weekly.pivot_table(index=["StoreNo", "DIV2"], columns="week_start", values="units", aggfunc="sum", fill_value=0.0, dropna=False)
    plain = math.sqrt(((table[weeks[-4:]] - table[weeks[:-4]].to_numpy().mean()) ** 2).to_numpy().mean())
    assert found["store_category"] < plain


def test_a_product_without_a_category_is_a_group_of_its_own(spark):
    sales = spark.createDataFrame([(dt.date(2025, 1, 6), 1, i, 3.0) for i in (7, 8)], "DateNo date, StoreNo long, IDX long, Sales double")
    products = spark.createDataFrame([(7, "b"), (7, "B")], "IDX long, DIV2 string")
    got = level_forecast.write_forecast(spark, sales, products, run_dir(spark, "levels_test")).where("week_start = DATE'2025-01-13'").collect()
    assert sorted(((r.level, r.StoreNo, r.DIV2, r.prediction) for r in got), key=str) == sorted(
        [("all", None, None, 6.0), ("store", 1, None, 6.0), ("category", None, None, 3.0), ("category", None, "B", 3.0),
         ("store_category", 1, None, 3.0), ("store_category", 1, "B", 3.0)], key=str)
    assert level_forecast.write_forecast(spark, sales.limit(0), products, run_dir(spark, "levels_test")).collect() == []
