"""Demand history: against SQL and on days with repeated stock-outs and prices."""

from __future__ import annotations

import datetime as dt

from shelfcast import jobs
from shelfcast.operators.history import daily_demand_history
from shelfcast.plans.reports import DAILY_DEMAND_HISTORY_SQL
from tests.compare import assert_same


def test_equals_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert assert_same(jobs.daily_demand_history(spark, folder), DAILY_DEMAND_HISTORY_SQL, folder) > 0


def test_known_before_the_day(spark):
    day = [dt.date(2025, 1, 1) + dt.timedelta(days=n) for n in range(40)]
    sales = spark.createDataFrame(
        [(1, 7, day[0], 2.0, None), (1, 7, day[0], 1.0, 5), (1, 7, day[7], 4.0, None), (1, 7, day[8], 8.0, None), (1, 7, day[36], 1.0, None)],
        "StoreNo long, IDX long, DateNo date, Sales double, ID long")
    out = spark.createDataFrame([(1, 7, day[7])] * 2, "StoreNo long, IDX long, DateNo date")
    prices = spark.createDataFrame([(1, 1, 7, day[7], 3.5), (2, 1, 7, day[7], 4.5)],
                                   "line_no long, location_id long, product_id long, source_stock_date date, stock_price_net double")
    got = [tuple(r)[2:10] for r in daily_demand_history(sales, out, prices).orderBy("DateNo").collect()]
    assert got == [(day[0], 3.0, 1, 0, None, 0.0, 0.0, None), (day[7], 4.0, 0, 1, 4.5, 3.0, 3.0, day[0]),
                   (day[8], 8.0, 0, 0, 4.5, 4.0, 7.0, day[7]), (day[36], 1.0, 0, 0, 4.5, 0.0, 8.0, day[8])]
