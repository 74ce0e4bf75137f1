"""The analysts' reports against their reference SQL and on literal rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from shelfcast import jobs
from shelfcast.operators.promotions import promotions_on_sale_day
from shelfcast.operators import reports as ops
from shelfcast.plans import reports
from tests.compare import assert_same

CASES = [
    ("weekly_store_sales", reports.WEEKLY_STORE_SALES_SQL),
    ("stock_out_lost_units", reports.STOCK_OUT_LOST_UNITS_SQL),
    ("promotion_uplift", reports.PROMOTION_UPLIFT_SQL),
    ("sales_with_last_price", reports.SALES_WITH_LAST_PRICE_SQL),
    ("stock_out_spells", reports.STOCK_OUT_SPELLS_SQL),
    ("promotions_on_sale_day", reports.PROMOTIONS_ON_SALE_DAY_SQL),
    ("intermittent_demand", reports.INTERMITTENT_DEMAND_SQL),
    ("price_response", reports.PRICE_RESPONSE_SQL),
    ("products_sold_together", reports.PRODUCTS_SOLD_TOGETHER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference_sql(spark, odd_dir, name, sql):
    assert assert_same(getattr(jobs, name)(spark, odd_dir), sql, odd_dir) > 0


def sales(spark, *rows):
    """(day of January 2025, units, promotion id) of product 7 in store 1."""
    lines = [(dt.date(2025, 1, day), 1, 7, float(units), None, promotion) for day, units, promotion in rows]
    return spark.createDataFrame(lines, "DateNo date, StoreNo long, IDX long, Sales double, SalesValue double, ID long")


def test_a_week_may_belong_to_another_year(spark):
    lines = sales(spark, (1, 2, None), (5, 3, None), (6, -1, None))
    got = {(r.iso_year, r.iso_week, r.units, r.value) for r in ops.weekly_store_sales(lines).collect()}
    assert got == {(2025, 1, 5.0, None), (2025, 2, -1.0, None)}
    last = lines.selectExpr("DATE'2023-01-01' AS DateNo", "StoreNo", "IDX", "Sales", "SalesValue").limit(1)
    assert ops.weekly_store_sales(last).first()[2:4] == (2022, 52)


def test_lost_units_are_the_usual_ones_less_those_sold(spark):
    events = sales(spark, (3, 0, None), (3, 0, None), (4, 0, None)).drop("Sales")
    got = ops.stock_out_lost_units(events, sales(spark, (1, 4, None), (2, 8, None), (3, 1, None))).collect()
    assert {(r.DateNo.day, r.sold, r.usual, r.lost) for r in got} == {(3, 1.0, 6.0, 5.0), (4, 0.0, 6.0, 6.0)}


def test_uplift_compares_with_sales_without_promotion(spark):
    lines = sales(spark, (1, 2, None), (2, 2, None), (3, 3, 50), (4, 5, 50))
    campaigns = spark.createDataFrame([(50, 9), (50, 9), (51, 9)], "ID long, ID_Promo long")
    assert tuple(ops.promotion_uplift(lines, campaigns).first()) == (9, 2, 0, 8.0, 4.0, 2.0)


def test_the_last_listed_price_is_carried_forward(spark):
    prices = spark.createDataFrame(
        [(1, dt.date(2025, 1, 2), 1, 7, 5.0), (3, dt.date(2025, 1, 2), 1, 7, 4.0), (2, dt.date(2025, 1, 9), 1, 7, 9.0)],
        "line_no long, source_stock_date date, location_id long, product_id long, stock_price_net double")
    got = ops.sales_with_last_price(sales(spark, (1, 1, None), (2, 1, None), (8, 1, None), (8, 1, None)), prices)
    assert sorted((r.DateNo.day, r.price_date and r.price_date.day, r.stock_price_net or 0) for r in got.collect()) == [
        (1, None, 0), (2, 2, 4.0), (8, 2, 4.0), (8, 2, 4.0)]


def test_spells_end_with_a_day_without_an_event(spark):
    days = [dt.date(2024, 12, 30), dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2025, 1, 3)]
    lost = spark.createDataFrame([(1, 7, d, x) for d, x in zip(days, [1.0, None, 2.5, None])], "StoreNo long, IDX long, DateNo date, lost double")
    got = ops.stock_out_spells(lost.repartition(3)).orderBy("first_day").collect()
    assert [tuple(r)[2:] for r in got] == [(days[0], days[2], 3, 3.5), (days[3], days[3], 1, None)]


def test_running_promotions_equal_a_nested_loop(spark):
    rng = random.Random(2)
    start = dt.date(2024, 1, 1)
    lengths = [-3, 0, 1, 6, 7, 30, 3650]
    runs = [(rng.randrange(3), rng.randrange(9), start + dt.timedelta(rng.randrange(-400, 60)), rng.choice(lengths), rng.choice([None, float("nan"), 5.0, 9.5]))
            for _ in range(80)]
    table = [(idx, campaign, day, day + dt.timedelta(n), d) for idx, campaign, day, n, d in runs + runs[:5]] + [(None, 1, start, start, 1.0), (1, None, start, start, 99.0)]
    lines = [(i % 4, start + dt.timedelta(i % 50), i) for i in range(300)]
    got = promotions_on_sale_day(spark.createDataFrame(lines, "IDX long, DateNo date, n long"),
                                 spark.createDataFrame(table, "IDX long, ID_Promo long, DateStart date, DateEnd date, discount_percent double"))
    want = []
    for idx, day, n in lines:
        running = [r for r in table if r[0] == idx and r[1] is not None and r[2] <= day <= r[3]]
        discounts = [r[4] for r in running if r[4] is not None and r[4] == r[4]]
        want.append((idx, day, n, len({r[1] for r in running}), max(discounts, default=None)))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == want
