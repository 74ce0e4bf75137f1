"""The weekly forecast: its rows, and its error on withheld weeks against plain means."""

from __future__ import annotations

import datetime as dt

from shelfcast import jobs
from shelfcast.plans import weekly_forecast as wf

SALE = "StoreNo long, IDX long, DateNo date, Sales double"


def test_every_pair_gets_the_four_weeks_after_the_last_sale(spark, small_dir):
    sales = jobs.clean_sales(spark, small_dir)
    rows = jobs.next_weeks_forecast(spark, small_dir).collect()
    last = sales.selectExpr("max(DateNo)").first()[0]
    monday = last + dt.timedelta(days=7 - last.weekday())
    assert {r.week_start for r in rows} == {monday + dt.timedelta(weeks=i) for i in range(4)}
    assert len(rows) == len({r[:3] for r in rows}) == 4 * sales.select("StoreNo", "IDX").distinct().count()
    assert all(0 <= r.prediction < float("inf") for r in rows)


def test_beats_the_means_on_withheld_weeks(spark, data_root):
    weekly = wf.weekly_units(jobs.clean_sales(spark, f"{data_root}/sf0.1"))
    first, last = weekly.selectExpr("min(week_start)", "max(week_start)").first()
    errors = wf.withheld_errors(weekly, first, last - dt.timedelta(weeks=3)).first()
    print(errors)
    assert errors["rmse"] < errors["rmse_of_means"]


def test_short_histories(spark, tmp_path):
    assert wf.write_forecast(spark, spark.createDataFrame([], SALE), f"{tmp_path}/none").count() == 0
    one_week = spark.createDataFrame([(1, 7, dt.date(2025, 1, 8), 3.0), (1, 8, dt.date(2025, 1, 8), -3.0)], SALE)
    got = wf.write_forecast(spark, one_week, f"{tmp_path}/week").where("week_start = '2025-01-13'").collect()
    assert {(r.IDX, r.prediction) for r in got} == {(7, 3.0), (8, 0.0)}


def test_backtest_equals_forecasts_made_at_the_time(spark, small_dir, tmp_path):
    sales = jobs.clean_sales(spark, small_dir).cache()
    rows = wf.backtest(spark, sales, f"{tmp_path}/backtest").orderBy("first_week").collect()
    last = sales.selectExpr("max(DateNo)").first()[0]
    monday = last - dt.timedelta(days=last.weekday())
    assert [r.first_week for r in rows] == [monday - dt.timedelta(weeks=w) for w in (11, 7, 3)]
    for n, row in enumerate(rows):
        made = wf.write_forecast(spark, sales.where(sales.DateNo < row.first_week), f"{tmp_path}/made{n}").collect()
        end, sold = row.first_week + dt.timedelta(weeks=4), {}
        for s in sales.where((sales.DateNo >= row.first_week) & (sales.DateNo < end)).collect():
            key = (s.StoreNo, s.IDX, s.DateNo - dt.timedelta(days=s.DateNo.weekday()))
            sold[key] = sold.get(key, 0.0) + s.Sales
        # The latest earlier sale lies in the week before, so both forecast the same weeks.
        errors = [m.prediction - sold.get((m.StoreNo, m.IDX, m.week_start), 0.0) for m in made]
        assert row.forecasts == len(errors)
        assert abs(row.bias - sum(errors) / len(errors)) < 1e-6
        assert abs(row.rmse - (sum(e * e for e in errors) / len(errors)) ** 0.5) < 1e-6


def test_backtest_of_short_histories(spark, tmp_path):
    assert wf.backtest(spark, spark.createDataFrame([], SALE), f"{tmp_path}/none").count() == 0
    two = spark.createDataFrame([(1, 7, dt.date(2025, 1, 8), 3.0), (1, 7, dt.date(2025, 2, 5), 1.0)], SALE)
    got = wf.backtest(spark, two, f"{tmp_path}/two").collect()
    assert [(r.first_week, r.forecasts, r.rmse) for r in got] == [(dt.date(2025, 1, 13), 4, (3 * 9 + 4) ** 0.5 / 2)]
