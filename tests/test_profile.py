"""Sanitized sales, profiles, scaling and quality reports against their reference SQL."""

from __future__ import annotations

import pytest

from shelfcast import jobs
from shelfcast.operators import profile
from shelfcast.operators.profile import describe
from shelfcast.operators.quality import price_coverage
from shelfcast.plans import quality, sanitize, scaling
from shelfcast.functions.dates import day_sql
from shelfcast.session import run_dir
from shelfcast.sources import planogram
from shelfcast.sources.versions import read_current
from tests.compare import assert_same, normalize

PARSE_DATES_SQL = f"SELECT DateNo AS raw, {day_sql('DateNo')} AS date, count(*) AS rows FROM store_sales GROUP BY DateNo"

CASES = [
    ("repair_delimiter", planogram.REPAIR_DELIMITER_SQL),
    ("planogram_ingest", planogram.PLANOGRAM_INGEST_SQL),
    ("planogram_quarantine", planogram.PLANOGRAM_QUARANTINE_SQL),
    ("parse_dates", PARSE_DATES_SQL),
    ("sanitized_sales", sanitize.SANITIZED_SALES_SQL),
    ("sanitized_sales_all", sanitize.SANITIZED_SALES_ALL_SQL),
    ("null_counts", sanitize.NULL_COUNTS_SQL),
    ("column_profile", sanitize.COLUMN_PROFILE_SQL),
    ("describe_stats", sanitize.DESCRIBE_STATS_SQL),
    ("describe_stats_all_stores", sanitize.DESCRIBE_STATS_ALL_STORES_SQL),
    ("sales_histogram", sanitize.SALES_HISTOGRAM_SQL),
    ("sales_density", sanitize.SALES_DENSITY_SQL),
    ("standardized_sales", scaling.STANDARDIZED_SALES_SQL),
    ("standardized_sales_daily", scaling.STANDARDIZED_SALES_DAILY_SQL),
    ("scale_zscore", scaling.SCALE_ZSCORE_SQL),
    ("unmatched_promotion_sales", quality.UNMATCHED_PROMOTION_SALES_SQL),
    ("promotion_date_mismatch", quality.PROMOTION_DATE_MISMATCH_SQL),
    ("enrichment_key_duplicates", quality.ENRICHMENT_KEY_DUPLICATES_SQL),
    ("out_of_stock_without_sales", quality.OUT_OF_STOCK_WITHOUT_SALES_SQL),
    ("row_count_audit", quality.ROW_COUNT_AUDIT_SQL),
    ("price_coverage", quality.PRICE_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference_sql(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), sql, odd_dir, digits=8)


def test_exact_quartiles_interpolate(spark):
    rows = [(1.0, 5), (2.0, 5), (3.0, 5), (4.0, None), (None, None), (float("nan"), None)]
    got = {r["column"]: r for r in describe(spark.createDataFrame(rows, "Sales double, month int"), ("Sales", "month")).collect()}
    assert [got["Sales"][q] for q in ("count", "min", "q25", "q50", "q75", "max")] == [4, 1.0, 1.75, 2.5, 3.25, 4.0]
    assert [got["month"][q] for q in ("count", "q25", "q50", "q75")] == [3, 5.0, 5.0, 5.0]


def test_quartiles_of_an_empty_column_are_null(spark):
    row = describe(spark.createDataFrame([(None,)], "Sales double"), ("Sales",)).first()
    assert (row["count"], row["q25"], row["q50"], row["q75"]) == (0, None, None, None)


def test_a_sale_with_several_prices_counts_once(spark):
    sales = spark.sql("SELECT 1L AS StoreNo, id AS IDX, DATE'2024-01-05' AS DateNo FROM range(2)")
    prices = spark.sql("SELECT DATE'2024-01-05' AS source_stock_date, 1L AS location_id, 0L AS product_id, "
                       "CAST(id AS double) AS stock_price_net FROM range(3)")
    row = price_coverage(sales, prices).first()
    assert (row["sales_rows"], row["priced_rows"], row["coverage"]) == (2, 1, 0.5)


def test_profiles_from_counted_values_equal_direct_ones(spark, odd_dir):
    out = run_dir(spark, "profile_test")
    table = jobs.sanitized_sales(spark, odd_dir, out)
    counts = profile.value_counts(table)
    direct = profile.describe(table)
    assert normalize(map(tuple, profile.counted_statistics(table, counts).collect())) == normalize(map(tuple, direct.collect()))
    assert [tuple(r) for r in profile.counted_nulls(table, counts).collect()] == [tuple(r) for r in profile.null_counts(table).collect()]
    for name in ("histogram", "density"):
        written = read_current(spark, f"{out}/profile/sales_{name}")
        assert normalize(map(tuple, written.collect())) == normalize(map(tuple, getattr(profile, name)(spark, table).collect()))


def test_a_constant_column_does_not_deviate(spark):
    table = spark.createDataFrame([(0.1, None)] * 3 + [(None, None)], "Sales double, SalesValue double")
    got = {r["column"]: r for r in profile.counted_statistics(table, profile.value_counts(table)).collect()}
    assert tuple(got["Sales"])[1:] == (3, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1) and tuple(got["SalesValue"])[1:] == (0, *[None] * 7)
