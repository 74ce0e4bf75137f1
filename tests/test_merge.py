"""Cleaning, ranking and merged sales against their reference SQL, on the plain and the odd tables."""

from __future__ import annotations

import pytest

from shelfcast import jobs
from shelfcast.plans import cleaning, merge
from tests.compare import assert_same

CASES = [
    ("clean_sales", cleaning.CLEAN_SALES_SQL),
    ("clean_products", cleaning.CLEAN_PRODUCTS_SQL),
    ("clean_out_of_stock", cleaning.CLEAN_OUT_OF_STOCK_SQL),
    ("clean_planogram", cleaning.CLEAN_PLANOGRAM_SQL),
    ("clean_promotions", cleaning.CLEAN_PROMOTIONS_SQL),
    ("rejected_sales", cleaning.REJECTED_SALES_SQL),
    ("clean_feeds", cleaning.CLEAN_FEEDS_REPORT_SQL),
    ("top_stores", merge.TOP_STORES_SQL),
    ("top_products_per_store", merge.TOP_PRODUCTS_PER_STORE_SQL),
    ("merged_sales", merge.MERGED_SALES_SQL),
    ("merged_sales_all", merge.MERGED_SALES_ALL_SQL),
    ("merged_sales_with_limits", merge.TEN_STORES_SQL),
    ("merged_sales_chosen_stores", merge.MERGED_SALES_CHOSEN_STORES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_against_reference_sql(spark, odd_dir, name, sql):
    assert_same(getattr(jobs, name)(spark, odd_dir), sql, odd_dir)


def test_merged_sales_mid_scale(spark, mid_dir):
    rows = assert_same(jobs.merged_sales(spark, mid_dir), merge.MERGED_SALES_SQL, mid_dir)
    assert rows > 0
