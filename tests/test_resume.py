"""A stopped store-by-store build ends with the same rows as an uninterrupted one."""

from __future__ import annotations

import pytest

from shelfcast import jobs
from shelfcast.plans import cleaning, merge
from shelfcast.sources.tables import Tables


@pytest.fixture(scope="module")
def clean(spark, odd_dir):
    return cleaning.cleaned(cleaning.RawFeeds.from_tables(Tables(spark, odd_dir)), unused_promotions=True)


def test_every_store_equals_the_uninterrupted_build(spark, odd_dir):
    rows = jobs.merged_sales_resume_after_stop(spark, odd_dir).collect()
    assert sum(r["before_stop"] for r in rows) == len(rows) // 2
    assert all(r["rows"] == r["uninterrupted_rows"] > 0 and r["differing_rows"] == 0 for r in rows)
