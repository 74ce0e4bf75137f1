"""Every fit trains anew and saves a model that is complete when its path is returned."""

from __future__ import annotations
from shelfcast.sources.planogram import planogram_rows


def test_price_fields_lie_between_commas(spark):
    lines = ["20240105,4417,123456,12,49", "20240105,4417,123456,12", "20240105,4417,123456;7"]
    feed = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = {r.line_no: (r.product_id, r.stock_price_net) for r in planogram_rows(feed).collect()}
    assert got == {0: (123456, 12.49), 1: (123456, 12.0), 2: (None, None)}
