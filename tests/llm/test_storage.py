"""Tables with rows of some MB each are written and read a few rows at a time."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from shelfcast.llm.storage import written


def test_large_rows_are_kept_apart(spark):
    rows = spark.range(0, 24, 1, 1).select("id", F.transform(F.sequence(F.lit(1), F.lit(300_000)), lambda i: F.hash(i, "id")).alias("places"))
    table = written(rows, "large_rows", large_rows=True)
    file, = glob.glob(f"{table.inputFiles()[0].replace('file://', '')}")
    stored = pq.ParquetFile(file).metadata
    assert max(stored.row_group(i).num_rows for i in range(stored.num_row_groups)) <= 6
    assert table.select("id", F.hash("places")).exceptAll(rows.select("id", F.hash("places"))).count() == 0 and table.count() == 24
