"""Outputs at a named path: each run replaces the one before, and only once it is complete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfcast import jobs
from shelfcast.session import run_dir
from shelfcast.sources.sinks import write_parquet
from shelfcast.sources.versions import current, outdated, read_current, read_updated, versions


def test_a_rerun_replaces_the_table_without_disturbing_its_readers(spark, small_dir, odd_dir):
    out = run_dir(spark, "versions_test")
    first = jobs.clean_sales(spark, small_dir, out)
    rows = first.count()
    second = jobs.clean_sales(spark, odd_dir, out)
    table = f"{out}/clean/sales"
    assert read_current(spark, table).count() == second.count() != rows
    assert first.count() == rows
    assert len(current(spark, table)) == 1 and len(outdated(spark, table)) == 1


def test_a_failed_run_leaves_the_earlier_table_current(spark):
    path = run_dir(spark, "versions_test")
    with pytest.raises(FileNotFoundError):
        read_current(spark, path)
    write_parquet(spark.range(5), path)
    # The last of the rows stops the write, after others may have been written.
    broken = spark.range(1000).select(F.when(F.col("id") == 999, F.raise_error(F.lit("stopped on purpose"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped on purpose"):
        write_parquet(broken, path)
    assert read_current(spark, path).count() == 5 and len(versions(spark, path)) == 1


def test_updates_replace_the_keys_that_they_name(spark, tmp_path):
    steps = [([(1, "a"), (1, "b"), (2, "c"), (3, "d")], None), ([(1, "x")], [1, 2]), ([(2, "y"), (2, "y")], [2])]
    folders = []
    for number, (rows, keys) in enumerate(steps):
        folders.append(f"{tmp_path}/{number}")
        spark.createDataFrame(rows, "k int, v string").write.parquet(f"{folders[-1]}/t")
        if keys:
            spark.createDataFrame([(k,) for k in keys], "k int").write.parquet(f"{folders[-1]}/t_keys")
    got = [sorted(tuple(r) for r in read_updated(spark, folders[:n], "t", ["k"]).collect()) for n in (1, 2, 3)]
    assert got == [sorted(steps[0][0]), [(1, "x"), (3, "d")], [(1, "x"), (2, "y"), (2, "y"), (3, "d")]]
