"""Comparing a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import glob
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("store_sales", "products", "chosen_products", "chosen_stores", "out_of_stock",
          "planogram_feed", "promotions", "feed_files")


def duckdb_rows(sql: str, data_dir: str, extra: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        if glob.glob(f"{data_dir}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    for name, path in (extra or {}).items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/**/*.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        if abs(v) < 1e-9:
            return 0.0
        return round(v, digits - 1 - mag) + 0.0
    if isinstance(v, dt.datetime):
        return v
    if isinstance(v, dt.date):
        return v
    return v


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same(spark_df, sql: str, data_dir: str, digits: int = 9, extra: dict[str, str] | None = None):
    """The Spark DataFrame and the DuckDB query hold the same rows (column names and multiset)."""
    cols, ref = duckdb_rows(sql, data_dir, extra)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalize([tuple(r) for r in spark_df.collect()], digits)
    want = normalize(ref, digits)
    missing = want - got
    unexpected = got - want
    assert not missing and not unexpected, (
        f"{sum(missing.values())} rows missing, {sum(unexpected.values())} unexpected; "
        f"e.g. missing {list(missing)[:3]} unexpected {list(unexpected)[:3]}")
    return sum(want.values())
