"""Cleaning of the five feeds, with one reject output per feed and a count report.

Each feed is one scan -> required-value test -> allow-list semi-join -> write
plan; its rejects are a second narrow plan over the same scan. Rejected and kept rows
are counted in the written tables, never by task-side counters, so the counts stay
exact when tasks are retried.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.dates import day_sql
from shelfcast.operators import clean
from shelfcast.operators.columns import canonical_names
from shelfcast.sources.planogram import PLANOGRAM_LINES_SQL, planogram_rows
from shelfcast.sources.sinks import read_back, write_parquet

FEED_ORDER = ("sales", "products", "out_of_stock", "planogram", "promotions")


@dataclass
class RawFeeds:
    """The feeds as delivered (or as ingested), before cleaning."""

    sales: DataFrame
    products: DataFrame
    out_of_stock: DataFrame
    prices: DataFrame
    promotions: DataFrame
    chosen_products: DataFrame

    def __post_init__(self):
        # Stock-out feeds may name the day 'dateno'; the flag's name does not matter.
        self.out_of_stock = canonical_names(self.out_of_stock, {"dateno": "DateNo"})

    @classmethod
    def from_tables(cls, tables) -> "RawFeeds":
        return cls(
            sales=tables.store_sales,
            products=tables.products,
            out_of_stock=tables.out_of_stock,
            prices=planogram_rows(tables.planogram_feed),
            promotions=tables.promotions,
            chosen_products=tables.chosen_products,
        )


@dataclass
class CleanFeeds:
    """Cleaned feeds (lazy plans or written tables)."""

    sales: DataFrame
    products: DataFrame
    out_of_stock: DataFrame
    planogram: DataFrame
    promotions: DataFrame


def required_columns(feed: str) -> tuple[str, ...]:
    return {
        "sales": clean.SALES_REQUIRED,
        "products": clean.PRODUCTS_REQUIRED,
        "out_of_stock": clean.OUT_OF_STOCK_REQUIRED,
        "planogram": clean.PLANOGRAM_REQUIRED,
        "promotions": clean.PROMOTIONS_REQUIRED,
    }[feed]


def cleaned(raw: RawFeeds, unused_promotions: bool = False) -> CleanFeeds:
    """The five cleaning plans, lazily.

    ``unused_promotions`` keeps promotion lines that no sale uses. They can't change a merged
    row, and finding them costs a scan of all sales, so merges leave them in.
    """
    chosen = raw.chosen_products
    return CleanFeeds(
        sales=clean.clean_sales(raw.sales, chosen),
        products=clean.clean_products(raw.products, chosen),
        out_of_stock=clean.clean_out_of_stock(raw.out_of_stock, chosen),
        planogram=clean.clean_planogram(raw.prices, chosen),
        promotions=clean.clean_promotions(raw.promotions, chosen, None if unused_promotions else raw.sales),
    )


def inputs(raw: RawFeeds) -> dict[str, DataFrame]:
    return {"sales": raw.sales, "products": raw.products, "out_of_stock": raw.out_of_stock,
            "planogram": raw.prices, "promotions": raw.promotions}


def rejects(raw: RawFeeds) -> dict[str, DataFrame]:
    """Rows failing each feed's required-value test, values unchanged, with the failing columns."""
    return {feed: clean.rejected_rows(df, required_columns(feed)) for feed, df in inputs(raw).items()}


def write_clean_feeds(spark: SparkSession, raw: RawFeeds, out_dir: str,
                      feeds: tuple[str, ...] = FEED_ORDER) -> tuple[CleanFeeds | dict, DataFrame]:
    """Write cleaned tables to ``out_dir/clean/<feed>`` and rejects to ``out_dir/rejects/<feed>``.

    Returns the written cleaned tables and the report: per feed, rows_in,
    rejected (failing the required-value test), filtered (removed by the
    allow-list or the used-promotion test) and kept, with
    rows_in = rejected + filtered + kept.
    """
    plans = cleaned(raw)
    sources = inputs(raw)
    reject_plans = rejects(raw)
    written: dict[str, DataFrame] = {}
    report = []
    for feed in feeds:
        written[feed] = read_back(spark, write_parquet(getattr(plans, feed), f"{out_dir}/clean/{feed}"))
        rejected = read_back(spark, write_parquet(reject_plans[feed], f"{out_dir}/rejects/{feed}")).count()
        # Counts of stored tables come from their files' footers.
        rows_in, kept = sources[feed].count(), written[feed].count()
        report.append((feed, rows_in, rejected, rows_in - rejected - kept, kept))
    report_df = spark.createDataFrame(
        report, "feed string, rows_in bigint, rejected bigint, filtered bigint, kept bigint")
    write_parquet(report_df, f"{out_dir}/clean_report")
    if set(feeds) == set(FEED_ORDER):
        return CleanFeeds(**written), report_df
    return written, report_df


def write_one(spark: SparkSession, raw: RawFeeds, feed: str, out_dir: str, preview_rows: int = 20) -> DataFrame:
    """Clean one feed: write it and its rejects, log a preview of the first rows, return the written table."""
    written, _ = write_clean_feeds(spark, raw, out_dir, (feed,))
    table = written[feed]
    write_parquet(preview(table, preview_rows), f"{out_dir}/preview/{feed}")
    return table


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in the order of all columns, for inspection."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in df.columns]).limit(n)


# Reference SQL (DuckDB, over the raw tables by name) defining the cleaned feeds.
_SALES_REJECT = "day IS NULL OR StoreNo IS NULL OR IDX IS NULL OR Sales IS NULL OR isnan(Sales)"
_PRODUCTS_REJECT = "IDX IS NULL OR Brand IS NULL OR DIV2 IS NULL OR DIV3 IS NULL OR DIV4 IS NULL"
_OOS_REJECT = "StoreNo IS NULL OR IDX IS NULL OR day IS NULL"
_PLANOGRAM_REJECT = ("source_stock_date IS NULL OR location_id IS NULL OR product_id IS NULL "
                     "OR stock_price_net IS NULL OR isnan(stock_price_net)")
_PROMOTIONS_REJECT = ("ID IS NULL OR ID_Promo IS NULL OR TypeExtention IS NULL OR IDX IS NULL "
                      "OR SellingPrice IS NULL OR SellingPricePromoEs IS NULL OR discount_percent IS NULL "
                      "OR MechanismType IS NULL OR MechanismSubtype IS NULL OR DateStart IS NULL OR DateEnd IS NULL")
CLEANED_FEEDS_SQL = f"""{PLANOGRAM_LINES_SQL},
allowed AS (SELECT DISTINCT IDX FROM chosen_products WHERE IDX IS NOT NULL),
sales_typed AS (SELECT *, {day_sql('DateNo')} AS day FROM store_sales),
clean_sales AS (
  SELECT day AS DateNo, StoreNo, IDX, Sales, SalesValue, ID FROM sales_typed
  WHERE NOT ({_SALES_REJECT}) AND IDX IN (SELECT IDX FROM allowed)),
clean_products AS (
  SELECT * FROM products WHERE NOT ({_PRODUCTS_REJECT}) AND IDX IN (SELECT IDX FROM allowed)),
oos_typed AS (SELECT StoreNo, IDX, {day_sql('DateNo')} AS day, Ous FROM out_of_stock),
clean_out_of_stock AS (
  SELECT StoreNo, IDX, day AS DateNo, Ous FROM oos_typed
  WHERE NOT ({_OOS_REJECT}) AND IDX IN (SELECT IDX FROM allowed)),
clean_planogram AS (
  SELECT source_stock_date, location_id, product_id, stock_price_net FROM planogram_ingest
  WHERE NOT ({_PLANOGRAM_REJECT}) AND product_id IN (SELECT IDX FROM allowed)),
clean_promotions AS (
  SELECT * FROM promotions
  WHERE NOT ({_PROMOTIONS_REJECT}) AND IDX IN (SELECT IDX FROM allowed)
    AND ID IN (SELECT ID FROM store_sales WHERE ID IS NOT NULL))"""

CLEAN_SALES_SQL = f"WITH {CLEANED_FEEDS_SQL}\nSELECT * FROM clean_sales"
CLEAN_PRODUCTS_SQL = f"WITH {CLEANED_FEEDS_SQL}\nSELECT * FROM clean_products"
CLEAN_OUT_OF_STOCK_SQL = f"WITH {CLEANED_FEEDS_SQL}\nSELECT * FROM clean_out_of_stock"
CLEAN_PLANOGRAM_SQL = f"WITH {CLEANED_FEEDS_SQL}\nSELECT * FROM clean_planogram"
CLEAN_PROMOTIONS_SQL = f"WITH {CLEANED_FEEDS_SQL}\nSELECT * FROM clean_promotions"

REJECTED_SALES_SQL = f"""WITH {CLEANED_FEEDS_SQL}
SELECT DateNo, StoreNo, IDX, Sales, SalesValue, ID,
       concat_ws(',', CASE WHEN day IS NULL THEN 'DateNo' END, CASE WHEN StoreNo IS NULL THEN 'StoreNo' END,
                 CASE WHEN IDX IS NULL THEN 'IDX' END,
                 CASE WHEN Sales IS NULL OR isnan(Sales) THEN 'Sales' END) AS missing
FROM sales_typed WHERE {_SALES_REJECT}"""

CLEAN_FEEDS_REPORT_SQL = f"""WITH {CLEANED_FEEDS_SQL},
report AS (
  SELECT 'sales' AS feed, (SELECT count(*) FROM store_sales) AS rows_in,
         (SELECT count(*) FROM sales_typed WHERE {_SALES_REJECT}) AS rejected,
         (SELECT count(*) FROM clean_sales) AS kept
  UNION ALL
  SELECT 'products', (SELECT count(*) FROM products),
         (SELECT count(*) FROM products WHERE {_PRODUCTS_REJECT}), (SELECT count(*) FROM clean_products)
  UNION ALL
  SELECT 'out_of_stock', (SELECT count(*) FROM out_of_stock),
         (SELECT count(*) FROM oos_typed WHERE {_OOS_REJECT}), (SELECT count(*) FROM clean_out_of_stock)
  UNION ALL
  SELECT 'planogram', (SELECT count(*) FROM planogram_ingest),
         (SELECT count(*) FROM planogram_ingest WHERE {_PLANOGRAM_REJECT}), (SELECT count(*) FROM clean_planogram)
  UNION ALL
  SELECT 'promotions', (SELECT count(*) FROM promotions),
         (SELECT count(*) FROM promotions WHERE {_PROMOTIONS_REJECT}), (SELECT count(*) FROM clean_promotions))
SELECT feed, rows_in, rejected, rows_in - rejected - kept AS filtered, kept FROM report"""
