"""Merged sales: the selected sales lines enriched with product, price, stock-out,
promotion and calendar columns.

Selection ranks stores by cleaned lines and, within each chosen store, products
by lines. The ranking runs on one (store, product) count table, so the cleaned
sales are aggregated once and scanned a second time only for the selected
stores (pushed into the Parquet scan as an IN list of at most ``n_stores``
values). The selected (store, product) pairs number at most n_stores x n_products
and are broadcast only under that bound.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.enrich import enrich_sales
from shelfcast.operators.ranking import line_counts, top_products_per_store, top_stores
from shelfcast.plans.cleaning import CLEANED_FEEDS_SQL, CleanFeeds
from shelfcast.sources.sinks import read_back, write_parquet


@dataclass
class Selection:
    """The selected sales lines and the tables the selection was made from."""

    sales: DataFrame
    counts: DataFrame
    stores: DataFrame | None
    products: DataFrame | None


def select_sales(sales: DataFrame, n_stores: int | None = 2, n_products: int | None = 200,
                 store_list: DataFrame | None = None) -> Selection:
    """Lines of the busiest ``n_stores`` stores (or of ``store_list``) and their top ``n_products``.

    ``None`` for both limits and no store list keeps every line.
    """
    if store_list is not None:
        stores = store_list.select("StoreNo").where(F.col("StoreNo").isNotNull()).distinct()
        sales = sales.join(stores, "StoreNo", "left_semi")
    counts = line_counts(sales)
    ranked_stores = None
    if store_list is None and n_stores is not None:
        ranked_stores = top_stores(counts, n_stores)
        # At most n_stores values reach the driver; they become a pushed-down IN filter.
        chosen = [r["StoreNo"] for r in ranked_stores.select("StoreNo").collect()]
        sales = sales.where(F.col("StoreNo").isin(chosen))
        counts = counts.where(F.col("StoreNo").isin(chosen))
    if n_products is None:
        return Selection(sales, counts, ranked_stores, None)
    products = top_products_per_store(counts, n_products)
    pairs = products.select("StoreNo", "IDX")
    selected = sales.join(pairs, ["StoreNo", "IDX"], "left_semi")
    return Selection(selected, counts, ranked_stores, products)


def selection_audit(selection: Selection) -> DataFrame:
    """Rows per store before ('cleaned') and after ('selected') product selection."""
    before = (selection.counts.groupBy("StoreNo").agg(F.sum("rows").alias("rows"))
              .select(F.lit("cleaned").alias("stage"), "StoreNo", "rows"))
    source = selection.products if selection.products is not None else selection.counts
    after = (source.groupBy("StoreNo").agg(F.sum("rows").alias("rows"))
             .select(F.lit("selected").alias("stage"), "StoreNo", "rows"))
    return before.unionByName(after)


def merged_sales(clean: CleanFeeds, n_stores: int | None = 2, n_products: int | None = 200,
                 store_list: DataFrame | None = None) -> tuple[DataFrame, Selection]:
    """The merged sales plan over cleaned feeds, and the selection it used."""
    selection = select_sales(clean.sales, n_stores, n_products, store_list)
    merged = enrich_sales(selection.sales, clean.products, clean.planogram, clean.out_of_stock,
                          clean.promotions)
    return merged, selection


def write_merged_sales(spark: SparkSession, clean: CleanFeeds, out_dir: str, n_stores: int | None = 2,
                       n_products: int | None = 200, store_list: DataFrame | None = None,
                       audit: bool = True) -> DataFrame:
    """Write merged sales to ``out_dir/merged_sales`` (replacing earlier output) and return it.

    With ``audit``, also writes rows per store before and after product selection
    and in the merged output to ``out_dir/merged_audit``.
    """
    merged, selection = merged_sales(clean, n_stores, n_products, store_list)
    path = write_parquet(merged, f"{out_dir}/merged_sales")
    table = read_back(spark, path)
    if audit:
        written = (table.groupBy("StoreNo").agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.lit("merged").alias("stage"), "StoreNo", "rows"))
        write_parquet(selection_audit(selection).unionByName(written), f"{out_dir}/merged_audit")
    return table


# Reference SQL (DuckDB, over the raw tables) for the selection and the merged output.
MERGED_SELECT_SQL = """
SELECT s.StoreNo, s.IDX, s.DateNo, s.Sales, s.SalesValue, s.ID, p.Brand, p.DIV2, pl.stock_price_net,
       CAST(CASE WHEN o.StoreNo IS NULL THEN 0 ELSE 1 END AS INTEGER) AS OOS,
       CAST(CASE WHEN s.ID IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS promo,
       pr.ID_Promo, pr.TypeExtention, pr.ProductFunction, pr.discount_percent, pr.MechanismType,
       pr.DateStart, pr.DateEnd,
       CAST(isodow(s.DateNo) - 1 AS INTEGER) AS dow, CAST(month(s.DateNo) AS INTEGER) AS month
FROM selected s
LEFT JOIN clean_products p ON p.IDX = s.IDX
LEFT JOIN clean_planogram pl
  ON pl.location_id = s.StoreNo AND pl.product_id = s.IDX AND pl.source_stock_date = s.DateNo
LEFT JOIN clean_out_of_stock o ON o.StoreNo = s.StoreNo AND o.IDX = s.IDX AND o.DateNo = s.DateNo
LEFT JOIN clean_promotions pr ON pr.ID = s.ID"""

SELECTION_SQL = f"""{CLEANED_FEEDS_SQL},
line_counts AS (SELECT StoreNo, IDX, count(*) AS rows FROM clean_sales GROUP BY StoreNo, IDX),
store_rank AS (
  SELECT StoreNo, rows, CAST(row_number() OVER (ORDER BY rows DESC, StoreNo) AS INTEGER) AS rank
  FROM (SELECT StoreNo, sum(rows) AS rows FROM line_counts GROUP BY StoreNo) t),
top_stores AS (SELECT * FROM store_rank WHERE rank <= 2),
product_rank AS (
  SELECT StoreNo, IDX, rows,
         CAST(row_number() OVER (PARTITION BY StoreNo ORDER BY rows DESC, IDX) AS INTEGER) AS rank
  FROM line_counts),
top_products AS (SELECT * FROM product_rank WHERE rank <= 200),
selected AS (
  SELECT s.* FROM clean_sales s
  WHERE s.StoreNo IN (SELECT StoreNo FROM top_stores)
    AND (s.StoreNo, s.IDX) IN (SELECT (StoreNo, IDX) FROM top_products))"""

MERGED_SALES_SQL = f"WITH {SELECTION_SQL}{MERGED_SELECT_SQL}"
MERGED_SALES_ALL_SQL = f"WITH {CLEANED_FEEDS_SQL},\nselected AS (SELECT * FROM clean_sales){MERGED_SELECT_SQL}"
MERGED_SALES_CHOSEN_STORES_SQL = f"""WITH {CLEANED_FEEDS_SQL},
chosen_sales AS (
  SELECT * FROM clean_sales WHERE StoreNo IN (SELECT StoreNo FROM chosen_stores WHERE StoreNo IS NOT NULL)),
product_rank AS (
  SELECT StoreNo, IDX, row_number() OVER (PARTITION BY StoreNo ORDER BY count(*) DESC, IDX) AS rank
  FROM chosen_sales GROUP BY StoreNo, IDX),
selected AS (
  SELECT s.* FROM chosen_sales s
  WHERE (s.StoreNo, s.IDX) IN (SELECT (StoreNo, IDX) FROM product_rank WHERE rank <= 200)){MERGED_SELECT_SQL}"""
TEN_STORES_SQL = f"""WITH {CLEANED_FEEDS_SQL},
busiest AS (SELECT StoreNo FROM clean_sales GROUP BY StoreNo ORDER BY count(*) DESC, StoreNo LIMIT 10),
selected AS (SELECT * FROM clean_sales WHERE StoreNo IN (SELECT StoreNo FROM busiest)){MERGED_SELECT_SQL}"""
TOP_STORES_SQL = f"WITH {SELECTION_SQL}\nSELECT StoreNo, rows, rank FROM top_stores"
TOP_PRODUCTS_PER_STORE_SQL = f"WITH {SELECTION_SQL}\nSELECT StoreNo, IDX, rows, rank FROM top_products"
