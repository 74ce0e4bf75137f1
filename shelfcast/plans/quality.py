"""Data-quality reports and the per-store row-count audit of the merged-sales build."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ranking import line_counts
from shelfcast.plans.cleaning import CLEANED_FEEDS_SQL
from shelfcast.plans.merge import SELECTION_SQL, MERGED_SELECT_SQL


def row_count_audit(raw_sales: DataFrame, clean_sales: DataFrame, selected_counts: DataFrame,
                    merged: DataFrame) -> DataFrame:
    """Rows per store at each stage: raw, cleaned, selected and merged."""
    def per_store(df: DataFrame, stage: str) -> DataFrame:
        return (df.where(F.col("StoreNo").isNotNull()).groupBy("StoreNo")
                .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(stage).alias("stage"), "StoreNo", "rows"))

    selected = (selected_counts.groupBy("StoreNo").agg(F.sum("rows").cast("bigint").alias("rows"))
                .select(F.lit("selected").alias("stage"), "StoreNo", "rows"))
    cleaned = (line_counts(clean_sales).groupBy("StoreNo").agg(F.sum("rows").cast("bigint").alias("rows"))
               .select(F.lit("cleaned").alias("stage"), "StoreNo", "rows"))
    return (per_store(raw_sales, "raw").unionByName(cleaned).unionByName(selected)
            .unionByName(per_store(merged, "merged")))


# Reference SQL (DuckDB, over the raw tables).
UNMATCHED_PROMOTION_SALES_SQL = f"""WITH {CLEANED_FEEDS_SQL}
SELECT * FROM clean_sales s
WHERE s.ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM clean_promotions p WHERE p.ID = s.ID)"""

PROMOTION_DATE_MISMATCH_SQL = f"""WITH {CLEANED_FEEDS_SQL}
SELECT s.DateNo, s.StoreNo, s.IDX, s.ID, p.DateStart, p.DateEnd
FROM clean_sales s JOIN clean_promotions p ON p.ID = s.ID
WHERE NOT (s.DateNo >= p.DateStart AND s.DateNo <= p.DateEnd)"""

ENRICHMENT_KEY_DUPLICATES_SQL = f"""WITH {CLEANED_FEEDS_SQL}
SELECT 'products' AS source, CAST(IDX AS VARCHAR) AS key, count(*) AS copies,
       count(DISTINCT (IDX, Brand, DIV2, DIV3, DIV4)) AS distinct_rows
FROM clean_products GROUP BY IDX HAVING count(*) >= 2
UNION ALL
SELECT 'planogram', strftime(source_stock_date, '%Y-%m-%d') || '|' || location_id || '|' || product_id, count(*),
       count(DISTINCT (source_stock_date, location_id, product_id, stock_price_net))
FROM clean_planogram GROUP BY source_stock_date, location_id, product_id HAVING count(*) >= 2
UNION ALL
SELECT 'out_of_stock', StoreNo || '|' || IDX || '|' || strftime(DateNo, '%Y-%m-%d'), count(*),
       count(DISTINCT (StoreNo, IDX, DateNo, Ous))
FROM clean_out_of_stock GROUP BY StoreNo, IDX, DateNo HAVING count(*) >= 2
UNION ALL
SELECT 'promotions', CAST(ID AS VARCHAR), count(*),
       count(DISTINCT (ID, ID_Promo, TypeExtention, IDX, ProductFunction, SellingPrice, SellingPricePromoEs,
                       discount_percent, MechanismType, MechanismSubtype, DateStart, DateEnd))
FROM clean_promotions GROUP BY ID HAVING count(*) >= 2"""

OUT_OF_STOCK_WITHOUT_SALES_SQL = f"""WITH {CLEANED_FEEDS_SQL}
SELECT StoreNo, IDX, DateNo, count(*) AS events FROM clean_out_of_stock o
WHERE NOT EXISTS (SELECT 1 FROM clean_sales s
                  WHERE s.StoreNo = o.StoreNo AND s.IDX = o.IDX AND s.DateNo = o.DateNo)
GROUP BY StoreNo, IDX, DateNo"""

ROW_COUNT_AUDIT_SQL = f"""WITH {SELECTION_SQL},
merged AS ({MERGED_SELECT_SQL})
SELECT 'raw' AS stage, StoreNo, count(*) AS rows FROM store_sales WHERE StoreNo IS NOT NULL GROUP BY StoreNo
UNION ALL SELECT 'cleaned', StoreNo, count(*) FROM clean_sales GROUP BY StoreNo
UNION ALL SELECT 'selected', StoreNo, count(*) FROM selected GROUP BY StoreNo
UNION ALL SELECT 'merged', StoreNo, count(*) FROM merged GROUP BY StoreNo"""
PRICE_COVERAGE_SQL = f"""WITH {CLEANED_FEEDS_SQL},
priced AS (SELECT DISTINCT location_id, product_id, source_stock_date FROM clean_planogram)
SELECT s.StoreNo, s.DateNo, count(*) AS sales_rows, count(p.location_id) AS priced_rows,
       count(p.location_id) / count(*) AS coverage
FROM clean_sales s
LEFT JOIN priced p ON p.location_id = s.StoreNo AND p.product_id = s.IDX AND p.source_stock_date = s.DateNo
GROUP BY s.StoreNo, s.DateNo"""
