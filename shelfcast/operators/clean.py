"""Cleaning: required-value tests, their rejects, and the allow-list filters.

A value is missing when it is null, an unreadable raw day text, or, for units and
price-list prices, NaN. Cleaning never changes the values of the rows it keeps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, StringType

from shelfcast.functions.dates import parse_raw_date

# Columns that must be present for a row to survive cleaning, per feed.
SALES_REQUIRED = ("DateNo", "StoreNo", "IDX", "Sales")
PRODUCTS_REQUIRED = ("IDX", "Brand", "DIV2", "DIV3", "DIV4")
OUT_OF_STOCK_REQUIRED = ("StoreNo", "IDX", "DateNo")
PLANOGRAM_REQUIRED = ("source_stock_date", "location_id", "product_id", "stock_price_net")
PROMOTIONS_REQUIRED = ("ID", "ID_Promo", "TypeExtention", "IDX", "SellingPrice", "SellingPricePromoEs",
                       "discount_percent", "MechanismType", "MechanismSubtype", "DateStart", "DateEnd")
# Columns in which NaN stands for a missing value.
NAN_IS_MISSING = ("Sales", "stock_price_net")
# Columns holding days, possibly as raw text.
DATE_COLUMNS = ("DateNo", "DateStart", "DateEnd", "source_stock_date", "dateno")


def parse_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Read the day columns present in ``df`` as DATE; typed dates pass through."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parsed = {c: parse_raw_date(F.col(c), types[c]) for c in columns
              if c in types and not isinstance(types[c], DateType)}
    return df.withColumns(parsed) if parsed else df


def is_missing(df: DataFrame, column: str) -> Column:
    """Null, NaN in a column of ``NAN_IS_MISSING``, or an unreadable day in a raw day column."""
    dtype = df.schema[column].dataType
    col = F.col(column)
    if column in NAN_IS_MISSING and isinstance(dtype, (DoubleType, FloatType)):
        return col.isNull() | F.isnan(col)
    if column in DATE_COLUMNS and isinstance(dtype, StringType):
        return parse_raw_date(col).isNull()
    return col.isNull()


def any_missing(df: DataFrame, required: Sequence[str]) -> Column:
    tests = [is_missing(df, c) for c in required]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def missing_list(df: DataFrame, required: Sequence[str]) -> Column:
    """The missing required columns of a row, in ``required`` order, joined by ','."""
    return F.concat_ws(",", *[F.when(is_missing(df, c), F.lit(c)) for c in required])


def drop_missing(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows in which every required column is present."""
    return df.where(~any_missing(df, required))


def rejected_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows with a missing required value, unchanged, plus the ``missing`` column list."""
    return df.where(any_missing(df, required)).withColumn("missing", missing_list(df, required))


def allowed_products(chosen: DataFrame, key: str = "IDX") -> DataFrame:
    """The distinct non-null product keys of the allow-list."""
    return chosen.select(F.col(key).alias("_allowed_key")).where(F.col("_allowed_key").isNotNull()).distinct()


def keep_chosen(df: DataFrame, chosen: DataFrame, key: str | None = None) -> DataFrame:
    """Rows whose product (``IDX``, else ``product_id``) is on the allow-list.

    A semi-join: an entry listed twice never repeats a row, and a null key matches
    nothing. A table with neither column passes unchanged.
    """
    if key is None:
        key = "IDX" if "IDX" in df.columns else "product_id" if "product_id" in df.columns else None
    if key is None:
        return df
    allowed = allowed_products(chosen)
    return df.join(allowed, df[key] == allowed["_allowed_key"], "left_semi")


def used_promotion_ids(sales: DataFrame) -> DataFrame:
    """Distinct non-null promotion line ids used by sales (aggregated map-side before the shuffle)."""
    return sales.select("ID").where(F.col("ID").isNotNull()).distinct()


def keep_used_promotions(promotions: DataFrame, sales: DataFrame) -> DataFrame:
    """Promotion lines whose ``ID`` occurs in ``sales``."""
    used = used_promotion_ids(sales).withColumnRenamed("ID", "_used_id")
    return promotions.join(used, promotions["ID"] == used["_used_id"], "left_semi")


def clean_sales(sales: DataFrame, chosen: DataFrame) -> DataFrame:
    """Sales with a readable day, store, product and units, for allowed products; DateNo as DATE."""
    kept = drop_missing(sales, SALES_REQUIRED)
    return parse_dates(keep_chosen(kept, chosen, "IDX"), ("DateNo",))


def clean_products(products: DataFrame, chosen: DataFrame) -> DataFrame:
    """Catalogue rows with all five attributes present, for allowed products; texts as written."""
    return keep_chosen(drop_missing(products, PRODUCTS_REQUIRED), chosen, "IDX")


def clean_out_of_stock(out_of_stock: DataFrame, chosen: DataFrame) -> DataFrame:
    """Stock-outs with a store, product and readable day, for allowed products; the feed's flag kept."""
    kept = drop_missing(out_of_stock, OUT_OF_STOCK_REQUIRED)
    return parse_dates(keep_chosen(kept, chosen, "IDX"), ("DateNo",))


def complete_prices(prices: DataFrame, chosen: DataFrame) -> DataFrame:
    """Typed price rows with all four fields present, for allowed products."""
    return keep_chosen(drop_missing(prices, PLANOGRAM_REQUIRED), chosen, "product_id")


def clean_planogram(prices: DataFrame, chosen: DataFrame) -> DataFrame:
    """The complete price rows without their ``line_no``."""
    return complete_prices(prices, chosen).select(*PLANOGRAM_REQUIRED)


def clean_promotions(promotions: DataFrame, chosen: DataFrame, raw_sales: DataFrame | None) -> DataFrame:
    """Complete promotion lines for allowed products that at least one raw sales line uses (``None``: used or not)."""
    kept = keep_chosen(drop_missing(promotions, PROMOTIONS_REQUIRED), chosen, "IDX")
    used = kept if raw_sales is None else keep_used_promotions(kept, raw_sales)
    return parse_dates(used, ("DateStart", "DateEnd"))
