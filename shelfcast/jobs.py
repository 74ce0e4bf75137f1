"""Runnable jobs: each takes a session and a data folder holding the retail tables
(``store_sales.parquet``, ``products.parquet``, ...), writes its outputs and returns its
result as a DataFrame. Outputs go to the ``out_dir`` that the caller names, or to a folder
of the job's name below the shared folder (``spark.checkpoint.dir``). Each run replaces
those of the run before; ``sources.versions`` reads the current ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import clean as clean_ops
from shelfcast.operators.ranking import line_counts, top_products_per_store as rank_products
from shelfcast.operators.ranking import top_stores as rank_stores
from shelfcast.operators import features as features_ops
from shelfcast.operators import metrics as metrics_ops
from shelfcast.operators import history, products, profile
from shelfcast.operators import split as split_ops
from shelfcast.operators import quality as quality_ops
from shelfcast.operators import promotions as promotion_ops
from shelfcast.operators import reports
from shelfcast.plans import (cleaning, forecast, level_forecast, merge, quality, resume, safety_stock, saved_model, scaling,
                             updates, weekly_forecast)
from shelfcast.plans import sanitize as sanitize_plan
from shelfcast.session import output_dir, run_dir
from shelfcast.sources import deliveries, planogram
from shelfcast.sources.sinks import read_back, write_lines, write_parquet
from shelfcast.sources.tables import Tables


def _raw(spark: SparkSession, data_dir: str) -> cleaning.RawFeeds:
    return cleaning.RawFeeds.from_tables(Tables(spark, data_dir))


def _raw_once(spark: SparkSession, data_dir: str, out_dir: str) -> cleaning.RawFeeds:
    """The raw feeds, with the price list's text parsed once and stored, for jobs that read it several times."""
    raw = _raw(spark, data_dir)
    raw.prices = read_back(spark, write_parquet(raw.prices, f"{out_dir}/planogram"))
    return raw


# ---- price list -----------------------------------------------------------------

def repair_delimiter(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The price-list lines with ';' separators and the decimal-comma price kept as one field."""
    out = out_dir or output_dir(spark, "repair_delimiter")
    repaired = planogram.repair_delimiter(Tables(spark, data_dir).planogram_feed)
    write_lines(repaired, f"{out}/planogram_fixed_sep", order_by="line_no")
    return read_back(spark, write_parquet(repaired, f"{out}/repaired_lines"))


def planogram_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed price rows from the raw price list; unreadable lines go to a quarantine table."""
    out = out_dir or output_dir(spark, "planogram_ingest")
    feed = Tables(spark, data_dir).planogram_feed
    write_parquet(planogram.planogram_quarantine(feed), f"{out}/planogram_quarantine")
    return read_back(spark, write_parquet(planogram.planogram_rows(feed), f"{out}/planogram"))


def planogram_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price-list lines that cannot be split into a price row."""
    return planogram.planogram_quarantine(Tables(spark, data_dir).planogram_feed)


def delivered_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed rows of all delivered sales files, whatever their headers; unreadable files and lines go to a quarantine table."""
    out, files = out_dir or output_dir(spark, "delivered_sales"), Tables(spark, data_dir).feed_files
    write_parquet(deliveries.unreadable(files, deliveries.SALES), f"{out}/quarantine")
    return read_back(spark, write_parquet(deliveries.read_files(files, deliveries.SALES), f"{out}/sales"))


# ---- dates and cleaning -----------------------------------------------------------

def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw sales-day text, the date it names (or null) and its row count."""
    sales = Tables(spark, data_dir).store_sales
    counts = sales.groupBy(F.col("DateNo").alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("raw", clean_ops.parse_raw_date(F.col("raw")).alias("date"), "rows")


def _clean_one(spark: SparkSession, data_dir: str, feed: str, out_dir: str | None) -> DataFrame:
    out = out_dir or output_dir(spark, f"clean_{feed}")
    raw = _raw_once(spark, data_dir, out) if feed == "planogram" else _raw(spark, data_dir)
    return cleaning.write_one(spark, raw, feed, out)


def clean_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned sales (written with their rejects and a preview)."""
    return _clean_one(spark, data_dir, "sales", out_dir)


def clean_products(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _clean_one(spark, data_dir, "products", out_dir)


def clean_out_of_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _clean_one(spark, data_dir, "out_of_stock", out_dir)


def clean_planogram(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _clean_one(spark, data_dir, "planogram", out_dir)


def clean_promotions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return _clean_one(spark, data_dir, "promotions", out_dir)


def rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines failing the required-value test, unchanged, naming the failing columns."""
    return cleaning.rejects(_raw(spark, data_dir))["sales"]


def clean_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All five feeds cleaned in one run; the per-feed count report."""
    out = out_dir or output_dir(spark, "clean_feeds")
    _, report = cleaning.write_clean_feeds(spark, _raw_once(spark, data_dir, out), out)
    return report


# ---- rankings and merge -----------------------------------------------------------

def top_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two stores with the most cleaned sales lines."""
    sales = cleaning.cleaned(_raw(spark, data_dir)).sales
    return rank_stores(line_counts(sales), 2)


def top_products_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's 200 products with the most cleaned sales lines."""
    sales = cleaning.cleaned(_raw(spark, data_dir)).sales
    return rank_products(line_counts(sales), 200)


def merged_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged sales for the 2 busiest stores and their 200 most frequent products."""
    clean = cleaning.cleaned(_raw(spark, data_dir), unused_promotions=True)
    return merge.write_merged_sales(spark, clean, out_dir or output_dir(spark, "merged_sales"), 2, 200)


def merged_sales_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged sales for every store and product."""
    clean = cleaning.cleaned(_raw(spark, data_dir), unused_promotions=True)
    return merge.write_merged_sales(spark, clean, out_dir or output_dir(spark, "merged_sales_all"), None, None,
                                    audit=False)


def merged_sales_update(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged sales of every store and product, brought up to date with the delivered files.

    To keep a table up to date, call ``updates.apply_files`` with each delivery.
    """
    out = out_dir or output_dir(spark, "merged_sales_update")
    updates.start(spark, _raw(spark, data_dir), out)
    return updates.apply_files(spark, Tables(spark, data_dir).feed_files, out)


def merged_sales_with_limits(spark: SparkSession, data_dir: str, n_stores: int | None = 10,
                             n_products: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Merged sales for as many of the busiest stores and their products as asked for (``None``: all)."""
    clean = cleaning.cleaned(_raw(spark, data_dir), unused_promotions=True)
    return merge.write_merged_sales(spark, clean, out_dir or output_dir(spark, "merged_sales_with_limits"), n_stores, n_products)


def merged_sales_chosen_stores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merged sales for the stores on the chosen-store list and their 200 most frequent products."""
    tables = Tables(spark, data_dir)
    clean = cleaning.cleaned(_raw(spark, data_dir), unused_promotions=True)
    return merge.write_merged_sales(spark, clean, out_dir or output_dir(spark, "merged_sales_chosen_stores"), None, 200,
                                    store_list=tables.chosen_stores)


# ---- sanitized model input and its profile -------------------------------------------

def _merged(spark: SparkSession, data_dir: str, out_dir: str, all_stores: bool = False) -> DataFrame:
    clean = cleaning.cleaned(_raw(spark, data_dir), unused_promotions=True)
    limits = (None, None) if all_stores else (2, 200)
    return merge.write_merged_sales(spark, clean, out_dir, *limits, audit=not all_stores)


def _sanitized(spark: SparkSession, data_dir: str, job: str, all_stores: bool = False,
               with_profile: bool = False, out_dir: str | None = None) -> DataFrame:
    out = out_dir or output_dir(spark, job)
    return sanitize_plan.write_sanitized(spark, _merged(spark, data_dir, out, all_stores), out, with_profile)


def sanitized_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model input from merged sales, written with its profile outputs."""
    return _sanitized(spark, data_dir, "sanitized_sales", with_profile=True, out_dir=out_dir)


def sanitized_sales_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model input for every store and product."""
    return _sanitized(spark, data_dir, "sanitized_sales_all", all_stores=True, out_dir=out_dir)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_counts(_sanitized(spark, data_dir, "null_counts"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(_sanitized(spark, data_dir, "column_profile"))


def describe_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(_sanitized(spark, data_dir, "describe_stats"))


def describe_stats_all_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(_sanitized(spark, data_dir, "describe_stats_all_stores", all_stores=True))


def describe_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.describe(_sanitized(spark, data_dir, "describe_approx"), profile.APPROX_COLUMNS, approx=True)


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.histogram(spark, _sanitized(spark, data_dir, "sales_histogram"))


def sales_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.density(spark, _sanitized(spark, data_dir, "sales_density"))


# ---- scaled sales -----------------------------------------------------------------------

def _clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaned(_raw(spark, data_dir)).sales


def standardized_sales(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Min-max scaled units and value within product and 30-day period."""
    return scaling.write_scaled(spark, _clean_sales(spark, data_dir), out_dir or output_dir(spark, "standardized_sales"), 30)


def standardized_sales_daily(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Min-max scaled units and value within product and day."""
    return scaling.write_scaled(spark, _clean_sales(spark, data_dir), out_dir or output_dir(spark, "standardized_daily"), 1)


def scale_zscore(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Z-scored units and value within product and 30-day period."""
    return scaling.write_scaled(spark, _clean_sales(spark, data_dir), out_dir or output_dir(spark, "scale_zscore"), 30,
                                "zscore", "sales_zscore")


# ---- data quality -------------------------------------------------------------------------

def unmatched_promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.cleaned(_raw(spark, data_dir))
    return quality_ops.unmatched_promotion_sales(clean.sales, clean.promotions)


def promotion_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.cleaned(_raw(spark, data_dir))
    return quality_ops.promotion_date_mismatch(clean.sales, clean.promotions)


def enrichment_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.cleaned(_raw(spark, data_dir))
    return quality_ops.enrichment_key_duplicates(clean.products, clean.planogram, clean.out_of_stock,
                                                 clean.promotions)


def out_of_stock_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = cleaning.cleaned(_raw(spark, data_dir))
    return quality_ops.out_of_stock_without_sales(clean.out_of_stock, clean.sales)


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sales per store and day that found a price, since prices are not carried forward."""
    clean = cleaning.cleaned(_raw(spark, data_dir))
    return quality_ops.price_coverage(clean.sales, clean.planogram)


def row_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows per store at each stage of the merged-sales build."""
    raw = _raw(spark, data_dir)
    clean = cleaning.cleaned(raw, unused_promotions=True)
    merged, selection = merge.merged_sales(clean, 2, 200)
    table = read_back(spark, write_parquet(merged, f"{output_dir(spark, 'row_count_audit')}/merged_sales"))
    return quality.row_count_audit(raw.sales, clean.sales, selection.products, table)


# ---- reports for analysts and buyers ---------------------------------------------------------

def weekly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and value per store, product and ISO week, to chart beside the forecast."""
    return reports.weekly_store_sales(_clean_sales(spark, data_dir))


def stock_out_lost_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated units lost on each stock-out day, to rank products by what their gaps cost."""
    clean = cleaning.cleaned(_raw(spark, data_dir))
    return reports.stock_out_lost_units(clean.out_of_stock, clean.sales)


def stock_out_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-out days in a row and the units lost in them, to find the longest and costliest gaps."""
    return reports.stock_out_spells(stock_out_lost_units(spark, data_dir))


def promotions_on_sale_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with the promotions that ran for its product on that day, named by the sale or not."""
    return promotion_ops.promotions_on_sale_day(_clean_sales(spark, data_dir), Tables(spark, data_dir).promotions)


def intermittent_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current weekly demand of rarely sold products, which falls as soon as they stop selling."""
    return products.intermittent_demand(_clean_sales(spark, data_dir))


def price_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the units of each product react to its price."""
    return products.price_response(_clean_sales(spark, data_dir))


def products_sold_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that stores sell on the same day more often than chance, to plan shelves and joint promotions."""
    return products.products_sold_together(_clean_sales(spark, data_dir))


def promotion_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per campaign against the same products' usual units."""
    clean = cleaning.cleaned(_raw(spark, data_dir), unused_promotions=True)
    return reports.promotion_uplift(clean.sales, clean.promotions)


def sales_with_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales with the last known price, which fills the days that the price list skips."""
    raw = _raw(spark, data_dir)
    prices = clean_ops.complete_prices(raw.prices, raw.chosen_products)
    return reports.sales_with_last_price(cleaning.cleaned(raw).sales, prices)


def daily_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per store, product and day beside what was known before that day, to train forecasts on."""
    raw = _raw(spark, data_dir)
    clean = cleaning.cleaned(raw)
    return history.daily_demand_history(clean.sales, clean.out_of_stock, clean_ops.complete_prices(raw.prices, raw.chosen_products))


# ---- features, split and forecast -------------------------------------------------------

def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer code dictionaries of store, brand, category and product."""
    return features_ops.category_codes(_sanitized(spark, data_dir, "category_codes"))


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's feature rows from sanitized sales."""
    return features_ops.prepare_features(_sanitized(spark, data_dir, "prepare_features"))


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chronological 80/20 cut of sanitized sales."""
    return split_ops.time_split(_sanitized(spark, data_dir, "time_split")).summary(spark)


def _forecast(spark: SparkSession, data_dir: str, job: str, exclude: tuple[str, ...] = (),
              all_stores: bool = False, out_dir: str | None = None) -> forecast.Forecast:
    sanitized = _sanitized(spark, data_dir, job, all_stores=all_stores, out_dir=out_dir)
    return forecast.run_forecast(spark, sanitized, out_dir or output_dir(spark, job), exclude)


def demand_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Scored test rows of the demand model (report and chart rows written beside them)."""
    return _forecast(spark, data_dir, "demand_forecast", out_dir=out_dir).predictions


def forecast_without_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The demand model without the same-row sales value as a feature."""
    return _forecast(spark, data_dir, "forecast_without_leak", exclude=("SalesValue",)).predictions


def demand_forecast_all_stores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One demand model over every store and product."""
    return _forecast(spark, data_dir, "demand_forecast_all_stores", all_stores=True, out_dir=out_dir).predictions


def forecast_by_store_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-store model's errors per store on the later days, to show where it is weak."""
    scored = demand_forecast_all_stores(spark, data_dir)
    return metrics_ops.error_metrics(scored, "Sales", by=("StoreNo",)).select(
        "StoreNo", "test_rows", "zero_targets", "rmse", "mape")


def next_weeks_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expected units per store, product and week for the four weeks to order for."""
    return weekly_forecast.write_forecast(spark, _clean_sales(spark, data_dir), out_dir or output_dir(spark, "next_weeks_forecast"))


def forecast_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Errors that the weekly forecast would have made in the last three periods, beside those of plain means."""
    return weekly_forecast.backtest(spark, _clean_sales(spark, data_dir), out_dir or output_dir(spark, "forecast_backtest"))


def safety_stock_levels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Units per store, product and coming week that cover demand in nine weeks out of ten."""
    return safety_stock.write_levels(spark, _clean_sales(spark, data_dir), out_dir or output_dir(spark, "safety_stock_levels"))


def forecast_by_level(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Expected units of the chain, its stores and its categories in the coming weeks, which add up."""
    clean = cleaning.cleaned(_raw(spark, data_dir))
    return level_forecast.write_forecast(spark, clean.sales, clean.products, out_dir or output_dir(spark, "forecast_by_level"))


def score_with_saved_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and save the all-store model, then load it and score the later days in a call of its own.

    Daily scoring needs only the second call: ``saved_model.load`` and ``score_rows``.
    """
    out = out_dir or output_dir(spark, "score_with_saved_model")
    later = saved_model.train(spark, _sanitized(spark, data_dir, "score_with_saved_model", all_stores=True, out_dir=out), f"{out}/model")
    return read_back(spark, write_parquet(saved_model.score_rows(saved_model.load(spark, f"{out}/model"), later), f"{out}/scored"))


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 earliest test rows with actual and predicted units."""
    return forecast.actual_vs_predicted(_forecast(spark, data_dir, "actual_vs_predicted").predictions)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the demand model on the training split and keep it in the model store; describe it."""
    out = output_dir(spark, "train_model")
    rows, names = forecast.prepared(_sanitized(spark, data_dir, "train_model"))
    rows = read_back(spark, write_parquet(rows, f"{out}/features"))
    split = split_ops.time_split(rows)
    model, path = forecast.fit_model(spark, split.train, names)
    return spark.createDataFrame(
        [(path, model.getNumTrees, int(model.getOrDefault("maxDepth")), model.totalNumNodes,
          names, split.train_rows, split.cutoff)],
        "model_path string, trees int, max_depth int, nodes int, features array<string>, "
        "train_rows bigint, cutoff date")


def mean_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-product mean forecast scored on the chronological test split."""
    rows = features_ops.prepare_features(_sanitized(spark, data_dir, "mean_baseline_metrics"))
    rows = read_back(spark, write_parquet(rows, f"{output_dir(spark, 'mean_baseline_metrics')}/features"))
    split = split_ops.time_split(rows)
    return metrics_ops.error_metrics(forecast.mean_baseline(split))


# ---- resumable, streaming and end-to-end builds -------------------------------------------

def merged_sales_resume(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        restart: bool = True) -> DataFrame:
    """Merged sales built store by store with recorded progress.

    To be able to restart a stopped build, name its ``out_dir``; finished stores are then
    kept, unless ``restart`` is false, which begins a fresh build there.
    """
    clean = cleaning.cleaned(_raw(spark, data_dir), unused_promotions=True)
    return resume.write_merged_by_store(spark, clean, out_dir or run_dir(spark, "merged_sales_resume"), resume=restart)


def merged_sales_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stops the all-store merge halfway, restarts it, and compares each store with an uninterrupted build."""
    out = run_dir(spark, "merged_sales_resume_after_stop")
    clean, _ = cleaning.write_clean_feeds(spark, _raw(spark, data_dir), out)
    return resume.stop_and_resume(spark, clean, out)


def raw_to_forecast(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole chain from the raw tables to scored forecasts, writing every stage's tables."""
    out = out_dir or output_dir(spark, "raw_to_forecast")
    tables = Tables(spark, data_dir)
    feed = tables.planogram_feed
    write_parquet(planogram.planogram_quarantine(feed), f"{out}/planogram_quarantine")
    prices = read_back(spark, write_parquet(planogram.planogram_rows(feed), f"{out}/planogram"))
    raw = cleaning.RawFeeds(sales=tables.store_sales, products=tables.products, out_of_stock=tables.out_of_stock,
                            prices=prices, promotions=tables.promotions, chosen_products=tables.chosen_products)
    clean, _ = cleaning.write_clean_feeds(spark, raw, out)
    merged = merge.write_merged_sales(spark, clean, out, 2, 200)
    sanitized = sanitize_plan.write_sanitized(spark, merged, out, with_profile=True)
    return forecast.run_forecast(spark, sanitized, out).predictions
