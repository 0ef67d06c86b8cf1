"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the seven raw tables as ``<name>.parquet``. Queries that
store state or write files (the batch job, the validation split, the streams,
the incremental merge, the models' outputs) use folders under the session's
shared checkpoint folder, named per query and per input folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_CONFIG
from marketlens.operators import (analytics, approx, baskets, comments, enrich, features, quality,
                                  reports, timelines, validation)
from marketlens.plans.sales import SalesPlan
from marketlens.session import fresh_folder, job_folder, path_token
from marketlens.sources import tables


def _plan(spark: SparkSession, data_dir: str) -> SalesPlan:
    return SalesPlan.load(spark, data_dir, DEFAULT_CONFIG)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return tables.load_table(spark, data_dir, name)


# Sources and the sales table

def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.source_row_counts(tables.load_sources(spark, data_dir))


def build_sales_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).joined


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).cleaned


def sales_fact_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).fact


def sales_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.batch_job import run_sales_cleaning_job

    out = job_folder(spark, "sales_cleaning_job", path_token(data_dir))
    return run_sales_cleaning_job(spark, data_dir, out).outputs


# Reports

def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_summary(_plan(spark, data_dir).fact)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(_plan(spark, data_dir).fact)


def summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _plan(spark, data_dir)
    return reports.summary_statistics(p.fact, p.chosen_items)


def revenue_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_totals(_plan(spark, data_dir).fact)


def most_common_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_common_values(_plan(spark, data_dir).fact)


def retention_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _plan(spark, data_dir)
    return reports.retention_rate(p.fact, p.chosen_items)


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _plan(spark, data_dir)
    return reports.category_breakdown(p.chosen_products, DEFAULT_CONFIG.categories)


# Quality and audits

def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(_plan(spark, data_dir).fact)


def cleaning_log(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _plan(spark, data_dir)
    return quality.cleaning_log(p.counted_stages, p.config)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(_plan(spark, data_dir).fact)


def value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_ranges(_plan(spark, data_dir).fact)


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_statistics(_plan(spark, data_dir).fact)


def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_range(_plan(spark, data_dir).fact)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_counts(_plan(spark, data_dir).fact)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _plan(spark, data_dir)
    return quality.dataset_summary(p.fact, p.chosen_items)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_count(_plan(spark, data_dir).lazy_stages.complete)


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _plan(spark, data_dir)
    s = p.sources
    return quality.translation_coverage(s.products, s.category_translation,
                                        p.translated_products)


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = tables.load_sources(spark, data_dir)
    return quality.referential_integrity_audit(s.shop_orders, s.order_items, s.order_payments,
                                               s.order_reviews, s.buyers, s.products,
                                               s.category_translation)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    s = tables.load_sources(spark, data_dir)
    return quality.duplicate_key_audit({n: s.table(n) for n in tables.TABLES})


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.payment_reconciliation(_table(spark, data_dir, "order_items"),
                                          _table(spark, data_dir, "order_payments"))


def quarantine_bad_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    base = job_folder(spark, "quarantine_bad_orders", path_token(data_dir))
    validation.write_split(_table(spark, data_dir, "shop_orders"), f"{base}/valid_orders",
                           f"{base}/quarantined_orders")
    return spark.read.parquet(f"{base}/quarantined_orders").select("order_id", "reason")


# Entities and their features

def translated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    s = tables.load_sources(spark, data_dir)
    return enrich.translated_products(s.products, s.category_translation)


def filter_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).chosen_products.select(
        "product_id", F.col("product_category_name_english").alias("category"))


def chosen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).chosen_items


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich.payment_summary(_table(spark, data_dir, "order_payments"))


def price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    b = _plan(spark, data_dir).stages.bounds
    return b.select(F.col("_p_low").alias("p01"), F.col("_p_high").alias("p99"))


def review_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).stages.median.select(F.col("_median").alias("median"))


def parse_order_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.parse_order_timestamps(_table(spark, data_dir, "shop_orders"))


def trim_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.operators.clean import trim_price_outliers as trim

    return trim(_table(spark, data_dir, "order_items"), "price")


def dedupe_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "order_items").dropDuplicates()


def order_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.order_calendar_features(_table(spark, data_dir, "shop_orders"))


def item_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    items = _table(spark, data_dir, "order_items").dropDuplicates()
    return features.item_price_features(items, DEFAULT_CONFIG.vnd_rate)


def order_delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.order_delivery_features(_table(spark, data_dir, "shop_orders"))


def review_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.review_satisfaction(_table(spark, data_dir, "order_reviews"))


def product_size_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.product_size_class(_table(spark, data_dir, "products"))


def payment_installment_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.payment_installment_class(
        enrich.payment_summary(_table(spark, data_dir, "order_payments")))


# Analytics

def category_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_monthly_revenue(_plan(spark, data_dir).fact)


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.state_revenue(_plan(spark, data_dir).fact)


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.delivery_performance_by_state(_plan(spark, data_dir).fact)


def satisfaction_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.satisfaction_by_delivery(_plan(spark, data_dir).fact)


def price_segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.price_segment_mix(_plan(spark, data_dir).fact)


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.payment_type_mix(_table(spark, data_dir, "order_payments"))


def seasonal_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.seasonal_revenue(_plan(spark, data_dir).fact)


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekday_sales(_plan(spark, data_dir).fact)


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_products_by_category(_plan(spark, data_dir).fact)


def top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_sellers(_plan(spark, data_dir).fact)


def order_level_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.order_level_value(_plan(spark, data_dir).fact)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customer_rfm(_plan(spark, data_dir).fact)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.cohort_retention(_plan(spark, data_dir).fact)


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = reports.monthly_trend(_plan(spark, data_dir).fact)
    return analytics.month_over_month_growth(monthly)


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = reports.monthly_trend(_plan(spark, data_dir).fact)
    return analytics.running_revenue(monthly)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.seller_scorecard(_plan(spark, data_dir).fact)


def freight_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.freight_share_by_state(_plan(spark, data_dir).fact)


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    s = tables.load_sources(spark, data_dir)
    return analytics.category_price_stats(
        s.order_items.dropDuplicates(), enrich.translated_products(s.products,
                                                                    s.category_translation))


def category_reorder_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.category_reorder_gaps(_plan(spark, data_dir).fact)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_bought_together(_table(spark, data_dir, "order_items"))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.product_recommendations(
        *(_table(spark, data_dir, t) for t in ("shop_orders", "order_items", "products")))


def low_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return comments.low_review_words(_table(spark, data_dir, "order_reviews"))


def dashboard_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans.star_schema import write_star_schema

    return write_star_schema(_plan(spark, data_dir).fact,
                             job_folder(spark, "dashboard_star_schema", path_token(data_dir)))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sales_subtotals(_plan(spark, data_dir).fact)


def seller_rating_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.seller_rating_at_purchase(
        *(_table(spark, data_dir, t) for t in ("order_items", "shop_orders", "order_reviews")))


def seller_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return timelines.seller_backlog(*(_table(spark, data_dir, t) for t in ("order_items", "shop_orders")))


# Approximate statistics

def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_price_percentiles(_plan(spark, data_dir).stages.distinct)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_counts(_plan(spark, data_dir).fact)


def approx_category_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    s = tables.load_sources(spark, data_dir)
    return approx.approx_category_median_price(
        s.order_items.dropDuplicates(), enrich.translated_products(s.products,
                                                                    s.category_translation))



def customers_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.plans import customer_summaries

    path = fresh_folder(spark, "customers_by_period")
    customer_summaries.store_daily_summaries(_plan(spark, data_dir).fact, path)
    return customer_summaries.customers_by_period(spark, path)


# Streams: each keeps its checkpoint and sink in a folder per input and per
# state layout version, so a rerun resumes from where the last run stopped.
STREAM_STATE_VERSION = "v3"


def _stream_folders(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    base = job_folder(spark, name, STREAM_STATE_VERSION, path_token(data_dir))
    return f"{base}/checkpoint", f"{base}/sink"


def streaming_item_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import queries as sq

    ck, sink = _stream_folders(spark, "streaming_item_dedup", data_dir)
    return sq.run_item_dedup(spark, tables.table_path(data_dir, "order_items"), ck, sink)


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import queries as sq

    ck, sink = _stream_folders(spark, "streaming_daily_revenue", data_dir)
    orders = _table(spark, data_dir, "shop_orders")
    return sq.run_daily_revenue(spark, tables.table_path(data_dir, "order_items"), orders, ck,
                                sink)


def streaming_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import queries as sq

    ck, sink = _stream_folders(spark, "streaming_review_scores", data_dir)
    return sq.run_review_scores(spark, tables.table_path(data_dir, "order_reviews"), ck, sink)


def streaming_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import queries as sq

    ck, sink = _stream_folders(spark, "streaming_payment_totals", data_dir)
    return sq.run_payment_totals(spark, tables.table_path(data_dir, "order_payments"), ck, sink)


def streaming_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import feeds

    folders = _stream_folders(spark, "streaming_weekly_sales", data_dir)
    return feeds.run_weekly_sales(spark, tables.table_path(data_dir, "item_arrivals"), *folders)


def streaming_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import feeds

    folders = _stream_folders(spark, "streaming_payment_match", data_dir)
    return feeds.run_payment_matches(spark, tables.table_path(data_dir, "item_arrivals"),
                                     tables.table_path(data_dir, "order_updates"), *folders)


def streaming_overdue_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import feeds

    folders = _stream_folders(spark, "streaming_overdue_orders", data_dir)
    return feeds.run_overdue_orders(spark, tables.table_path(data_dir, "order_updates"), *folders)


def order_tracking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import feeds

    folders = _stream_folders(spark, "order_tracking_job", data_dir)
    return feeds.run_order_history(spark, tables.table_path(data_dir, "order_updates"), *folders)


def streaming_shop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    from marketlens.streaming import feeds

    folders = _stream_folders(spark, "streaming_shop_visits", data_dir)
    return feeds.run_shop_visits(spark, tables.table_path(data_dir, "events"), *folders)


# Models
