"""Derived columns of the sales table and of the raw entities.

All nineteen features are native expressions added in one projection, so the
whole step is a single code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_CONFIG, CleaningConfig
from marketlens.functions import labels
from marketlens.functions.calendar import calendar_columns
from marketlens.functions.money import convert_whole, revenue
from marketlens.functions.timestamps import parse_timestamp, whole_days_between

FEATURE_COLUMNS = (
    "revenue", "order_year", "order_month", "order_day", "order_dayofweek", "order_week",
    "month_name", "quarter", "season", "vn_season", "price_segment", "price_vnd",
    "revenue_vnd", "delivery_days", "delivery_category", "satisfaction", "product_size",
    "is_weekend", "installment_category",
)


def add_features(fact: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Append the nineteen derived columns, in order, to the cleaned sales rows."""
    cal = calendar_columns("order_purchase_timestamp")
    days = whole_days_between("order_purchase_timestamp", "order_delivered_customer_date")
    rev = revenue("price", "freight_value")
    derived = {
        "revenue": rev,
        **{k: cal[k] for k in ("order_year", "order_month", "order_day", "order_dayofweek",
                               "order_week", "month_name", "quarter", "vn_season")},
        "season": labels.season(cal["order_month"], config.seasons, config.season_other),
        "price_segment": labels.price_segment("price", config.price_bands),
        "price_vnd": convert_whole("price", config.vnd_rate),
        "revenue_vnd": convert_whole(rev, config.vnd_rate),
        "delivery_days": days,
        "delivery_category": labels.delivery_category(days),
        "satisfaction": labels.satisfaction(F.col("review_score").cast("double")),
        "product_size": labels.product_size("product_weight_g"),
        "is_weekend": cal["is_weekend"],
        "installment_category": labels.installment_category("payment_installments"),
    }
    return fact.select(*fact.columns, *[derived[n].alias(n) for n in FEATURE_COLUMNS])


def parse_order_timestamps(orders: DataFrame, fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Each order row with its parsed purchase and delivery times, repeats kept."""
    purchase = parse_timestamp("order_purchase_timestamp", fmt)
    return orders.select(
        "order_id", purchase.alias("purchase_ts"),
        parse_timestamp("order_delivered_customer_date", fmt).alias("delivered_ts"),
        purchase.isNotNull().alias("purchase_valid"))


def distinct_order_times(orders: DataFrame) -> DataFrame:
    """One parsed row per order id (repeated order rows are copies)."""
    parsed = parse_order_timestamps(orders)
    return parsed.groupBy("order_id").agg(
        F.first("purchase_ts", ignorenulls=True).alias("purchase_ts"),
        F.first("delivered_ts", ignorenulls=True).alias("delivered_ts"))


def order_calendar_features(orders: DataFrame) -> DataFrame:
    """Calendar parts, seasons and weekend flag of each order's purchase time."""
    o = distinct_order_times(orders).where(F.col("purchase_ts").isNotNull())
    cal = calendar_columns("purchase_ts")
    names = ("order_year", "order_month", "order_day", "order_dayofweek", "order_week",
             "month_name", "quarter", "season", "vn_season", "is_weekend")
    return o.select("order_id", *[cal[n].alias(n) for n in names])


def order_delivery_features(orders: DataFrame) -> DataFrame:
    """Whole delivery days and delivery speed class of each order."""
    o = distinct_order_times(orders)
    days = whole_days_between("purchase_ts", "delivered_ts")
    return o.select("order_id", days.alias("delivery_days"),
                    labels.delivery_category(days).alias("delivery_category"))


def item_price_features(distinct_items: DataFrame, rate: int = 23000) -> DataFrame:
    """Revenue, price segment and converted amounts of each distinct item."""
    rev = revenue("price", "freight_value")
    return distinct_items.select(
        "order_id", "order_item_id", rev.alias("revenue"),
        labels.price_segment("price").alias("price_segment"),
        convert_whole("price", rate).alias("price_vnd"),
        convert_whole(rev, rate).alias("revenue_vnd"))


def review_satisfaction(reviews: DataFrame) -> DataFrame:
    """Each review with its score as a double and its satisfaction level."""
    score = F.col("review_score").cast("double")
    return reviews.select("review_id", "order_id", score.alias("review_score"),
                          labels.satisfaction(score).alias("satisfaction"))


def product_size_class(products: DataFrame) -> DataFrame:
    """Each product's weight and size class."""
    return products.select("product_id", "product_weight_g",
                           labels.product_size("product_weight_g").alias("product_size"))


def payment_installment_class(summary: DataFrame) -> DataFrame:
    """Each order's largest instalment count and its payment term class."""
    return summary.select(
        "order_id", "payment_installments",
        labels.installment_category("payment_installments").alias("installment_category"))
