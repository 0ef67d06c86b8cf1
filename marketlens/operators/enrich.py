"""Building the joined sales table: category translation, selection and lookups.

Join strategy. The translation table is a fixed lookup of category names (it
does not grow with the data), so it is broadcast. Every other join is left to
the planner with adaptive execution on: it broadcasts a side only when its
measured size is under the threshold, uses a sort-merge join beyond it, and
splits partitions of hot keys (one product holds a tenth of all items). The
order-keyed lookups (orders, reviews, payment summary) are joined one after
another on ``order_id`` so the item side is shuffled by that key only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_CONFIG, CleaningConfig
from marketlens.sources.schemas import ITEM_COLUMNS

PRODUCT_COLUMNS = ("product_category_name_english", "product_weight_g", "product_length_cm",
                   "product_height_cm", "product_width_cm")
ORDER_COLUMNS = ("customer_id", "order_status", "order_purchase_timestamp",
                 "order_delivered_customer_date")
BUYER_COLUMNS = ("customer_city", "customer_state", "customer_zip_code_prefix")
REVIEW_COLUMNS = ("review_score", "review_comment_message")
PAYMENT_COLUMNS = ("payment_value", "payment_installments", "payment_type")
FACT_COLUMNS = (*ITEM_COLUMNS, *PRODUCT_COLUMNS, *ORDER_COLUMNS, *BUYER_COLUMNS,
                *REVIEW_COLUMNS, *PAYMENT_COLUMNS)


def key_join(left: DataFrame, right: DataFrame, key: str, how: str = "left",
             null_safe: bool = False) -> DataFrame:
    """Equi-join on one key column present on both sides, keeping it once.

    By default NULL keys match nothing; ``null_safe`` matches NULL to NULL.
    """
    if not null_safe:
        return left.join(right, on=key, how=how)
    r = right.withColumnRenamed(key, "_rkey")
    joined = left.join(r, left[key].eqNullSafe(r["_rkey"]), how)
    return joined.drop("_rkey")


def translate_categories(products: DataFrame, translation: DataFrame,
                         null_safe: bool = False) -> DataFrame:
    """Give every product its English category, falling back to the original.

    The original name must equal a translation key exactly (case and spaces
    matter); without a match the original name is kept unchanged, so the
    English name is NULL only when the original is NULL.
    """
    lookup = F.broadcast(translation.select(
        "product_category_name", F.col("product_category_name_english").alias("_english")))
    joined = key_join(products, lookup, "product_category_name", "left", null_safe)
    english = F.coalesce(F.col("_english"), F.col("product_category_name"))
    return joined.withColumn("product_category_name_english", english).drop("_english")


def translated_products(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Product id, original category and English category of every product."""
    return translate_categories(products, translation).select(
        "product_id", "product_category_name", "product_category_name_english")


def filter_categories(translated: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Keep products whose English category equals a chosen name exactly."""
    return translated.where(F.col("product_category_name_english").isin(*categories))


def chosen_items(items: DataFrame, chosen_products: DataFrame) -> DataFrame:
    """Items whose product is chosen, as stored; a semi join never multiplies rows."""
    return items.join(chosen_products.select("product_id"), on="product_id",
                      how="left_semi").select(*ITEM_COLUMNS)


def payment_summary_aggregates(default_type: str = "credit_card") -> list:
    """The per-order payment figures as aggregate expressions (shared by the
    batch summary and the streaming one)."""
    mode = F.mode("payment_type", deterministic=True)
    return [
        F.coalesce(F.sum("payment_value"), F.lit(0).cast("decimal(28,2)")).alias("payment_value"),
        F.max("payment_installments").alias("payment_installments"),
        F.coalesce(mode, F.lit(default_type)).alias("payment_type"),
    ]


def payment_summary(payments: DataFrame, default_type: str = "credit_card") -> DataFrame:
    """Per order: total value (0.00 when all are NULL), most instalments, and
    the most frequent type (ties to the smallest, ``default_type`` when none).

    Rows are taken as stored, so an exact repeat counts twice. One grouped
    aggregate with a partial (map-side) step; the type mode keeps a small map
    of payment types per order.
    """
    p = payments.where(F.col("order_id").isNotNull())
    return p.groupBy("order_id").agg(*payment_summary_aggregates(default_type))


def build_sales_fact(items: DataFrame, products: DataFrame, orders: DataFrame, buyers: DataFrame,
                     reviews: DataFrame, payments: DataFrame, translation: DataFrame,
                     config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """The 24-column sales table: chosen items with product, order, buyer,
    review and payment-summary data, each a left join on equal keys.

    Every match multiplies the row (an order with two reviews doubles its
    items); no match gives NULLs; nothing is parsed, cleaned or filled.
    Products are unique by id, so the semi join of the chosen items and the
    product lookup are one join against the chosen products.
    """
    ns = config.null_safe_joins
    chosen = filter_categories(translate_categories(products, translation, ns), config.categories)
    product_side = chosen.select("product_id", *PRODUCT_COLUMNS)
    # Buyers join the order rows (before items multiply them), so every join on
    # the item side after the product lookup is keyed by order_id: the item rows
    # are shuffled by order_id once, and the full-row de-duplication downstream
    # reuses that partitioning instead of shuffling again.
    order_side = key_join(orders.select("order_id", *ORDER_COLUMNS),
                          buyers.select("customer_id", *BUYER_COLUMNS), "customer_id", "left", ns)
    fact = key_join(items.select(*ITEM_COLUMNS), product_side, "product_id", "inner", ns)
    fact = key_join(fact, order_side, "order_id", "left", ns)
    fact = key_join(fact, reviews.select("order_id", *REVIEW_COLUMNS), "order_id", "left", ns)
    fact = key_join(fact, payment_summary(payments, config.payment_type_default),
                    "order_id", "left", ns)
    return fact.select(*FACT_COLUMNS)

