"""Declared schemas of the seven raw marketplace tables.

Columns are matched by name. A table may carry more columns; they are ignored.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _D = T.StringType(), T.IntegerType(), T.DoubleType()
_M = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_status", _S),
        ("order_purchase_timestamp", _S), ("order_delivered_customer_date", _S)),
    "order_items": _schema(
        ("order_id", _S), ("order_item_id", _I), ("product_id", _S), ("seller_id", _S),
        ("shipping_limit_date", _S), ("price", _M), ("freight_value", _M)),
    "order_payments": _schema(
        ("order_id", _S), ("payment_sequential", _I), ("payment_type", _S),
        ("payment_installments", _I), ("payment_value", _M)),
    "order_reviews": _schema(
        ("review_id", _S), ("order_id", _S), ("review_score", _I),
        ("review_comment_message", _S), ("review_creation_date", _S)),
    "buyers": _schema(
        ("customer_id", _S), ("customer_zip_code_prefix", _S), ("customer_city", _S),
        ("customer_state", _S)),
    "products": _schema(
        ("product_id", _S), ("product_category_name", _S), ("product_weight_g", _D),
        ("product_length_cm", _D), ("product_height_cm", _D), ("product_width_cm", _D)),
    "category_translation": _schema(
        ("product_category_name", _S), ("product_category_name_english", _S)),
}

TABLES = tuple(SCHEMAS)

# Feeds that arrive row by row, with real timestamps without time zone.
_T, _L = T.TimestampNTZType(), T.LongType()
FEEDS: dict[str, T.StructType] = {
    "item_arrivals": _schema(
        ("order_id", _S), ("order_item_id", _I), ("price", _M), ("freight_value", _M),
        ("purchased_at", _T), ("arrived_at", _T)),
    "order_updates": _schema(("order_id", _S), ("status", _S), ("happened_at", _T), ("arrived_at", _T)),
    "events": _schema(
        ("event_id", _L), ("ts", _T), ("user_id", _L), ("event_type", _S), ("value", _D), ("props", _S)),
}

# Natural key of each table: the columns that should name one distinct row.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "buyers": ("customer_id",),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
}

ITEM_COLUMNS = tuple(SCHEMAS["order_items"].fieldNames())
