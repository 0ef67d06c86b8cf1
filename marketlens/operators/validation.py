"""Rule-based validation of raw orders with a quarantine for broken rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp

# Order statuses the marketplace exports (exact spelling).
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing",
                  "created", "approved")


def order_rule_violation(statuses: Sequence[str] = ORDER_STATUSES):
    """Name of the first rule an order row breaks, or NULL when it breaks none."""
    purchase = parse_timestamp("order_purchase_timestamp")
    delivered = parse_timestamp("order_delivered_customer_date")
    status_ok = F.coalesce(F.col("order_status").isin(*statuses), F.lit(False))
    return (F.when(F.col("customer_id").isNull(), F.lit("null_customer"))
            .when(~status_ok, F.lit("bad_status"))
            .when(purchase.isNull(), F.lit("bad_purchase_time"))
            .when(F.col("order_delivered_customer_date").isNotNull() & delivered.isNull(),
                  F.lit("bad_delivery_time"))
            .when(delivered < purchase, F.lit("delivered_before_purchase")))


def split_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, broken rows with their reason); repeats kept on both sides."""
    tagged = orders.withColumn("reason", order_rule_violation())
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    broken = tagged.where(F.col("reason").isNotNull())
    return valid, broken


def write_split(orders: DataFrame, valid_path: str, quarantine_path: str) -> None:
    """Write valid orders and quarantined rows (with reason) as Parquet tables.

    Both outputs come from one tagged scan; each write overwrites its folder,
    so a rerun after a stop replaces partial output.
    """
    valid, broken = split_orders(orders)
    valid.write.mode("overwrite").parquet(valid_path)
    broken.write.mode("overwrite").parquet(quarantine_path)
