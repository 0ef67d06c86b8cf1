"""The four streaming queries, each runnable to completion and restartable.

``start_*`` functions build and start a query against a source path, a
checkpoint folder and a sink; ``run_*`` runs one with an ``availableNow``
trigger (process what has arrived, then stop) and returns the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.timestamps import parse_date, parse_timestamp
from marketlens.operators.enrich import payment_summary_aggregates
from marketlens.sources.schemas import SCHEMAS
from marketlens.streaming.common import (drop_repeated_rows, overwrite_each_batch,
                                         read_table_stream,
                                         read_upserted, run_until_caught_up, upsert_log_writer,
                                         use_rocksdb_state)

ITEM_COLUMNS = SCHEMAS["order_items"].fieldNames()
PAYMENT_COLUMNS = ["order_id", "payment_value", "payment_installments", "payment_type"]


def _trigger(writer, once: bool):
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


# Distinct items

def start_item_dedup(spark: SparkSession, items_path: str, checkpoint: str, sink: str,
                     once: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each distinct item row (all seven columns) to ``sink`` once.

    Without a watermark the de-duplication state keeps a digest of every
    distinct row, so a repeat is dropped however late it arrives; the file
    sink's commit log makes the appends exactly-once across restarts.
    """
    use_rocksdb_state(spark)
    items = read_table_stream(spark, items_path, "order_items", max_files_per_trigger)
    distinct = drop_repeated_rows(items)
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _trigger(writer, once).start()


def run_item_dedup(spark: SparkSession, items_path: str, checkpoint: str, sink: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(start_item_dedup(spark, items_path, checkpoint, sink, True,
                                         max_files_per_trigger))
    return spark.read.parquet(sink).select(*ITEM_COLUMNS)


# Daily revenue of delivered orders

def delivered_orders(orders: DataFrame, status: str = "delivered") -> DataFrame:
    """One row per delivered order with a valid purchase time (static side)."""
    ts = parse_timestamp("order_purchase_timestamp")
    return (orders.where((F.col("order_status") == F.lit(status)) & ts.isNotNull())
            .select("order_id", F.to_date(ts).alias("day")).dropDuplicates(["order_id"]))


ORDER_REVENUE_COLUMNS = ["order_id", "items", "revenue"]


def start_order_revenue(spark: SparkSession, items_path: str, checkpoint: str, sink: str,
                        once: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the item count and revenue of every order current as items arrive.

    Items are de-duplicated (state keeps a digest per distinct row). Orders are
    not looked at here, so an item counts whenever its order arrives or is
    delivered: ``read_daily_revenue`` joins the orders as they are then.
    """
    use_rocksdb_state(spark)
    items = read_table_stream(spark, items_path, "order_items", max_files_per_trigger)
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    agg = drop_repeated_rows(items).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.when(both, F.col("price") + F.col("freight_value"))).alias("revenue"))
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_log_writer(sink, ["order_id"])))
    return _trigger(writer, once).start()


def read_daily_revenue(spark: SparkSession, sink: str, orders: DataFrame) -> DataFrame:
    """Items and revenue per purchase day of the orders delivered by now."""
    per_order = read_upserted(spark, sink, ["order_id"], ORDER_REVENUE_COLUMNS)
    revenue = F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(29,2)")
    return (per_order.join(delivered_orders(orders), "order_id").groupBy("day")
            .agg(F.sum("items").alias("items"), revenue.alias("revenue")))


def run_daily_revenue(spark: SparkSession, items_path: str, orders: DataFrame, checkpoint: str,
                      sink: str, max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(start_order_revenue(spark, items_path, checkpoint, sink, True,
                                            max_files_per_trigger))
    return read_daily_revenue(spark, sink, orders)


# Daily review scores

def review_day_scores(distinct_reviews: DataFrame, low_score: int = 2) -> DataFrame:
    """Reviews, mean score and low-score share per creation day."""
    s = F.col("review_score")
    return (distinct_reviews.withColumn("day", parse_date("review_creation_date"))
            .where(F.col("day").isNotNull())
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("reviews"),
                 F.sum(s).alias("_score_sum"), F.count(s).alias("_scored"),
                 F.count_if(s <= low_score).alias("_low")))


def finish_review_day_scores(partial: DataFrame) -> DataFrame:
    return partial.select(
        "day", "reviews",
        F.try_divide(F.col("_score_sum").cast("double"), F.col("_scored")).alias("avg_score"),
        F.try_divide(F.col("_low").cast("double"), F.col("_scored")).alias("low_share"))


def start_review_scores(spark: SparkSession, reviews_path: str, checkpoint: str, sink: str,
                        once: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-day review figures current; exact repeats count once."""
    use_rocksdb_state(spark)
    reviews = read_table_stream(spark, reviews_path, "order_reviews", max_files_per_trigger)
    agg = review_day_scores(drop_repeated_rows(reviews))
    writer = (agg.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(overwrite_each_batch(sink)))
    return _trigger(writer, once).start()


def run_review_scores(spark: SparkSession, reviews_path: str, checkpoint: str, sink: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(start_review_scores(spark, reviews_path, checkpoint, sink, True,
                                            max_files_per_trigger))
    return finish_review_day_scores(spark.read.parquet(sink))


# Per-order payment totals

def start_payment_totals(spark: SparkSession, payments_path: str, checkpoint: str, sink: str,
                         once: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each order's payment summary current (update mode, upserted by order)."""
    use_rocksdb_state(spark)
    payments = read_table_stream(spark, payments_path, "order_payments", max_files_per_trigger)
    p = payments.where(F.col("order_id").isNotNull())
    agg = p.groupBy("order_id").agg(*payment_summary_aggregates())
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(upsert_log_writer(sink, ["order_id"])))
    return _trigger(writer, once).start()


def run_payment_totals(spark: SparkSession, payments_path: str, checkpoint: str, sink: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(start_payment_totals(spark, payments_path, checkpoint, sink, True,
                                             max_files_per_trigger))
    return read_upserted(spark, sink, ["order_id"], PAYMENT_COLUMNS)

