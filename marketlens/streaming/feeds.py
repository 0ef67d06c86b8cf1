"""Streams over the shop's feeds, whose rows carry the time of their arrival.

Each query keeps what it needs to know of an item, order or user in a stored
table that a rerun resumes. What counts is decided from the times in the rows,
never from how the feed was cut into batches, so late, repeated and replayed
rows give the same result as a single pass over the whole feed. ``start_*``
starts a stream, ``run_*`` lets it catch up and returns the result, and
``read_*`` gives the result as of now.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.streaming.common import (drop_repeated_rows, read_replaced, read_table_stream, read_upserted,
                                         replacing_writer, run_until_caught_up, upsert_log_writer, use_rocksdb_state)


def _start(spark: SparkSession, rows: DataFrame, checkpoint: str, write, once: bool, mode: str = "update") -> StreamingQuery:
    use_rocksdb_state(spark)
    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")).start()


# Items: their first arrival

ITEM_KEY = ["order_id", "order_item_id"]
FIRST_ARRIVAL = ["arrived_at", "purchased_at", "price", "freight_value"]
ITEM_COLUMNS = [*ITEM_KEY, *FIRST_ARRIVAL, "last_arrived_at"]

WINDOW_DAYS, GRACE_DAYS = 7, 2


def first_arrivals(items: DataFrame) -> DataFrame:
    """Each item with the values of its earliest arrival, and its latest one."""
    first = F.min(F.struct(*FIRST_ARRIVAL))
    return (items.groupBy(*ITEM_KEY).agg(first.alias("first"), F.max("arrived_at").alias("last_arrived_at"))
            .select(*ITEM_KEY, "first.*", "last_arrived_at"))


def missed_windows(items: DataFrame) -> DataFrame:
    """Items that arrived after a window with them had closed, and the first
    and last day whose window they missed."""
    bought, arrived = F.to_date("purchased_at"), F.to_date("arrived_at")
    last = F.least(F.date_add(bought, WINDOW_DAYS - 1), F.date_sub(arrived, GRACE_DAYS + 1))
    return (items.select(*ITEM_KEY, *FIRST_ARRIVAL, bought.alias("first_missed"), last.alias("last_missed"))
            .where("last_missed >= first_missed"))


def start_first_arrivals(spark: SparkSession, path: str, checkpoint: str, sink: str, once: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each item's first arrival in ``sink/items``, and write items that
    miss a window's closing time to ``sink/late`` as they arrive."""
    keep = upsert_log_writer(f"{sink}/items", ITEM_KEY)

    def write(batch: DataFrame, batch_id: int) -> None:
        keep(batch, batch_id)
        stored = batch.sparkSession.read.parquet(f"{sink}/items/batch_id={batch_id}")
        missed_windows(stored).write.mode("overwrite").parquet(f"{sink}/late/batch_id={batch_id}")

    items = read_table_stream(spark, path, "item_arrivals", max_files_per_trigger)
    return _start(spark, first_arrivals(items), checkpoint, write, once)


def read_late_items(spark: SparkSession, sink: str) -> DataFrame:
    """The side table: an item that was delivered again is listed once."""
    return spark.read.parquet(f"{sink}/late").drop("batch_id").distinct()


def read_weekly_sales(spark: SparkSession, sink: str) -> DataFrame:
    """Items and revenue of the seven days up to each day whose window has
    closed, two full days after it; what arrived later is counted apart."""
    items = read_upserted(spark, f"{sink}/items", ITEM_KEY, ITEM_COLUMNS)
    days = (items.groupBy(F.to_date("purchased_at").alias("bought"), F.to_date("arrived_at").alias("arrived"))
            .agg(F.count("*").alias("n"), F.sum(F.col("price") + F.col("freight_value")).alias("revenue"),
                 F.max("last_arrived_at").alias("latest")))
    day, closing = F.explode(F.sequence("bought", F.date_add("bought", WINDOW_DAYS - 1))), F.date_add("day", GRACE_DAYS + 1)
    held = days.select("*", day.alias("day")).withColumn("late", F.col("arrived") >= closing)
    total = lambda value, late: F.coalesce(F.sum(F.when(F.col("late") == late, F.col(value))), F.lit(0))
    clock = days.agg(F.max("latest").alias("clock"))
    return (held.groupBy("day").agg(
        total("n", False).alias("items"), total("revenue", False).cast("decimal(29,2)").alias("revenue"),
        total("n", True).alias("late_items"), total("revenue", True).cast("decimal(29,2)").alias("late_revenue"))
        .join(F.broadcast(clock), closing.cast("timestamp_ntz") <= F.col("clock")).drop("clock"))


def run_weekly_sales(spark: SparkSession, path: str, checkpoint: str, sink: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(start_first_arrivals(spark, path, checkpoint, sink, True, max_files_per_trigger))
    return read_weekly_sales(spark, sink)


# Orders: what their updates said, and when

ORDER_COLUMNS = ["order_id", "placed_at", "placed_arrived_at", "paid_arrived_at", "ended_arrived_at", "last_arrived_at"]


def order_milestones(updates: DataFrame) -> DataFrame:
    """Per order, when its purchase happened and was reported, and when its
    payment and its end (delivered or canceled) were first reported."""
    def reported(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("arrived_at")))

    placed = (F.col("status") == "placed") & F.col("happened_at").isNotNull()
    found = updates.groupBy("order_id").agg(
        F.min(F.when(placed, F.struct("arrived_at", "happened_at"))).alias("placed"),
        reported(F.col("status") == "paid").alias("paid_arrived_at"),
        reported(F.col("status").isin("delivered", "canceled")).alias("ended_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"))
    return found.select("order_id", F.col("placed.happened_at").alias("placed_at"),
                        F.col("placed.arrived_at").alias("placed_arrived_at"), *ORDER_COLUMNS[3:])


def start_order_milestones(spark: SparkSession, path: str, checkpoint: str, sink: str, once: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    updates = read_table_stream(spark, path, "order_updates", max_files_per_trigger)
    return _start(spark, order_milestones(updates), checkpoint, upsert_log_writer(sink, ["order_id"]), once)


def read_overdue_orders(spark: SparkSession, sink: str, days: int = 21) -> DataFrame:
    """One alert for each order whose end was not reported ``days`` after its
    purchase, raised when the feed's clock gets there. A later report does not
    withdraw it, and orders that nothing more is heard of are included."""
    orders = read_upserted(spark, sink, ["order_id"], ORDER_COLUMNS)
    due = F.col("placed_at") + F.make_dt_interval(F.lit(days))
    alerts = orders.select("order_id", due.alias("due_at"), F.greatest(due, "placed_arrived_at").alias("alert_at"),
                           "ended_arrived_at").where("due_at is not null")
    clock = orders.agg(F.max("last_arrived_at").alias("clock"))
    return (alerts.where("ended_arrived_at is null or ended_arrived_at > alert_at")
            .join(F.broadcast(clock), F.col("alert_at") <= F.col("clock")).select("order_id", "due_at", "alert_at"))


def run_overdue_orders(spark: SparkSession, path: str, checkpoint: str, sink: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(start_order_milestones(spark, path, checkpoint, sink, True, max_files_per_trigger))
    return read_overdue_orders(spark, sink)


def read_payment_matches(spark: SparkSession, items_sink: str, orders_sink: str, days: int = 5) -> DataFrame:
    """Items matched with their order's payment notice if both arrived at most
    ``days`` apart. An item or a payment without a match comes out once so much
    time has passed on both feeds; until then it is pending and left out."""
    items = read_upserted(spark, f"{items_sink}/items", ITEM_KEY, ITEM_COLUMNS).select(
        *ITEM_KEY, F.col("arrived_at").alias("item_at"), "last_arrived_at")
    orders = read_upserted(spark, orders_sink, ["order_id"], ORDER_COLUMNS)
    paid = orders.where("paid_arrived_at is not null").select("order_id", F.col("paid_arrived_at").alias("paid_at"))
    wait = F.make_dt_interval(F.lit(days))
    clock = (items.agg(F.max("last_arrived_at").alias("a")).join(F.broadcast(orders.agg(F.max("last_arrived_at").alias("b"))))
             .select(F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), F.least("a", "b")).alias("clock")))

    met = F.col("item_at").between(F.col("paid_at") - wait, F.col("paid_at") + wait)
    pairs = items.join(paid, "order_id", "left").withColumn("met", F.coalesce(met, F.lit(False)))
    seen = pairs.select("order_id", "order_item_id", F.when(F.col("met"), "matched").otherwise("unpaid").alias("state"),
                        "item_at", F.when(F.col("met"), F.col("paid_at")).alias("paid_at"))
    alone = paid.join(pairs.where("met"), "order_id", "left_anti").select(
        "order_id", F.lit(None).cast("int").alias("order_item_id"), F.lit("no_item").alias("state"),
        F.lit(None).cast("timestamp_ntz").alias("item_at"), "paid_at")
    over = (F.col("state") == "matched") | (F.coalesce("item_at", "paid_at") + wait < F.col("clock"))
    return seen.unionByName(alone).join(F.broadcast(clock), over).drop("clock")


def run_payment_matches(spark: SparkSession, items_path: str, updates_path: str, checkpoint: str, sink: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    streams = [start_first_arrivals(spark, items_path, f"{checkpoint}/items", f"{sink}/arrivals", True, max_files_per_trigger),
               start_order_milestones(spark, updates_path, f"{checkpoint}/orders", f"{sink}/orders", True,
                                      max_files_per_trigger)]
    for stream in streams:
        run_until_caught_up(stream)
    return read_payment_matches(spark, f"{sink}/arrivals", f"{sink}/orders")


# Orders: their history

STATUSES = ("placed", "paid", "delivered", "canceled")
HISTORY = "order_id string, step int, status string, valid_from timestamp_ntz, valid_to timestamp_ntz"


def updates_with_reason(updates: DataFrame) -> DataFrame:
    """``updates`` with the ``reason`` why a row can't be used; NULL if it can."""
    known = F.coalesce(F.col("status").isin(*STATUSES), F.lit(False))
    return updates.withColumn("reason", F.when(~known, "unknown status").when(F.col("happened_at").isNull(), "no time"))


def order_history(updates: DataFrame) -> DataFrame:
    """The steps of each order by time; equal times follow the order of ``STATUSES``.
    Updates equal in order, status and time are one."""
    order = Window.partitionBy("order_id").orderBy("valid_from", F.array_position(F.lit(list(STATUSES)), F.col("status")))
    return (updates.select("order_id", "status", F.col("valid_from")).distinct()
            .select("order_id", F.row_number().over(order).alias("step"), "status", "valid_from",
                    F.lead("valid_from").over(order).alias("valid_to")))


def start_order_history(spark: SparkSession, path: str, checkpoint: str, sink: str, once: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge the feed batch by batch into ``sink/history``; rows that can't be
    used go to ``sink/quarantine`` with their reason, repeats kept.

    A merge works out the whole history of the orders it touches, so a late
    update corrects the steps around it and a repeated batch changes nothing.
    """
    keep = replacing_writer(f"{sink}/history", "order_id", HISTORY, lambda new, stored: order_history(
        new.unionByName(stored.select("order_id", "status", "valid_from"))))

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = updates_with_reason(batch)
        rows.where("reason is not null").write.mode("overwrite").parquet(f"{sink}/quarantine/batch_id={batch_id}")
        keep(rows.where("reason is null").select("order_id", "status", F.col("happened_at").alias("valid_from")), batch_id)

    updates = read_table_stream(spark, path, "order_updates", max_files_per_trigger)
    return _start(spark, updates, checkpoint, write, once, "append")


def run_order_history(spark: SparkSession, path: str, checkpoint: str, sink: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(start_order_history(spark, path, checkpoint, sink, True, max_files_per_trigger))
    return read_replaced(spark, f"{sink}/history", "order_id", HISTORY)


# Users: their visits

VISITS = "user_id long, visit_start timestamp_ntz, visit_end timestamp_ntz, events long, purchases long"


def half_hours(events: DataFrame) -> DataFrame:
    """Events summed up by user and clock half-hour. Such a part never spans a
    pause of 30 minutes, and even the busiest user has only 48 a day."""
    half = F.hour("ts") * 2 + (F.minute("ts") >= 30).cast("int")
    return (events.groupBy("user_id", F.to_date("ts").alias("day"), half.alias("half"))
            .agg(F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.count("*").alias("events"),
                 F.count_if(F.col("event_type") == "purchase").alias("purchases")).drop("day", "half"))


def joined_visits(parts: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Parts of visits put together where less than the pause lies between them."""
    before = Window.partitionBy("user_id").orderBy("visit_start", "visit_end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = before.rowsBetween(Window.unboundedPreceding, 0)
    pause = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(pause_minutes))
    begins = F.coalesce(F.col("visit_start") >= F.max("visit_end").over(before) + pause, F.lit(True))
    return (parts.withColumn("begins", begins.cast("int")).withColumn("visit", F.sum("begins").over(so_far))
            .groupBy("user_id", "visit").agg(F.min("visit_start").alias("visit_start"), F.max("visit_end").alias("visit_end"),
                                             F.sum("events").alias("events"), F.sum("purchases").alias("purchases"))
            .drop("visit"))


def start_shop_visits(spark: SparkSession, path: str, checkpoint: str, sink: str, once: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep each user's visits current as events arrive, however late: an event
    between two visits can join them, and then one visit replaces both."""
    events = read_table_stream(spark, path, "events", max_files_per_trigger)
    known = drop_repeated_rows(events.where("user_id is not null and ts is not null"))
    write = replacing_writer(sink, "user_id", VISITS, lambda new, stored: joined_visits(half_hours(new).unionByName(stored)))
    return _start(spark, known, checkpoint, write, once, "append")


def run_shop_visits(spark: SparkSession, path: str, checkpoint: str, sink: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    run_until_caught_up(start_shop_visits(spark, path, checkpoint, sink, True, max_files_per_trigger))
    return read_replaced(spark, sink, "user_id", VISITS)
