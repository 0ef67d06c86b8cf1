"""What was known, or under way, at the time of each event of a key.

Both questions are running totals over a key's events in order of time. A busy
key is not one sorted group: totals are first summed per day, carried over from
the days before, and only the events within a day are taken in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.timestamps import parse_timestamp, whole_days_between
from marketlens.operators.features import distinct_order_times


def totals_so_far(events: DataFrame, key: str, time: str, sums: list[str], latest: tuple[str, ...] = ()) -> DataFrame:
    """``events`` with each of ``sums`` replaced by its sum, and each of
    ``latest`` by its maximum, over all events of the same key up to the event's
    own time, those at that very time included. Keys and times are not null."""
    merge = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(latest, F.max)}
    rows = events.withColumn("_day", F.to_date(time))
    days = rows.groupBy(key, "_day").agg(*(f(c).alias(f"_{c}") for c, f in merge.items()))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", *(f(f"_{c}").over(earlier).alias(f"_{c}") for c, f in merge.items()))
    same_day = Window.partitionBy(key, "_day").orderBy(time)
    so_far = {c: F.coalesce(F.sum(c).over(same_day), F.lit(0)) + F.coalesce(f"_{c}", F.lit(0)) for c in sums}
    so_far |= {c: F.greatest(F.max(c).over(same_day), f"_{c}") for c in latest}
    return rows.join(carried, [key, "_day"]).select(*(so_far[c].alias(c) if c in merge else F.col(c) for c in events.columns))


def seller_orders(items: DataFrame, orders: DataFrame) -> DataFrame:
    """(order_id, seller_id, purchase_ts, delivered_ts) of every seller in every order."""
    return items.select("seller_id", "order_id").distinct().join(distinct_order_times(orders), "order_id")


def seller_rating_at_purchase(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller and order, the seller's reviews up to the purchase: their
    number, mean score and latest time. Later reviews change nothing."""
    scored = (reviews.dropDuplicates().where(F.col("review_score").isNotNull())
              .select("order_id", parse_timestamp("review_creation_date").alias("time"), "review_score"))
    ratings = (items.select("seller_id", "order_id").distinct().join(scored, "order_id").where("time is not null")
               .groupBy("seller_id", "time").agg(F.count("*").alias("reviews"), F.sum("review_score").alias("score"))
               .select("seller_id", F.lit(None).cast("string").alias("order_id"), "time", "reviews", "score",
                       F.col("time").alias("last_review_at")))
    purchases = seller_orders(items, orders).where("purchase_ts is not null").select(
        "seller_id", "order_id", F.col("purchase_ts").alias("time"), F.lit(0).cast("long").alias("reviews"),
        F.lit(0).cast("long").alias("score"), F.lit(None).cast("timestamp_ntz").alias("last_review_at"))
    known = totals_so_far(ratings.unionByName(purchases), "seller_id", "time", ["reviews", "score"], ("last_review_at",))
    return known.where("order_id is not null").select(
        "seller_id", "order_id", "reviews", F.try_divide(F.col("score").cast("double"), "reviews").alias("rating"),
        "last_review_at")


def seller_backlog(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller and delivered order, how many other orders of the seller were
    under way when it was bought: bought by then and not yet delivered."""
    sold = seller_orders(items, orders).where("delivered_ts > purchase_ts")
    bought = sold.select("seller_id", "order_id", F.col("purchase_ts").alias("time"), F.lit(1).cast("long").alias("under_way"),
                         whole_days_between("purchase_ts", "delivered_ts").alias("delivery_days"))
    ended = (sold.groupBy("seller_id", F.col("delivered_ts").alias("time")).agg((-F.count("*")).alias("under_way"))
             .select("seller_id", F.lit(None).cast("string").alias("order_id"), "time", "under_way",
                     F.lit(None).cast("int").alias("delivery_days")))
    return (totals_so_far(bought.unionByName(ended), "seller_id", "time", ["under_way"]).where("order_id is not null")
            .select("seller_id", "order_id", (F.col("under_way") - 1).alias("open_orders"), "delivery_days"))
