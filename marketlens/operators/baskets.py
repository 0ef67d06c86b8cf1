"""What customers buy together, again and next.

Each report first reduces its input to counts whose number is bounded by
products, categories or calendar days, so one very busy customer or product
adds to a count instead of filling a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.stats import top_k_per_group
from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators.reports import CATEGORY


def products_bought_together(items: DataFrame) -> DataFrame:
    """Orders and lift of every pair of products found in one order.

    The lift is the number of orders with both, relative to the number that
    independent purchases would give. Quantities and repeated rows don't count.
    """
    bought = items.select("order_id", "product_id").distinct()
    pairs = (bought.withColumnRenamed("product_id", "product_a")
             .join(bought.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders")))
    sold = bought.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    total = items.agg(F.count_distinct("order_id").alias("total"))
    return (pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("a")), "product_a")
            .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("b")), "product_b")
            .crossJoin(total)
            .select("product_a", "product_b", "orders",
                    (F.col("orders").cast("double") * F.col("total") / (F.col("a") * F.col("b"))).alias("lift")))


def category_reorder_gaps(fact: DataFrame) -> DataFrame:
    """Per category: customers, those who order again, and the median number
    of days from one of their orders to the next.

    Orders are counted per customer and day first, so a customer has at most
    one row per day: all but the first order of a day follow at a gap of 0.
    """
    orders = fact.select(F.col(CATEGORY).alias("category"), "customer_id", "order_id",
                         F.to_date("order_purchase_timestamp").alias("day")).distinct()
    days = orders.groupBy("category", "customer_id", "day").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("category", "customer_id").orderBy("day")
    steps = days.select(
        "category", "n", F.date_diff("day", F.lag("day").over(w)).alias("gap"),
        F.lead("day").over(w).isNotNull().alias("later"))
    first = F.col("gap").isNull()
    gaps = steps.select(
        "category", first.alias("first"), (first & ((F.col("n") > 1) | F.col("later"))).alias("again"),
        F.inline(F.array(F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("times")),
                         F.struct(F.col("gap").alias("days"), F.when(first, 0).otherwise(1).cast("long")
                                  .alias("times")))))
    # A customer's first day gives one row without days, which counts the customer.
    counted = gaps.groupBy("category", "days").agg(
        F.sum("times").alias("times"),
        F.count_if(F.col("first") & F.col("days").isNull()).alias("customers"),
        F.count_if(F.col("again") & F.col("days").isNull()).alias("repeat_customers"))
    return counted.groupBy("category").agg(
        F.sum("customers").alias("customers"), F.sum("repeat_customers").alias("repeat_customers"),
        F.sum("times").alias("gaps"),
        F.percentile("days", F.lit(0.5), F.col("times")).alias("median_days"))


def customer_purchases(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """(customer_id, day, product_id, category): what each known customer
    bought on each day, once; products without a category share one."""
    dated = orders.select("order_id", "customer_id", F.to_date(parse_timestamp("order_purchase_timestamp"))
                          .alias("day")).where("customer_id is not null and day is not null").distinct()
    kinds = products.select("product_id", F.coalesce(F.lower(F.trim("product_category_name")), F.lit(""))
                            .alias("category"))
    return (items.select("order_id", "product_id").distinct().join(dated, "order_id").join(kinds, "product_id")
            .select("customer_id", "day", "product_id", "category").distinct())


def last_categories(purchases: DataFrame) -> DataFrame:
    """(customer_id, category) of each customer's last day of purchases; the
    first category by name where there are several."""
    return purchases.groupBy("customer_id").agg(
        F.min_by("category", F.struct((-F.unix_date("day")).alias("latest"), "category")).alias("category"))


def next_products(purchases: DataFrame, k: int = 10, prior: float = 50.0) -> DataFrame:
    """(category, rank, product_id, score): the ``k`` products most likely to
    be bought next after a purchase in each category.

    The score is the share of a product among the purchases that followed one
    in the category, drawn towards its share of all purchases as if ``prior``
    purchases of the average kind had been seen. A product that never followed
    scores by its popularity alone, so only the ``k`` most popular of those
    can be among the best.
    """
    days = purchases.groupBy("customer_id", "day").agg(F.min("category").alias("category"))
    w = Window.partitionBy("customer_id").orderBy("day")
    before = days.select("customer_id", "day", F.lag("category").over(w).alias("after")).where("after is not null")
    followed = (purchases.join(before, ["customer_id", "day"])
                .groupBy("after", "product_id").agg(F.count(F.lit(1)).alias("n")))
    seen = followed.groupBy("after").agg(F.sum("n").alias("seen"))
    total = purchases.agg(F.count(F.lit(1)).alias("total"))
    share = (purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("sold")).crossJoin(total)
             .select("product_id", (F.col("sold") / F.col("total")).alias("share")))
    popular = share.orderBy(F.desc("share"), "product_id").limit(k).select("product_id")
    categories = purchases.select(F.col("category").alias("after")).distinct()
    candidates = (followed.unionByName(categories.crossJoin(popular).withColumn("n", F.lit(0).cast("long")))
                  .groupBy("after", "product_id").agg(F.sum("n").alias("n")))
    scored = (candidates.join(share, "product_id").join(seen, "after", "left").select(
        F.col("after").alias("category"), "product_id",
        ((F.col("n") + prior * F.col("share")) / (F.coalesce("seen", F.lit(0)) + prior)).alias("score")))
    return top_k_per_group(scored, ["category"], [F.desc("score"), F.asc("product_id")], k,
                           split_on="product_id").select("category", "rank", "product_id", "score")


def product_recommendations(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """(customer_id, rank, product_id, score): for every customer with a dated
    purchase, the ``k`` products most likely to be bought next."""
    purchases = customer_purchases(orders, items, products)
    return last_categories(purchases).join(next_products(purchases, k), "category").select(
        "customer_id", "rank", "product_id", "score")
