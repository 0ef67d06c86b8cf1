"""Analytical reports over the final sales table and the raw tables.

Grouped figures use partial aggregation before the shuffle. Rankings (top
products per category, top sellers) aggregate first, so the window sees one
row per (category, product) or per seller, never raw rows; the per-category
ranking is split by a hash of the product so no task ranks a whole large
category, and the seller ranking keeps the top rows of each partition before
the final global ranking.
Month-over-month and running figures work on the monthly table, which is
bounded by the calendar (one row per month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.stats import exact_percentiles, top_k_per_group
from marketlens.operators.reports import CATEGORY, mean, total_of


def category_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Rows, distinct orders and revenue per category and purchase month."""
    return (fact.where(F.col(CATEGORY).isNotNull() & F.col("order_year").isNotNull())
            .groupBy(F.col(CATEGORY).alias("category"), F.col("order_year").alias("year"),
                     F.col("order_month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
                 total_of("revenue").alias("revenue")))


def state_revenue(fact: DataFrame) -> DataFrame:
    """Rows, distinct orders and customers, revenue and mean rating per state."""
    return fact.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"), total_of("revenue").alias("revenue"),
        F.avg("review_score").alias("avg_rating"))


def delivery_performance_by_state(fact: DataFrame, slow_days: int = 21) -> DataFrame:
    """Mean delivery days and slow share per state, each order counted once."""
    per_order = fact.select("order_id", "customer_state", "delivery_days").distinct()
    d = F.col("delivery_days")
    return per_order.groupBy("customer_state").agg(
        F.count(d).alias("orders"),
        mean(d).alias("avg_delivery_days"),
        F.try_divide(F.count_if(d > slow_days).cast("double"), F.count(d)).alias("slow_share"),
        F.count_if(d.isNull()).alias("unknown_orders"))


def satisfaction_by_delivery(fact: DataFrame, low_score: float = 2) -> DataFrame:
    """Mean review score and low-score share per delivery speed class."""
    s = F.col("review_score")
    return fact.groupBy("delivery_category").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(s).alias("avg_review_score"),
        F.try_divide(F.count_if(s <= low_score).cast("double"), F.count(s)).alias("low_share"))


def price_segment_mix(fact: DataFrame) -> DataFrame:
    """Rows and revenue per (category, price segment) and the segment's share
    of its category's revenue. The category total is a window over the small
    aggregated table."""
    per = fact.groupBy(F.col(CATEGORY).alias("category"), "price_segment").agg(
        F.count(F.lit(1)).alias("rows"), total_of("revenue").alias("revenue"))
    cat_total = F.sum("revenue").over(Window.partitionBy("category"))
    return per.select("category", "price_segment", "rows", "revenue",
                      F.when(cat_total != 0, F.col("revenue").cast("double")
                             / cat_total.cast("double")).alias("revenue_share"))


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Rows, distinct orders, value and mean instalments per payment type."""
    return payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum("payment_value"), F.lit(0).cast("decimal(28,2)")).alias("total_value"),
        F.avg("payment_installments").alias("avg_installments"))


def seasonal_revenue(fact: DataFrame) -> DataFrame:
    """Rows, distinct orders and revenue per purchase season."""
    return (fact.where(F.col("order_year").isNotNull())
            .groupBy("season", "vn_season")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
                 total_of("revenue").alias("revenue")))


def weekday_sales(fact: DataFrame) -> DataFrame:
    """Rows, distinct orders, revenue and mean revenue per purchase weekday."""
    return (fact.where(F.col("order_dayofweek").isNotNull())
            .groupBy("order_dayofweek", "is_weekend")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
                 total_of("revenue").alias("revenue"), mean("revenue").alias("avg_revenue")))


def top_products_by_category(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest revenue in each category."""
    per = (fact.where(F.col(CATEGORY).isNotNull())
           .groupBy(F.col(CATEGORY).alias("category"), "product_id")
           .agg(total_of("revenue").alias("revenue"), F.count(F.lit(1)).alias("rows")))
    ranked = top_k_per_group(per, ["category"], [F.desc("revenue"), F.asc("product_id")], k,
                             split_on="product_id")
    return ranked.select("category", "rank", "product_id", "revenue", "rows")


def top_sellers(fact: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sellers with the highest revenue.

    Sellers are aggregated first (partial aggregation absorbs the hot seller);
    the global ranking then runs over one row per seller through a top-k sort,
    which keeps only ``k`` rows per partition before the single final merge.
    """
    per = fact.groupBy("seller_id").agg(total_of("revenue").alias("revenue"),
                                        F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct("order_id").alias("orders"))
    top = per.orderBy(F.desc("revenue"), F.asc("seller_id")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("seller_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "seller_id", "revenue",
                      "rows", "orders")


def order_level_value(fact: DataFrame) -> DataFrame:
    """Rows, distinct items and revenue of each order."""
    return fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_distinct("order_item_id").alias("items"),
                                        total_of("revenue").alias("revenue"))


def customer_rfm(fact: DataFrame) -> DataFrame:
    """Recency (days to the last purchase date of all data), frequency
    (distinct orders) and monetary value (revenue) of each customer."""
    per = fact.groupBy("customer_id").agg(
        F.max(F.to_date("order_purchase_timestamp")).alias("_last"),
        F.count_distinct("order_id").alias("frequency"),
        total_of("revenue").alias("monetary"))
    latest = fact.agg(F.max(F.to_date("order_purchase_timestamp")).alias("_latest"))
    return per.crossJoin(latest).select(
        "customer_id", F.date_diff("_latest", "_last").cast("int").alias("recency_days"),
        "frequency", "monetary")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per first-purchase cohort month and month offset."""
    months = (fact.where(F.col("customer_id").isNotNull()
                         & F.col("order_purchase_timestamp").isNotNull())
              .select("customer_id",
                      F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
              .distinct())
    first = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (months.join(first, "customer_id")
              .withColumn("months_since",
                          F.months_between("month", "cohort_month").cast("int"))
              .groupBy("cohort_month", "months_since")
              .agg(F.count(F.lit(1)).alias("active")))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active", "cohort_size")


def _month_index(year: str = "year", month: str = "month"):
    return F.col(year) * 12 + F.col(month)


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Revenue with the previous calendar month's revenue and the change in
    percent; gaps in the calendar are not bridged."""
    prev = monthly.select((_month_index() + 1).alias("_idx"),
                          F.col("revenue").alias("prev_revenue"))
    cur = monthly.select("year", "month", "revenue", _month_index().alias("_idx"))
    joined = cur.join(prev, "_idx", "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")).cast("double") * F.lit(100.0)
                    / F.col("prev_revenue").cast("double"))
    return joined.select("year", "month", "revenue", "prev_revenue",
                         growth.alias("growth_pct")).orderBy("year", "month")


def running_revenue(monthly: DataFrame) -> DataFrame:
    """Monthly revenue and its running total from the first month on."""
    w = (Window.orderBy("year", "month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select("year", "month", "revenue",
                          F.sum("revenue").over(w).alias("cumulative_revenue"))


def category_price_stats(distinct_items: DataFrame, translated: DataFrame) -> DataFrame:
    """Exact minimum, median and maximum item price per translated category."""
    items = distinct_items.where(F.col("price").isNotNull()).select("product_id", "price")
    cats = translated.where(F.col("product_category_name_english").isNotNull()).select(
        "product_id", F.col("product_category_name_english").alias("category"))
    priced = items.join(cats, "product_id", "inner")
    basic = priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("items"),
        F.min(F.col("price").cast("double")).alias("min_price"),
        F.max(F.col("price").cast("double")).alias("max_price"))
    med = exact_percentiles(priced, "price", [0.5], ["median_price"], group_by=["category"])
    return basic.join(med, "category").select("category", "items", "min_price",
                                              "median_price", "max_price")


def season_segment_revenue(fact: DataFrame) -> DataFrame:
    """Rows and revenue per purchase season and price segment."""
    return fact.groupBy("season", "price_segment").agg(
        F.count(F.lit(1)).alias("rows"), total_of("revenue").cast("decimal(29,2)").alias("revenue"))


def seller_scorecard(fact: DataFrame, slow_days: int = 21) -> DataFrame:
    """Per seller: rows, distinct orders, revenue, mean rating over rows, and
    mean delivery days and slow share over the seller's distinct orders.

    Row figures are one partially aggregated grouping; delivery figures
    count each (seller, order) once, as delivery time belongs to the order.
    """
    rows = fact.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders"),
        total_of("revenue").alias("revenue"), F.avg("review_score").alias("avg_rating"))
    d = F.col("delivery_days")
    per_order = fact.select("seller_id", "order_id", "delivery_days").distinct()
    delivery = per_order.groupBy("seller_id").agg(
        mean(d).alias("avg_delivery_days"),
        F.try_divide(F.count_if(d > slow_days).cast("double"), F.count(d)).alias("slow_share"))
    return rows.join(delivery, "seller_id", "left").select(
        "seller_id", "rows", "orders", "revenue", "avg_rating", "avg_delivery_days", "slow_share")


def freight_share_by_state(fact: DataFrame) -> DataFrame:
    """Per customer state: rows, price and freight totals, freight's share of
    price plus freight, and mean freight per row (NULL state is one group).

    Sums are exact decimals, divided as doubles at the end, so the figures do
    not depend on how rows are partitioned."""
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    agg = fact.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("price_total"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).alias("freight_total"),
        mean("freight_value").alias("avg_freight"),
        F.sum(F.when(both, F.col("freight_value"))).alias("_f"),
        F.sum(F.when(both, F.col("price") + F.col("freight_value"))).alias("_pf"))
    share = F.when(F.col("_pf") != 0, F.col("_f").cast("double") / F.col("_pf").cast("double"))
    return agg.select("customer_state", "rows", "price_total", "freight_total",
                      share.alias("freight_share"), "avg_freight")


def sales_subtotals(fact: DataFrame) -> DataFrame:
    """Orders, customers and revenue by category, state and month, with the
    subtotals of every combination of them.

    ``level`` names the dimensions that a row is grouped by, which tells a
    missing state in the data from a subtotal over all states. Distinct orders
    and customers are counted anew on every level.
    """
    levels = {"category": "product_category_name_english", "state": "customer_state",
              "month": F.trunc("order_purchase_timestamp", "month")}
    # Rows of one order and group are summed up before the eight levels are formed.
    orders = (fact.groupBy(*(F.col(c).alias(n) if isinstance(c, str) else c.alias(n) for n, c in levels.items()),
                           "order_id", "customer_id").agg(F.sum("revenue").alias("revenue")))
    level = F.concat_ws("+", *(F.when(F.grouping(n) == 0, F.lit(n)) for n in levels))
    found = orders.cube(*levels).agg(
        F.when(level == "", "total").otherwise(level).alias("level"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(29,2)").alias("revenue"))
    return found.select(
        "level", *levels, "orders", "customers", "revenue",
        F.try_divide(F.col("revenue").cast("double"), "orders").alias("avg_order_value"))
