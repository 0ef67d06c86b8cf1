"""Business reports over the final sales table.

Every report is a grouped aggregate with a partial (map-side) step, so a hot
key only adds rows to a pre-aggregated buffer. Distinct counts are planned by
Spark as a two-level aggregate keyed first by (group, id). Means of money are
exact decimal sums divided as doubles, which keeps them independent of how
the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import formatting as fmt
from marketlens.functions.labels import PRICE_BANDS
from marketlens.functions.stats import most_frequent_value

CATEGORY = "product_category_name_english"


def total_of(col: str) -> Column:
    """Sum of non-NULL values, 0 when there are none (exact for decimals)."""
    return F.coalesce(F.sum(col), F.lit(0))


def mean(col: str | Column) -> Column:
    """Mean of non-NULL values as a double; NULL when there are none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_divide(F.sum(c).cast("double"), F.count(c))


def category_summary(fact: DataFrame) -> DataFrame:
    """Rows, revenue and mean score per category, highest revenue first."""
    return (fact.where(F.col(CATEGORY).isNotNull())
            .groupBy(F.col(CATEGORY).alias("category"))
            .agg(F.count("order_id").alias("order_count"),
                 total_of("revenue").alias("total_revenue"),
                 F.avg("review_score").alias("avg_rating"))
            .orderBy(F.desc("total_revenue"), F.asc("category")))


def monthly_trend(fact: DataFrame) -> DataFrame:
    """Distinct orders, revenue and mean score per purchase year and month."""
    return (fact.where(F.col("order_year").isNotNull())
            .groupBy(F.col("order_year").alias("year"), F.col("order_month").alias("month"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 total_of("revenue").alias("revenue"),
                 F.avg("review_score").alias("avg_rating"))
            .orderBy("year", "month"))


def revenue_totals(fact: DataFrame) -> DataFrame:
    """Total revenue, mean revenue per row and mean review score."""
    return fact.agg(total_of("revenue").alias("total_revenue"),
                    mean("revenue").alias("avg_revenue"),
                    F.avg("review_score").alias("avg_review_score"))


def _category_mode() -> Column:
    return most_frequent_value(CATEGORY)


def _segment_mode(bands) -> Column:
    return most_frequent_value("price_segment", labels=[label for label, _ in bands])


def most_common_values(fact: DataFrame, bands=PRICE_BANDS) -> DataFrame:
    """Most frequent category (ties to the smallest name) and price segment
    (ties to the lower of the ``bands``), in one aggregate."""
    return fact.agg(_category_mode().alias("category"), _segment_mode(bands).alias("price_segment"))


def _chosen_rows(chosen_items: DataFrame) -> DataFrame:
    return chosen_items.agg(F.count(F.lit(1)).alias("chosen_rows"))


def _retention(final_rows: Column) -> Column:
    return F.try_divide(final_rows * F.lit(100.0), F.col("chosen_rows"))


def retention_rate(fact: DataFrame, chosen_items: DataFrame) -> DataFrame:
    """Final rows, chosen item rows and their ratio in percent."""
    final = fact.agg(F.count(F.lit(1)).alias("final_rows"))
    return final.crossJoin(_chosen_rows(chosen_items)).select(
        "final_rows", "chosen_rows", _retention(F.col("final_rows")).alias("retention_pct"))


SUMMARY_METRICS = (
    "Total Orders", "Unique Customers", "Unique Products", "Date Range", "Total Revenue",
    "Average Order Value", "Average Review Score", "Most Popular Category",
    "Most Common Price Segment", "Data Retention Rate",
)


def summary_statistics(fact: DataFrame, chosen_items: DataFrame, bands=PRICE_BANDS) -> DataFrame:
    """Ten formatted headline figures as (Metric, Value) text, in fixed order.

    The counts and sums come from one aggregate. The two modes have their own:
    beside distinct counts, Spark would carry a mode's map for every id.
    """
    figures = fact.agg(
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
        F.min("order_purchase_timestamp").alias("first_ts"),
        F.max("order_purchase_timestamp").alias("last_ts"),
        total_of("revenue").alias("revenue"),
        mean("revenue").alias("avg_revenue"),
        F.avg("review_score").alias("avg_score"),
        F.count(F.lit(1)).alias("final_rows"))
    both = figures.crossJoin(most_common_values(fact, bands)).crossJoin(_chosen_rows(chosen_items))
    values = [
        fmt.grouped_integer("orders"),
        fmt.grouped_integer("customers"),
        fmt.grouped_integer("products"),
        fmt.date_range_text("first_ts", "last_ts"),
        fmt.currency("revenue", grouped=True),
        fmt.currency("avg_revenue", grouped=False),
        fmt.score_of_five("avg_score"),
        F.col("category"),
        F.col("price_segment"),
        fmt.percent(_retention(F.col("final_rows")), 1),
    ]
    rows = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(m).alias("Metric"), v.alias("Value"))
                     for i, (m, v) in enumerate(zip(SUMMARY_METRICS, values))])
    return (both.select(F.inline(rows))
            .orderBy("pos").select("Metric", "Value"))


def category_breakdown(chosen_products: DataFrame, categories) -> DataFrame:
    """Chosen products per chosen category and their share, in list order."""
    counts = (chosen_products.groupBy(F.col("product_category_name_english").alias("category"))
              .agg(F.count(F.lit(1)).alias("products")))
    tot = chosen_products.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(tot)
            .select("category", "products",
                    (F.col("products") * F.lit(100.0) / F.col("_total")).alias("pct"),
                    F.array_position(F.array(*[F.lit(c) for c in categories]),
                                     F.col("category")).alias("_pos"))
            .orderBy("_pos").drop("_pos"))
