"""Approximate statistics with stated error bounds.

These use mergeable sketches: each task builds a bounded-size sketch
(a quantile summary or a HyperLogLog++ register set) and only the sketches are
shuffled, so the cost of the final merge does not grow with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile summary accuracy: the rank error is at most n / accuracy.
DEFAULT_ACCURACY = 10_000
# HyperLogLog++ relative standard deviation.
DEFAULT_RSD = 0.01


def approx_price_percentiles(df: DataFrame, col: str = "price", low: float = 0.01,
                             high: float = 0.99, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Prices of the input at ranks within n / accuracy of p n, for both ends."""
    v = F.col(col).cast("double")
    p = F.percentile_approx(v, [low, high], accuracy)
    return df.agg(p.alias("_p")).select(F.col("_p")[0].alias("p01"), F.col("_p")[1].alias("p99"))


def approx_distinct_counts(fact: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct customers, products and orders (about ``rsd`` relative error)."""
    return fact.agg(F.approx_count_distinct("customer_id", rsd).alias("customers"),
                    F.approx_count_distinct("product_id", rsd).alias("products"),
                    F.approx_count_distinct("order_id", rsd).alias("orders"))


def approx_category_median_price(distinct_items: DataFrame, translated: DataFrame,
                                 accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Estimated median price per translated category, with the exact item count."""
    items = distinct_items.where(F.col("price").isNotNull()).select("product_id", "price")
    cats = translated.where(F.col("product_category_name_english").isNotNull()).select(
        "product_id", F.col("product_category_name_english").alias("category"))
    return (items.join(cats, "product_id", "inner").groupBy("category")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.percentile_approx(F.col("price").cast("double"), 0.5, accuracy)
                 .alias("median_price")))
