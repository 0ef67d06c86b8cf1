"""Distinct customers of any span of months, from one small summary per day.

A summary is a HyperLogLog sketch of fixed size. Sketches of several days merge
into one that counts a customer once, so old sales are never read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# 2^14 registers: one standard error is 0.8 % of the number of customers, and
# a summary takes at most 16 KB.
SKETCH_BITS = 14


def store_daily_summaries(fact: DataFrame, path: str) -> None:
    """Store one summary for each purchase day in ``fact``; those of other days
    stay as they are, and those of the same day are replaced."""
    daily = (fact.groupBy(F.to_date("order_purchase_timestamp").alias("day"))
             .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers")))
    (daily.repartition("day").write.partitionBy("day").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def customers_by_period(spark: SparkSession, path: str) -> DataFrame:
    """(first_month, last_month, customers) for every pair of months that have
    summaries, estimated from these alone."""
    stored = spark.read.schema("customers binary, day date").parquet(path)
    monthly = (stored.groupBy(F.trunc("day", "month").alias("month"))
               .agg(F.hll_union_agg("customers").alias("customers")))
    # Calendar months are few, however many sales there are.
    months = sorted(r[0] for r in stored.select(F.trunc("day", "month")).distinct().collect())
    spans = [(first, last, month) for i, first in enumerate(months) for j, last in enumerate(months[i:], i)
             for month in months[i:j + 1]]
    periods = spark.createDataFrame(spans, "first_month date, last_month date, month date")
    return (periods.join(monthly, "month").groupBy("first_month", "last_month")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers")))
