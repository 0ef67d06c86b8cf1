"""The sales table as a star schema for dashboard tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import calendar_columns
from marketlens.operators.reports import CATEGORY
from marketlens.session import fresh_folder

# Each dimension table and the column that the sales rows find it by.
KEYS = {"products": "product_id", "customers": "customer_id", "calendar": "day"}


def _one_per_key(rows: DataFrame, key: str, columns: list) -> DataFrame:
    """One row per key. Copies of a key are alike; if not, the least row wins."""
    return rows.groupBy(key).agg(F.min(F.struct(*columns)).alias("row")).select(key, "row.*")


def star_schema(fact: DataFrame) -> dict[str, DataFrame]:
    """The four tables: ``sales`` has one row per row of ``fact``, ``calendar``
    one per day from the first to the last purchase, also without sales."""
    day = F.to_date("order_purchase_timestamp")
    span = fact.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    return {
        "sales": fact.select("order_id", "order_item_id", "product_id", "seller_id", "customer_id",
                             day.alias("day"), "price", "freight_value", "revenue", "review_score",
                             "delivery_days"),
        "products": _one_per_key(fact, "product_id", [F.col(CATEGORY).alias("category"), "product_weight_g",
                                                      "product_size"]),
        "customers": _one_per_key(fact, "customer_id", ["customer_city", "customer_state",
                                                        "customer_zip_code_prefix"]),
        "calendar": days.select("day", *(c.alias(n) for n, c in calendar_columns("day").items())),
    }


def write_star_schema(fact: DataFrame, folder: str) -> DataFrame:
    """Write the four tables as Parquet under ``folder``, replacing earlier
    ones, and return for each, read back, its ``rows`` and ``matched``: the
    sales rows that find exactly one row in it. The sales rows are worked out
    and stored once, as all four tables read them."""
    spark, stored = fact.sparkSession, {}
    path = fresh_folder(spark, "star_schema")
    fact.write.parquet(path)
    for name, table in star_schema(spark.read.parquet(path)).items():
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
        stored[name] = spark.read.parquet(f"{folder}/{name}")
    sales, count = stored["sales"], F.count(F.lit(1))
    report = sales.agg(count.alias("rows")).select(F.lit("sales").alias("table"), "rows",
                                                   F.col("rows").alias("matched"))
    for name, key in KEYS.items():
        single = stored[name].groupBy(key).agg(count.alias("n")).where("n = 1")
        matched = sales.join(single, key, "left_semi").agg(count.alias("matched"))
        rows = stored[name].agg(count.alias("rows"))
        report = report.unionByName(rows.crossJoin(matched).withColumn("table", F.lit(name)))
    return report
