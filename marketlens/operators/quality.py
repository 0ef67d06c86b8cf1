"""Data-quality audits of the sales table and of the raw tables.

Each audit is one aggregate over the table it checks (fused, so one scan
serves all its figures), reshaped into a small typed table. Nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType, NumericType

from marketlens.config import DEFAULT_CONFIG, CleaningConfig
from marketlens.functions import formatting as fmt
from marketlens.functions.stats import exact_median
from marketlens.functions.timestamps import whole_days_between
from marketlens.operators.clean import CleaningStages
from marketlens.operators.reports import mean, total_of
from marketlens.sources.schemas import NATURAL_KEYS, SCHEMAS, TABLES

PROFILE_COLUMNS = ("price", "revenue", "review_score", "delivery_days")


def _rows(structs: list[Column]) -> Column:
    return F.inline(F.array(*structs))


def null_profile(fact: DataFrame, cols: Sequence[str] = PROFILE_COLUMNS) -> DataFrame:
    """Missing count and percentage per column, in the given order."""
    agg = fact.agg(F.count(F.lit(1)).alias("_n"),
                   *[F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column"),
                     F.col(f"_m{i}").alias("missing"),
                     F.try_divide(F.col(f"_m{i}") * F.lit(100.0), F.col("_n")).alias("pct"))
            for i, c in enumerate(cols)]
    return agg.select(_rows(rows)).orderBy("_pos").drop("_pos")


def value_ranges(fact: DataFrame, cols: Sequence[str] = ("price", "review_score")) -> DataFrame:
    """Smallest and largest non-NULL value per column, as doubles."""
    agg = fact.agg(*[e for i, c in enumerate(cols)
                     for e in (F.min(F.col(c).cast("double")).alias(f"_lo{i}"),
                               F.max(F.col(c).cast("double")).alias(f"_hi{i}"))])
    rows = [F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column"),
                     F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max"))
            for i, c in enumerate(cols)]
    return agg.select(_rows(rows)).orderBy("_pos").drop("_pos")


def column_statistics(fact: DataFrame) -> DataFrame:
    """Count, mean, exact median, sample standard deviation, minimum and
    maximum of every numeric column, over its values that are neither NULL nor
    NaN. A column without values has count 0 and NULLs."""
    numeric = [f for f in fact.schema.fields if isinstance(f.dataType, NumericType)]
    names = [f.name for f in numeric]
    values = fact.select(*(
        F.nullif(F.col(f.name), F.lit(float("nan"))).alias(f.name) if isinstance(f.dataType, FractionalType)
        and not isinstance(f.dataType, DecimalType) else F.col(f.name) for f in numeric))
    figures = values.agg(*(F.struct(
        F.lit(c).alias("column"), F.count(c).alias("count"), mean(c).alias("mean"), F.stddev_samp(c).alias("std"),
        F.min(c).cast("double").alias("min"), F.max(c).cast("double").alias("max")).alias(c) for c in names))
    doubles = values.select(*(F.col(c).cast("double") for c in names))
    medians = exact_median(doubles.unpivot([], names, "column", "value"), "value", group_by=["column"])
    return (figures.select(F.inline(F.array(*names))).join(medians, "column", "left")
            .select("column", "count", "mean", "median", "std", "min", "max"))


def date_range(fact: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """First and last purchase date and whole days between the extreme times."""
    agg = fact.agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    return agg.select(F.to_date("_first").alias("first_date"),
                      F.to_date("_last").alias("last_date"),
                      whole_days_between("_first", "_last").alias("span_days"))


def distinct_counts(fact: DataFrame) -> DataFrame:
    """Exact distinct non-NULL customers, products and orders."""
    return fact.agg(F.count_distinct("customer_id").alias("customers"),
                    F.count_distinct("product_id").alias("products"),
                    F.count_distinct("order_id").alias("orders"))


def dataset_summary(fact: DataFrame, chosen_items: DataFrame) -> DataFrame:
    """Rows, columns, span in days, retention and revenue figures in one row."""
    agg = fact.agg(F.count(F.lit(1)).alias("rows"),
                   F.min("order_purchase_timestamp").alias("_first"),
                   F.max("order_purchase_timestamp").alias("_last"),
                   total_of("revenue").alias("total_revenue"),
                   mean("revenue").alias("mean_revenue"))
    chosen = chosen_items.agg(F.count(F.lit(1)).alias("_chosen"))
    return agg.crossJoin(chosen).select(
        "rows", F.lit(len(fact.columns)).alias("columns"),
        whole_days_between("_first", "_last").alias("span_days"),
        F.try_divide(F.col("rows") * F.lit(100.0), F.col("_chosen")).alias("retention_pct"),
        "total_revenue", "mean_revenue")


def quality_report(fact: DataFrame) -> DataFrame:
    """Seventeen checks of the final table as (check, value) text."""
    cols = PROFILE_COLUMNS
    agg = fact.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.count_if(F.col(c).isNull()).alias(f"_m_{c}") for c in cols],
        F.min(F.col("price").cast("double")).alias("_min_price"),
        F.max(F.col("price").cast("double")).alias("_max_price"),
        F.min(F.col("review_score").cast("double")).alias("_min_score"),
        F.max(F.col("review_score").cast("double")).alias("_max_score"),
        F.min("order_purchase_timestamp").alias("_first"),
        F.max("order_purchase_timestamp").alias("_last"),
        F.count_distinct("customer_id").alias("_customers"),
        F.count_distinct("product_id").alias("_products"),
        F.count_distinct("order_id").alias("_orders"))
    checks: list[tuple[str, Column]] = []
    checks += [(f"missing_{c}", F.col(f"_m_{c}").cast("string")) for c in cols]
    checks += [(f"missing_pct_{c}",
                fmt.fixed(F.try_divide(F.col(f"_m_{c}") * F.lit(100.0), F.col("_n")), 2))
               for c in cols]
    checks += [("min_price", fmt.fixed("_min_price", 2)), ("max_price", fmt.fixed("_max_price", 2)),
               ("min_review_score", fmt.fixed("_min_score", 2)),
               ("max_review_score", fmt.fixed("_max_score", 2)),
               ("first_purchase_date", F.date_format("_first", "yyyy-MM-dd")),
               ("last_purchase_date", F.date_format("_last", "yyyy-MM-dd")),
               ("distinct_customers", F.col("_customers").cast("string")),
               ("distinct_products", F.col("_products").cast("string")),
               ("distinct_orders", F.col("_orders").cast("string"))]
    rows = [F.struct(F.lit(i).alias("_pos"), F.lit(name).alias("check"), v.alias("value"))
            for i, (name, v) in enumerate(checks)]
    return agg.select(_rows(rows)).orderBy("_pos").drop("_pos")


def duplicate_count(complete: DataFrame) -> DataFrame:
    """Rows minus distinct rows (all columns, NULL equal to NULL)."""
    copies = complete.groupBy(*complete.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).alias("duplicates"))


def cleaning_log(stages: CleaningStages, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows removed or filled by each cleaning step, with the bounds and median.

    Two aggregates: one over the joined rows (the status and completeness
    filters are charged in order with conditional counts) and one over the
    de-duplicated rows (the trim and the fills, using the one-row statistics).
    The fills count the missing cells they met, also those for which the median
    or the freight value is missing too.
    """
    critical = F.lit(False)
    for c in config.critical_columns:
        critical = critical | F.col(c).isNull()
    delivered = F.coalesce(F.col("order_status") == F.lit(config.status), F.lit(False))
    first = stages.parsed.agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if(~delivered).alias("not_delivered"),
        F.count_if(delivered & critical).alias("missing_critical"))
    v = F.col("price").cast("double")
    kept = (v >= F.col("_p_low")) & (v <= F.col("_p_high"))
    second = (stages.distinct.crossJoin(stages.bounds).crossJoin(stages.median)
              .agg(F.count(F.lit(1)).alias("distinct_rows"),
                   F.count_if(~F.coalesce(kept, F.lit(False))).alias("price_outliers"),
                   F.count_if(F.coalesce(kept, F.lit(False)) & F.col("review_score").isNull())
                   .alias("score_filled"),
                   F.count_if(F.coalesce(kept, F.lit(False)) & F.col("payment_value").isNull())
                   .alias("payment_filled"),
                   F.max("_p_low").alias("p_low"), F.max("_p_high").alias("p_high"),
                   F.max("_median").alias("median")))
    both = first.crossJoin(second)
    removed_dup = F.col("joined") - F.col("not_delivered") - F.col("missing_critical") - F.col(
        "distinct_rows")
    null_d = F.lit(None).cast("double")
    null_n = F.lit(None).cast("bigint")
    entries = [
        (1, "joined", F.col("joined"), null_d),
        (2, "not_delivered", F.col("not_delivered"), null_d),
        (3, "missing_critical", F.col("missing_critical"), null_d),
        (4, "duplicates", removed_dup, null_d),
        (5, "price_outliers", F.col("price_outliers"), null_d),
        (6, "price_lower_bound", null_n, F.col("p_low")),
        (7, "price_upper_bound", null_n, F.col("p_high")),
        (8, "review_median", null_n, F.col("median")),
        (9, "review_score_filled", F.col("score_filled"), null_d),
        (10, "payment_value_filled", F.col("payment_filled"), null_d),
    ]
    rows = [F.struct(F.lit(n).cast("int").alias("step_no"), F.lit(s).alias("step"),
                     r.cast("bigint").alias("rows"), val.cast("double").alias("value"))
            for n, s, r, val in entries]
    out = both.select(_rows(rows))
    return (out.where((F.col("step_no") < 9) | (F.col("rows") > 0)).orderBy("step_no"))


def translation_coverage(products: DataFrame, translation: DataFrame,
                         translated: DataFrame) -> DataFrame:
    """Products without an exact translation key, and distinct names after fallback."""
    keys = F.broadcast(translation.select("product_category_name").distinct())
    missing = products.join(keys, "product_category_name", "left_anti").agg(
        F.count(F.lit(1)).alias("missing_translation"))
    cats = translated.agg(F.count_distinct("product_category_name_english").alias("categories"))
    return missing.crossJoin(cats)


def referential_integrity_audit(orders: DataFrame, items: DataFrame, payments: DataFrame,
                                reviews: DataFrame, buyers: DataFrame, products: DataFrame,
                                translation: DataFrame) -> DataFrame:
    """Dangling references and orders lacking items, payments or reviews.

    Lookups are distinct key sets joined with anti joins, so a repeated key
    never multiplies rows; the planner broadcasts them only when small.
    """
    order_keys = orders.select("order_id").distinct()
    product_keys = products.select("product_id").distinct()
    buyer_keys = buyers.select("customer_id").distinct()
    trans_keys = F.broadcast(translation.select("product_category_name").distinct())

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("check"), "rows")

    def refs(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
        return df.where(F.col(key).isNotNull()).join(keys, key, "left_anti")

    parts = [
        count(refs(items, "order_id", order_keys), "items_unknown_order"),
        count(refs(items, "product_id", product_keys), "items_unknown_product"),
        count(refs(payments, "order_id", order_keys), "payments_unknown_order"),
        count(refs(reviews, "order_id", order_keys), "reviews_unknown_order"),
        count(orders.where(F.col("customer_id").isNull()), "orders_null_customer"),
        count(refs(orders, "customer_id", buyer_keys), "orders_unknown_customer"),
        count(refs(products, "product_category_name", trans_keys), "products_untranslated"),
        count(order_keys.where(F.col("order_id").isNotNull())
              .join(items.select("order_id"), "order_id", "left_anti"), "orders_without_items"),
        count(order_keys.where(F.col("order_id").isNotNull())
              .join(payments.select("order_id"), "order_id", "left_anti"),
              "orders_without_payments"),
        count(order_keys.where(F.col("order_id").isNotNull())
              .join(reviews.select("order_id"), "order_id", "left_anti"),
              "orders_without_reviews"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, distinct rows, repeats, distinct keys and keys
    carried by two or more distinct rows.

    Each table is partitioned by its key once: equal rows share their key, so
    distinct rows and then keys are counted without another shuffle.
    """
    parts = []
    for name in TABLES:
        df = tables[name]
        key = list(NATURAL_KEYS[name])
        cols = SCHEMAS[name].fieldNames()
        per_row = df.repartition(*key).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = per_row.groupBy(*key).agg(F.count(F.lit(1)).alias("_variants"),
                                            F.sum("_copies").alias("_rows"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("_variants") > 1).alias("conflicting_keys"))
            .select(F.lit(name).alias("table"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                    "distinct_keys", "conflicting_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_within(df: DataFrame, key: str) -> DataFrame:
    """Full-row de-duplication of a table partitioned by one of its columns.

    Equal rows share every column, so partitioning by ``key`` puts them in
    one task; the de-duplication and any later grouping or join by ``key``
    then need no further shuffle.
    """
    return df.repartition(key).dropDuplicates()


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose paid total differs from their items' price plus freight.

    Both sides are de-duplicated and reduced to one row per order before the
    join, so the join is one-to-one on ``order_id``. Each side is partitioned
    by ``order_id`` once: the full-row de-duplication, the per-order sum and
    the join all reuse that partitioning.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    item_tot = (dedupe_within(items, "order_id").groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("price"), zero) + F.coalesce(F.col("freight_value"), zero))
        .alias("items_total")))
    paid = (dedupe_within(payments, "order_id").groupBy("order_id")
            .agg(F.coalesce(F.sum("payment_value"), F.lit(0).cast("decimal(28,2)"))
                 .alias("paid_total")))
    both = item_tot.join(paid, "order_id", "inner").where(F.col("order_id").isNotNull())
    return (both.select("order_id", "items_total", "paid_total",
                        (F.col("paid_total") - F.col("items_total")).alias("difference"))
            .where(F.col("difference") != 0))
