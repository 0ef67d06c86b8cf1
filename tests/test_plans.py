"""Physical plans: native expressions only, pushed-down filters, and results
that do not depend on the number of shuffle partitions."""

from marketlens import queries
from marketlens.plans.sales import SalesPlan
from tests import compare

CORE = ("sales_fact_features", "category_summary", "monthly_trend", "summary_statistics",
        "quality_report", "cleaning_log")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_plans(spark, sf001):
    for name in CORE:
        text = plan_text(getattr(queries, name)(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_status_filter_reaches_the_scan(spark, sf001):
    text = plan_text(SalesPlan.load(spark, sf001).lazy_stages.cleaned)
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in text


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(compare.rows_of(
                [tuple(r) for r in queries.sales_fact_features(spark, sf001).collect()]))
        assert not compare.diff_multisets(*results)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_approximations_within_stated_bounds(spark, sf01):
    exact = queries.distinct_counts(spark, sf01).first()
    approx = queries.approx_distinct_counts(spark, sf01).first()
    for c in ("customers", "products", "orders"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    from marketlens.plans.sales import SalesPlan

    prices = sorted(float(r.price) for r in SalesPlan.load(spark, sf01).stages.distinct
                    .select("price").where("price IS NOT NULL").collect())
    n = len(prices)
    ap = queries.approx_price_percentiles(spark, sf01).first()
    for p, v in ((0.01, ap.p01), (0.99, ap.p99)):
        ranks = [i + 1 for i, x in enumerate(prices) if x == v]
        assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n


def test_approx_category_median_within_rank_error(spark, sf01):
    from pyspark.sql import functions as F

    from marketlens.operators import enrich
    from marketlens.sources.tables import load_sources

    s = load_sources(spark, sf01)
    items = s.order_items.dropDuplicates().where(F.col("price").isNotNull())
    cats = enrich.translated_products(s.products, s.category_translation)
    priced = (items.join(cats, "product_id")
              .where(F.col("product_category_name_english").isNotNull())
              .select(F.col("product_category_name_english").alias("category"),
                      F.col("price").cast("double").alias("price")).collect())
    by_cat = {}
    for r in priced:
        by_cat.setdefault(r.category, []).append(r.price)
    for r in queries.approx_category_median_price(spark, sf01).collect():
        values = sorted(by_cat[r.category])
        n = len(values)
        assert r["items"] == n
        ranks = [i + 1 for i, x in enumerate(values) if x == r.median_price]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= max(0.01 * n, 1)


def test_deduplication_reuses_the_order_partitioning(spark, sf001):
    """With no broadcasts (as for large tables) the item-side joins are
    sort-merge joins on order_id and the full-row de-duplication adds no
    shuffle of its own: no exchange hashes by the review comment column."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        text = plan_text(SalesPlan.load(spark, sf001).lazy_stages.cleaned)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    exchanges = [ln for ln in text.splitlines() if "Exchange hashpartitioning" in ln]
    assert exchanges
    assert not any("review_comment_message" in ln for ln in exchanges)
    assert "SortMergeJoin [order_id" in text


def test_hot_product_join_is_split(spark, sf01, tmp_dir):
    """One product holds about a tenth of all items. With the items spread
    over several files (as at scale) and broadcasts off, adaptive execution
    splits that product's partition of the product join."""
    import os

    import pyarrow.parquet as pq

    from marketlens.sources.schemas import TABLES

    for t in TABLES:
        if t != "order_items":
            os.symlink(f"{sf01}/{t}.parquet", f"{tmp_dir}/{t}.parquet")
    items = pq.read_table(f"{sf01}/order_items.parquet")
    os.makedirs(f"{tmp_dir}/order_items.parquet")
    step = (items.num_rows + 7) // 8
    for i in range(8):
        pq.write_table(items.slice(i * step, step), f"{tmp_dir}/order_items.parquet/part-{i}.parquet")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = queries.build_sales_fact(spark, tmp_dir)
        rows = df.count()
        df.collect()
        text = plan_text(df)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert rows == queries.build_sales_fact(spark, sf01).count()
    assert "SortMergeJoin(skew=true) [product_id" in text


def test_a_first_batch_may_be_empty(spark, tmp_dir):
    """Made-up rows: tables without rows come first, then one order's item."""
    from decimal import Decimal

    from marketlens.plans.incremental import IncrementalSalesStore
    from tests import helpers

    store = IncrementalSalesStore(spark, f"{tmp_dir}/store", buckets=2)
    store.merge_batch("1", {t: helpers.table(spark, t) for t in ("order_items", "products", "shop_orders")})
    assert store.read_fact().count() == 0
    store.merge_batch("2", {
        "order_items": helpers.table(spark, "order_items", [("o", 1, "p", "s", None, Decimal(3), Decimal(1))]),
        "products": helpers.table(spark, "products", [("p", "perfumery", None, None, None, None)])})
    assert [r.order_id for r in store.read_fact().collect()] == ["o"]


def test_stored_sales_are_picked_without_a_shuffle(spark, sf001, tmp_dir):
    """With broadcasts off, as for large tables."""
    from marketlens.plans.incremental import IncrementalSalesStore
    from marketlens.sources.tables import TABLES, load_table

    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        store = IncrementalSalesStore(spark, f"{tmp_dir}/store", buckets=4)
        store.merge_batch("all", {t: load_table(spark, sf001, t) for t in TABLES})
        assert "Exchange" not in plan_text(store.read_fact())
        reviews = store._raw("order_reviews").join(store._orders(1), "_order", "left_semi")
        assert "Exchange" not in plan_text(reviews)
        assert store.read_fact().count() == queries.build_sales_fact(spark, sf001).count()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_another_session_continues_a_store(spark, tmp_dir):
    """Made-up rows, one item without an order id; the second opening finds
    the stored files but no tables in its catalog."""
    from decimal import Decimal

    from marketlens.plans.incremental import IncrementalSalesStore
    from tests import helpers

    def item(order):
        return (order, 1, "p", "s", None, Decimal(3), Decimal(1))

    store = IncrementalSalesStore(spark, f"{tmp_dir}/store's", buckets=2)
    store.merge_batch("it's {1}", {
        "order_items": helpers.table(spark, "order_items", [item("a"), item("b"), item(None)]),
        "products": helpers.table(spark, "products", [("p", "perfumery", None, None, None, None)])})
    for name in store._names.values():
        spark.sql(f"DROP TABLE {name}")
    store = IncrementalSalesStore(spark, f"{tmp_dir}/store's", buckets=2)
    assert sorted(str(r.order_id) for r in store.read_fact().collect()) == ["None", "a", "b"]
    store.merge_batch("2", {"order_payments": helpers.table(spark, "order_payments", [("a", 1, "voucher", 2, Decimal(4))])})
    assert sorted((str(r.order_id), r.payment_type) for r in store.read_fact().collect()) == [
        ("None", None), ("a", "voucher"), ("b", None)]
    store.merge_batch("it's {1}", {"order_items": helpers.table(spark, "order_items", [item("b")])})
    assert [r.order_id for r in store.read_fact().collect()] == ["b"]
