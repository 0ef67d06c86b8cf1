"""Operators and the sales plan on small made-up tables with boundary rows."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from marketlens.functions.stats import exact_median, exact_percentiles, most_frequent
from marketlens.operators import clean, enrich, quality, reports
from marketlens.plans.sales import SalesPlan
from tests.helpers import sources, table, translation

TS = "2018-01-02 03:04:05"


def test_exact_percentiles_interpolate_linearly(spark):
    df = spark.createDataFrame([(D(v),) for v in ("10", "20", "30", "100")], "price decimal(18,2)")
    r = exact_percentiles(df, "price", [0.01, 0.99], ["lo", "hi"]).first()
    assert abs(r.lo - 10.3) < 1e-9 and abs(r.hi - 97.9) < 1e-9
    kept = clean.trim_price_outliers(df, "price").collect()
    assert sorted(float(x.price) for x in kept) == [20.0, 30.0]


def test_trim_keeps_all_equal_prices_and_drops_null(spark):
    df = spark.createDataFrame([(D("5"),), (D("5"),), (None,)], "price decimal(18,2)")
    assert clean.trim_price_outliers(df, "price").count() == 2


def test_percentile_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "price decimal(18,2)")
    assert exact_percentiles(df, "price", [0.5], ["m"]).first().m is None


def test_median_fill(spark):
    df = spark.createDataFrame([(4,), (5,), (None,)], "review_score int")
    filled = clean.fill_with_median(df, exact_median(df, "review_score", "_median"))
    assert sorted(r[0] for r in filled.collect()) == [4.0, 4.5, 5.0]
    empty = spark.createDataFrame([(None,), (None,)], "review_score int")
    out = clean.fill_with_median(empty, exact_median(empty, "review_score", "_median"))
    assert [r[0] for r in out.collect()] == [None, None]


def test_most_frequent_breaks_ties_to_smallest(spark):
    df = spark.createDataFrame([(1, "voucher"), (1, "boleto"), (2, None), (3, "b"), (3, "a"),
                                (3, "b")], "k int, v string")
    got = {r.k: r.m for r in most_frequent(df, "v", "m", ["k"]).collect()}
    assert got == {1: "boleto", 2: None, 3: "b"}


def test_payment_summary_rules(spark):
    pays = table(spark, "order_payments", [
        ("o1", 1, "voucher", 2, D("10.00")), ("o1", 2, "boleto", 5, D("5.00")),
        ("o2", 1, None, None, None), ("o2", 2, None, 3, None),
        ("o3", 1, "credit_card", 1, D("0.00")), ("o3", 1, "credit_card", 1, D("0.00"))])
    got = {r.order_id: r for r in enrich.payment_summary(pays).collect()}
    assert (got["o1"].payment_value, got["o1"].payment_installments,
            got["o1"].payment_type) == (D("15.00"), 5, "boleto")
    assert (got["o2"].payment_value, got["o2"].payment_installments,
            got["o2"].payment_type) == (D("0.00"), 3, "credit_card")
    assert got["o3"].payment_value == D("0.00")


def test_translation_falls_back_and_keeps_spelling(spark):
    prods = table(spark, "products", [
        ("p1", "beleza_saude", 1.0, 1.0, 1.0, 1.0), ("p2", "Beleza_saude", 1.0, 1.0, 1.0, 1.0),
        ("p3", "perfumaria ", 1.0, 1.0, 1.0, 1.0), ("p4", None, 1.0, 1.0, 1.0, 1.0)])
    tr = table(spark, "category_translation", translation())
    got = {r.product_id: r.product_category_name_english
           for r in enrich.translated_products(prods, tr).collect()}
    assert got == {"p1": "health_beauty", "p2": "Beleza_saude", "p3": "perfumaria ", "p4": None}
    chosen = enrich.filter_categories(enrich.translated_products(prods, tr),
                                      ["health_beauty", "perfumery"])
    assert [r.product_id for r in chosen.collect()] == ["p1"]


def test_null_keys_match_only_when_asked(spark):
    left = spark.createDataFrame([(None, 1)], "k string, a int")
    right = spark.createDataFrame([(None, 2)], "k string, b int")
    assert enrich.key_join(left, right, "k").first().b is None
    assert enrich.key_join(left, right, "k", null_safe=True).first().b == 2


def _shop(spark, reviews, payments=(), items=None, prices=("10.00",), freight="2.00"):
    items = items or [("o1", i + 1, "p1", "s1", TS, D(p), D(freight))
                      for i, p in enumerate(prices)]
    return sources(
        spark,
        shop_orders=[("o1", "c1", "delivered", TS, "2018-01-05 03:04:05")],
        order_items=items,
        order_payments=list(payments),
        order_reviews=[(f"r{i}", "o1", s, c, "2018-01-06 00:00:00")
                       for i, (s, c) in enumerate(reviews)],
        buyers=[("c1", "01234", "city", "SP")],
        products=[("p1", "beleza_saude", 150.0, 1.0, 1.0, 1.0)],
        category_translation=translation())


def test_repeated_reviews_merge_only_when_equal(spark):
    same = SalesPlan(_shop(spark, [(5, "a"), (5, "a")]))
    assert same.fact.count() == 1
    diff = SalesPlan(_shop(spark, [(5, "a"), (4, "a")]))
    assert diff.fact.count() == 2
    tot = reports.revenue_totals(diff.fact).first()
    assert tot.total_revenue == D("24.00")
    assert reports.retention_rate(diff.fact, diff.chosen_items).first().retention_pct == 200.0


def test_payment_value_filled_from_price_and_freight(spark):
    plan = SalesPlan(_shop(spark, [(5, "a")]))
    r = plan.fact.first()
    assert r.payment_value == D("12.00") and r.payment_type is None
    zero = SalesPlan(_shop(spark, [(5, "a")], payments=[("o1", 1, "boleto", 1, D("0.00"))]))
    assert zero.fact.first().payment_value == D("0.00")


def test_rows_versus_orders_and_mean_per_row(spark):
    fact = spark.createDataFrame(
        [("o1", 1, "health_beauty", D("10.00"), 5.0, 2018, 1),
         ("o1", 2, "health_beauty", D("30.00"), 5.0, 2018, 1)],
        "order_id string, order_item_id int, product_category_name_english string, "
        "revenue decimal(19,2), review_score double, order_year int, order_month int")
    cat = reports.category_summary(fact).first()
    month = reports.monthly_trend(fact).first()
    tot = reports.revenue_totals(fact).first()
    assert (cat.order_count, month.orders, tot.avg_revenue) == (2, 1, 20.0)


def test_most_common_segment_ties_to_lower_bin(spark):
    df = spark.createDataFrame([("Luxury", "x"), ("Premium", "y")],
                               "price_segment string, product_category_name_english string")
    r = reports.most_common_values(df).first()
    assert (r.category, r.price_segment) == ("x", "Premium")


def test_empty_selection_gives_empty_tables_and_null_ratio(spark):
    import dataclasses

    from marketlens.config import DEFAULT_CONFIG

    src = _shop(spark, [(5, "a")])
    plan = SalesPlan(src, dataclasses.replace(DEFAULT_CONFIG, categories=("no_such",)))
    assert plan.fact.count() == 0
    assert reports.category_summary(plan.fact).count() == 0
    assert reports.retention_rate(plan.fact, plan.chosen_items).first().retention_pct is None
    stats = {r.Metric: r.Value for r in reports.summary_statistics(plan.fact,
                                                                    plan.chosen_items).collect()}
    assert stats["Total Orders"] == "0" and stats["Date Range"] is None
    assert stats["Data Retention Rate"] is None
    assert quality.quality_report(plan.fact).count() == 17


def test_cleaning_log_reconciles(spark, sf001):
    plan = SalesPlan.load(spark, sf001)
    log = {r.step: r for r in quality.cleaning_log(plan.stages).collect()}
    removed = sum(log[s].rows for s in ("not_delivered", "missing_critical", "duplicates",
                                         "price_outliers"))
    assert log["joined"].rows - removed == plan.cleaned.count()
    assert log["joined"].rows == plan.joined.count()


def test_summary_statistics_order(spark, sf001):
    plan = SalesPlan.load(spark, sf001)
    metrics = [r.Metric for r in reports.summary_statistics(plan.fact, plan.chosen_items)
               .collect()]
    assert metrics == list(reports.SUMMARY_METRICS)


def test_reports_sorted_and_consistent(spark, sf001):
    plan = SalesPlan.load(spark, sf001)
    fact = plan.fact
    cats = reports.category_summary(fact).collect()
    revs = [r.total_revenue for r in cats]
    assert revs == sorted(revs, reverse=True)
    months = reports.monthly_trend(fact).collect()
    assert [(r.year, r.month) for r in months] == sorted((r.year, r.month) for r in months)
    total = reports.revenue_totals(fact).first().total_revenue
    assert sum(r.total_revenue for r in cats) == total == sum(r.revenue for r in months)
    assert sum(r.order_count for r in cats) == fact.count()
    assert sum(r.orders for r in months) == fact.select("order_id").distinct().count()


def test_range_selected_percentiles_equal_counted_ones(spark):
    import random

    rng = random.Random(3)
    rows = [(rng.choice("abc"), rng.random() * 100 if rng.random() > 0.1 else None)
            for _ in range(5000)]
    rows += [("a", 5.0)] * 800 + [("d", 1.0)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs, names = [0.01, 0.5, 0.99], ["p1", "p50", "p99"]
    for groups in ([], ["g"]):
        a = {tuple(r[:len(groups)]): r[len(groups):]
             for r in exact_percentiles(df, "x", probs, names, groups).collect()}
        b = {tuple(r[:len(groups)]): r[len(groups):]
             for r in exact_percentiles(df, "x", probs, names, groups, split_buckets=8).collect()}
        assert a.keys() == b.keys()
        for k in a:
            assert all(abs(u - w) < 1e-9 for u, w in zip(a[k], b[k]))


def test_range_selection_is_exact_on_many_distinct_values(spark):
    import math
    import random

    rng = random.Random(5)
    xs = [rng.expovariate(1.0) ** 6 for _ in range(20000)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    ys = sorted(xs)

    def brute(p):
        h = (len(ys) - 1) * p
        f = math.floor(h)
        return ys[f] + (ys[min(f + 1, len(ys) - 1)] - ys[f]) * (h - f)

    for buckets in (16, 500):
        r = exact_percentiles(df, "x", [0.01, 0.5, 0.99], ["a", "m", "b"],
                              split_buckets=buckets).first()
        assert (r.a, r.m, r.b) == (brute(0.01), brute(0.5), brute(0.99))


def test_range_selection_splits_crowded_ranges(spark):
    """One far value must not leave all others in a single range."""
    from marketlens.functions import stats

    df = spark.range(20000).selectExpr("id / 1e6 as x").union(spark.sql("select 1e12"))
    stored = []
    original = stats.checkpointed
    stats.checkpointed = lambda parts: stored.append(original(parts)) or stored[-1]
    try:
        found = exact_percentiles(df, "x", [0.5], ["m"], split_buckets=16).first()
    finally:
        stats.checkpointed = original
    assert found.m == 0.01
    assert max(r["count"] for r in stored[0].groupBy("_range").count().collect()) < 4000


def test_percentiles_of_no_values_are_null(spark):
    df = spark.createDataFrame([(None,)], "x double")
    for buckets in (None, 4):
        assert exact_percentiles(df, "x", [0.5], ["m"], split_buckets=buckets).first().m is None


def test_cleaning_with_range_selection_matches(spark, sf001):
    import dataclasses

    from marketlens.config import DEFAULT_CONFIG

    plain = SalesPlan.load(spark, sf001)
    ranged = SalesPlan.load(spark, sf001,
                            dataclasses.replace(DEFAULT_CONFIG, percentile_split_buckets=16))
    assert plain.cleaned.count() == ranged.cleaned.count()
    a, b = plain.stages.bounds.first(), ranged.stages.bounds.first()
    assert abs(a._p_low - b._p_low) < 1e-9 and abs(a._p_high - b._p_high) < 1e-9
    assert "CartesianProduct" not in ranged.cleaned._jdf.queryExecution().toString()


def test_cleaning_log_follows_the_config(spark):
    import dataclasses

    from marketlens.config import DEFAULT_CONFIG

    src = _shop(spark, [(5, "a")], prices=("10.00", "11.00", "12.00"))
    config = dataclasses.replace(DEFAULT_CONFIG, status="shipped")
    plan = SalesPlan(src, config)
    log = {r.step: r.rows for r in quality.cleaning_log(plan.stages, config).collect()}
    assert log["joined"] == 3 and log["not_delivered"] == 3
    assert plan.cleaned.count() == 0
