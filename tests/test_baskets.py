"""Purchases, comments and the star schema on small made-up tables, with
expected values worked out by hand."""

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from marketlens.operators import baskets, comments, quality
from marketlens.plans.star_schema import write_star_schema
from marketlens.queries import _table
from tests.helpers import table


def test_pairs_and_lift(spark):
    # 8 orders; p1 in 4, p2 in 3, both in 3; p3 is always bought alone.
    rows = [(f"o{i}", p) for i, ps in enumerate(
        [["p1", "p2"], ["p2", "p1"], ["p1", "p2", "p1"], ["p1"], ["p3"], ["p3"], ["p3"], ["p3"]]) for p in ps]
    items = spark.createDataFrame(rows, "order_id string, product_id string")
    got = [tuple(r) for r in baskets.products_bought_together(items).collect()]
    assert got == [("p1", "p2", 3, 3 * 8 / (4 * 3))]
    assert baskets.products_bought_together(items.limit(0)).count() == 0


def test_reorder_gaps(spark):
    def at(day):
        return datetime(2018, 1, day, 12)

    rows = [("a", "c1", "o1", at(1)), ("a", "c1", "o1", at(1)), ("a", "c1", "o2", at(1)), ("a", "c1", "o3", at(5)),
            ("a", "c2", "o4", at(2)), ("a", "c3", "o5", at(2)), ("a", "c3", "o6", at(12)), ("b", "c1", "o7", at(9))]
    fact = spark.createDataFrame(rows, "product_category_name_english string, customer_id string, order_id string, "
                                       "order_purchase_timestamp timestamp_ntz")
    got = sorted(tuple(r) for r in baskets.category_reorder_gaps(fact).collect())
    assert got == [("a", 3, 2, 3, 4.0), ("b", 1, 0, 0, None)]


def test_low_review_words(spark):
    def review(i, score, text):
        return f"r{i}", f"o{i}", score, text, "2018-01-01 00:00:00"

    rows = [review(1, 1, "Late, LATE...late!"), review(1, 1, "Late, LATE...late!"), review(2, 5, "good\n late9x"),
            review(3, 4, "éte good"), review(4, 2, " 12 !"), review(5, None, "late"), review(6, 1, None)]
    got = {r[0]: tuple(r)[1:] for r in comments.low_review_words(table(spark, "order_reviews", rows)).collect()}
    assert got == {"late": (2, 1, 1.5), "good": (2, 0, 0.0), "x": (1, 0, 0.0), "éte": (1, 0, 0.0)}
    happy = comments.low_review_words(table(spark, "order_reviews", rows[2:4])).collect()
    assert {r.lift for r in happy} == {None}


def test_column_statistics(spark):
    df = spark.createDataFrame([(1, D("1.25"), 2.0, None, "x"), (2, D("2.25"), float("nan"), None, "y"),
                                (6, None, None, None, "z")], "a int, b decimal(18,2), c double, d bigint, e string")
    got = {r["column"]: tuple(r)[1:] for r in quality.column_statistics(df).collect()}
    assert got["a"] == (3, 3.0, 2.0, 7 ** 0.5, 1.0, 6.0)
    assert got["b"][:3] == (2, 1.75, 1.75) and got["b"][4:] == (1.25, 2.25)
    assert got["c"] == (1, 2.0, 2.0, None, 2.0, 2.0)
    assert got["d"] == (0, None, None, None, None, None)
    assert len(got) == 4 and quality.column_statistics(df.limit(0)).count() == 4


def test_recommendations_follow_what_others_bought_next(spark):
    days = [date(2018, 1, 1), date(2018, 2, 1)]
    rows = [(f"c{i}", days[n], p, k) for i in range(20) for n, (p, k) in enumerate([("tent", "camp"), ("stove", "cook")])]
    rows += [("new", days[0], "tent", "camp")] + [(f"d{i}", days[0], "sofa", "home") for i in range(30)]
    bought = spark.createDataFrame(rows, "customer_id string, day date, product_id string, category string")
    best = {r.category: r.product_id for r in baskets.next_products(bought, 1, prior=5).collect()}
    assert best == {"camp": "stove", "cook": "sofa", "home": "sofa"}
    assert baskets.last_categories(bought).where("customer_id = 'new'").first().category == "camp"


def test_recommendations_hit_held_out_purchases(spark, sf01):
    """Ten products hit the last day of returning customers far more often
    than ten products drawn at random would."""
    bought = baskets.customer_purchases(*(_table(spark, sf01, t) for t in ("shop_orders", "order_items", "products")))
    bought = bought.join(bought.groupBy("customer_id").agg(F.max("day").alias("last"), F.min("day").alias("first")),
                         "customer_id").cache()
    known = bought.where("day < last or first = last").select("customer_id", "day", "product_id", "category")
    held = bought.where("day = last and first < last").select("customer_id", "product_id")
    best = baskets.last_categories(known).join(baskets.next_products(known), "category")
    hits = held.join(best, ["customer_id", "product_id"], "left_semi").count()
    assert hits / held.count() > 0.1
    assert bought.select("product_id").distinct().count() > 300
    bought.unpersist()


def test_star_schema_joins_back(spark, sf001, tmp_dir):
    from marketlens import queries

    fact = queries.sales_fact_features(spark, sf001)
    for _ in range(2):  # the second run replaces the first one's tables
        report = {r["table"]: (r["rows"], r["matched"]) for r in write_star_schema(fact, tmp_dir).collect()}
    assert {m for _, m in report.values()} == {fact.count()}
    joined = spark.read.parquet(f"{tmp_dir}/sales")
    for name, key in (("products", "product_id"), ("customers", "customer_id"), ("calendar", "day")):
        joined = joined.join(spark.read.parquet(f"{tmp_dir}/{name}"), key)
    total = F.sum("revenue"), F.count(F.lit(1))
    assert joined.agg(*total).first() == fact.agg(*total).first()
