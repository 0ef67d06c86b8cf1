"""Ratings and backlogs as of a purchase, table versions, and customer summaries."""

from decimal import Decimal

from marketlens.operators.timelines import seller_backlog, seller_rating_at_purchase
from marketlens.operators.versions import version_diff
from marketlens.plans import customer_summaries
from tests import helpers
from tests.test_completeness import rows


def item(order, seller="s"):
    return (order, 1, "p", seller, None, Decimal(10), Decimal(1))


def order(name, bought, delivered=None):
    return (name, "c", "delivered", bought and f"2018-05-{bought}", delivered and f"2018-05-{delivered}")


def test_backlog_counts_other_orders_under_way(spark):
    """Made-up orders: C is bought at the second B is delivered; D and E in the
    same second; F was delivered before its purchase."""
    items = helpers.table(spark, "order_items", [item(o) for o in "ABCDEFAG"] + [item("A", "other")])
    orders = helpers.table(spark, "shop_orders", [
        order("A", "01 00:00:00", "09 00:00:00"), order("B", "03 00:00:00", "05 12:00:00"),
        order("C", "05 12:00:00", "08 00:00:00"), order("D", "20 01:00:00", "21 00:00:00"),
        order("E", "20 01:00:00", "21 02:00:00"), order("F", "20 01:00:00", "19 00:00:00"), order("G", "20 01:00:00"),
        order("A", "01 00:00:00", "09 00:00:00")])
    got = {(r.seller_id, r.order_id): (r.open_orders, r.delivery_days) for r in seller_backlog(items, orders).collect()}
    assert got == {("s", "A"): (0, 8), ("s", "B"): (1, 2), ("s", "C"): (1, 2), ("s", "D"): (1, 0), ("s", "E"): (1, 1),
                   ("other", "A"): (0, 8)}


def test_ratings_leave_out_later_reviews(spark):
    """Made-up reviews; one of an order without an order row counts too."""
    items = helpers.table(spark, "order_items", [item(o) for o in ("A", "A", "B", "C", "gone")])
    orders = helpers.table(spark, "shop_orders", [order("A", "01 10:00:00"), order("B", "03 00:00:00"), order("C", "no time")])
    review = lambda i, o, score, day: (i, o, score, None, f"2018-05-{day} 00:00:00")
    reviews = helpers.table(spark, "order_reviews", [
        review("1", "A", 5, "02"), review("1", "A", 5, "02"), review("2", "gone", 2, "03"), review("3", "B", 1, "04"),
        review("4", "B", None, "01")])
    got = {r.order_id: (r.reviews, r.rating, r.last_review_at and r.last_review_at.day)
           for r in seller_rating_at_purchase(items, orders, reviews).collect()}
    assert got == {"A": (0, None, None), "B": (2, 3.5, 3)}


def test_versions_differ_by_rows_with_repeats_and_nulls(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("c", 3), ("d", 4)], "id string, n int")
    new = spark.createDataFrame([("a", 1), ("a", 2), ("b", None), ("c", 3), ("c", 3), ("e", None)], "id string, n int")
    assert rows(version_diff(old, new, "id")) == [("a", "changed", 1, 1), ("c", "changed", 1, 0), ("d", "removed", 0, 1),
                                                  ("e", "added", 1, 0)]
    assert version_diff(new, new, "id").count() == 0


def test_customers_of_every_span_are_within_five_percent(spark, tmp_dir):
    """Made-up sales of 20,000 customers over five months, stored in two steps."""
    sales = spark.range(60000).selectExpr(
        "CAST(hash(id) % 10000 + 10000 AS string) AS customer_id",
        "timestamp_ntz'2018-01-01 00:00:00' + make_dt_interval(CAST(id % 150 AS int)) AS order_purchase_timestamp")
    day = "order_purchase_timestamp < timestamp_ntz'2018-03-15 00:00:00'"
    customer_summaries.store_daily_summaries(sales.where(day), tmp_dir)
    before = {r.day: bytes(r.customers) for r in spark.read.parquet(tmp_dir).collect()}
    customer_summaries.store_daily_summaries(sales.where(f"NOT {day}"), tmp_dir)
    after = {r.day: bytes(r.customers) for r in spark.read.parquet(tmp_dir).collect()}
    assert len(after) == 150 and before.items() <= after.items()
    found = customer_summaries.customers_by_period(spark, tmp_dir).collect()
    assert len(found) == 15
    bought = [(r[0], r[1].month) for r in sales.collect()]
    for r in found:
        exact = len({c for c, m in bought if r.first_month.month <= m <= r.last_month.month})
        assert abs(r.customers - exact) <= 0.05 * exact
