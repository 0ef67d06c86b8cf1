"""Reports over one small made-up shop, with all figures worked out by hand.

Order o1 has two items and a known buyer; o2 has a repeated item row, two
reviews and a buyer without a state; o3 has an unknown buyer, no payment, no
review and no delivery. February has no orders. Every item costs 100.
"""

from datetime import date
from decimal import Decimal as D

import pytest

from marketlens.operators import analytics, quality, reports
from marketlens.plans.sales import SalesPlan
from marketlens.sources.tables import TABLES
from tests.helpers import sources, translation

LATE = (1 + 2 + 3.5) / 3  # two reviews of o2, and the median of 1, 2, 5, 5 for o3


@pytest.fixture(scope="module")
def plan(spark):
    item = ("o2", 1, "p2", "s2", None, D(100), D(20))
    return SalesPlan(sources(
        spark,
        shop_orders=[("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-05 10:00:00"),
                     ("o2", "c2", "delivered", "2018-03-03 10:00:00", "2018-04-02 10:00:00"),
                     ("o3", "c9", "delivered", "2018-03-04 12:00:00", None)],
        order_items=[("o1", 1, "p1", "s1", None, D(100), D(10)), ("o1", 2, "p1", "s1", None, D(100), D(10)),
                     item, item, ("o3", 1, "p1", "s2", None, D(100), D(0))],
        order_payments=[("o1", 1, "credit_card", 1, D(220)), ("o2", 1, "boleto", 1, D(120))],
        order_reviews=[("r1", "o1", 5, "good", "2018-01-06 00:00:00"), ("r2", "o2", 1, "late", "2018-04-03 00:00:00"),
                       ("r2", "o2", 2, "late", "2018-04-03 00:00:00")],
        buyers=[("c1", "01000", "alta", "SP"), ("c2", "02000", "baixa", None)],
        products=[("p1", "beleza_saude", 50.0, 1.0, 1.0, 1.0), ("p2", "perfumaria", 600.0, 1.0, 1.0, 1.0),
                  ("p3", "unheard_of", 1.0, 1.0, 1.0, 1.0)],
        category_translation=translation()))


def found(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


def expected(*rows):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in rows}


@pytest.mark.parametrize("report, rows", [
    (analytics.state_revenue, [("SP", 2, 1, 1, D(220), 5.0), (None, 3, 2, 2, D(340), LATE)]),
    (analytics.delivery_performance_by_state, [("SP", 1, 4.0, 0.0, 0), (None, 1, 30.0, 1.0, 1)]),
    (analytics.satisfaction_by_delivery, [("Fast", 2, 5.0, 0.0), ("Very Slow", 2, 1.5, 1.0), ("Unknown", 1, 3.5, 0.0)]),
    (analytics.price_segment_mix, [("health_beauty", "Mid-range", 3, D(320), 1.0),
                                   ("perfumery", "Mid-range", 2, D(240), 1.0)]),
    (analytics.category_monthly_revenue, [("health_beauty", 2018, 1, 2, 1, D(220)), ("perfumery", 2018, 3, 2, 1, D(240)),
                                          ("health_beauty", 2018, 3, 1, 1, D(100))]),
    (analytics.seasonal_revenue, [("Summer", "Q1-TetSeason", 2, 1, D(220)), ("Fall", "Q2-SummerPrep", 3, 2, D(340))]),
    (analytics.weekday_sales, [(0, 0, 2, 1, D(220), 110.0), (5, 1, 2, 1, D(240), 120.0), (6, 1, 1, 1, D(100), 100.0)]),
    (analytics.seller_scorecard, [("s1", 2, 1, D(220), 5.0, 4.0, 0.0), ("s2", 3, 2, D(340), LATE, 30.0, 1.0)]),
    (analytics.freight_share_by_state, [("SP", 2, D(200), D(20), 20 / 220, 10.0), (None, 3, D(300), D(40), 40 / 340, 40 / 3)]),
    (analytics.customer_rfm, [("c1", 62, 1, D(220)), ("c2", 1, 1, D(240)), ("c9", 0, 1, D(100))]),
    (quality.distinct_counts, [(3, 2, 3)]),
    (quality.date_range, [(date(2018, 1, 1), date(2018, 3, 4), 62)]),
    (quality.value_ranges, [("price", 100.0, 100.0), ("review_score", 1.0, 5.0)]),
    (quality.null_profile, [("price", 0, 0.0), ("revenue", 0, 0.0), ("review_score", 0, 0.0), ("delivery_days", 1, 20.0)]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_report(plan, report, rows):
    assert found(report(plan.fact)) == expected(*rows)


def test_counts_around_the_cleaning(plan):
    assert plan.joined.count() == 7
    assert quality.duplicate_count(plan.lazy_stages.complete).first()[0] == 2
    assert found(reports.retention_rate(plan.fact, plan.chosen_items)) == {(5, 5, 100.0)}


def test_audits(plan):
    s = plan.sources
    dangling = quality.referential_integrity_audit(s.shop_orders, s.order_items, s.order_payments, s.order_reviews,
                                                   s.buyers, s.products, s.category_translation)
    assert {r["check"]: r["rows"] for r in dangling.collect() if r["rows"]} == {
        "orders_unknown_customer": 1, "products_untranslated": 1, "orders_without_payments": 1,
        "orders_without_reviews": 1}
    keys = {r["table"]: tuple(r)[1:] for r in quality.duplicate_key_audit({t: s.table(t) for t in TABLES}).collect()}
    assert keys["order_items"] == (5, 4, 1, 4, 0) and keys["order_reviews"] == (3, 3, 0, 2, 1)
