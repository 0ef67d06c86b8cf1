"""Streams over the feeds give one result, however the feed is cut, ordered or
repeated, and whether or not they stop in between."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marketlens import queries
from marketlens.sources.schemas import FEEDS
from marketlens.streaming import feeds
from tests.test_completeness import rows

PARTS = 5


def at(text):
    return datetime.fromisoformat(f"2018-{text}")


def deliver(source, folder, parts):
    """Write the given parts of a feed: every fifth row each, the last rows
    first, and the first row of the feed with every part."""
    feed = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    for k in parts:
        part = feed.take(list(range(feed.num_rows - 1 - k, -1, -PARTS)))
        pq.write_table(pa.concat_tables([part, feed.slice(0, 1)]), f"{folder}/part-{k}.parquet")


@pytest.mark.parametrize("name,tables,run", [
    ("streaming_weekly_sales", ["item_arrivals"], feeds.run_weekly_sales),
    ("streaming_payment_match", ["item_arrivals", "order_updates"], feeds.run_payment_matches),
    ("streaming_overdue_orders", ["order_updates"], feeds.run_overdue_orders),
    ("streaming_shop_visits", ["events"], feeds.run_shop_visits),
    ("order_tracking_job", ["order_updates"], feeds.run_order_history)])
def test_batches_and_restarts_change_nothing(spark, sf001, tmp_dir, name, tables, run):
    folders = [f"{tmp_dir}/{t}" for t in tables]
    for parts in (range(2), range(2, PARTS), ()):
        for table, folder in zip(tables, folders):
            deliver(f"{sf001}/{table}.parquet", folder, parts)
        got = run(spark, *folders, f"{tmp_dir}/checkpoint", f"{tmp_dir}/sink", 1)
    assert rows(got) == rows(getattr(queries, name)(spark, sf001))


def feed(spark, folder, name, values, part=0):
    spark.createDataFrame(values, FEEDS[name]).coalesce(1).write.parquet(f"{folder}/{part}")
    return f"{folder}/*"


def test_an_item_is_late_for_one_window_and_in_time_for_the_next(spark, tmp_dir):
    """Made-up arrivals: bought on 1 May, delivered by the feed on 5 May."""
    path = feed(spark, f"{tmp_dir}/feed", "item_arrivals", [
        ("a", 1, Decimal(10), Decimal(1), at("05-01 09:00"), at("05-05 00:00")), ("b", 1, Decimal(5), None, at("05-02 09:00"), at("05-02 09:00")),
        ("b", 1, Decimal(7), Decimal(7), at("05-02 09:00"), at("05-06 00:00"))])
    got = {r.day: tuple(r)[1:] for r in feeds.run_weekly_sales(spark, path, f"{tmp_dir}/ck", f"{tmp_dir}/sink").collect()}
    assert got == {date(2018, 5, 1): (0, 0, 1, 11), date(2018, 5, 2): (1, 0, 1, 11), date(2018, 5, 3): (2, 11, 0, 0)}
    late = feeds.read_late_items(spark, f"{tmp_dir}/sink").collect()
    assert [(r.order_id, r.first_missed, r.last_missed) for r in late] == [("a", date(2018, 5, 1), date(2018, 5, 2))]


def test_alerts_go_by_what_had_arrived(spark, tmp_dir):
    """Made-up orders: never heard of again, delivered in time but reported
    late, canceled at the last second, and one that is not due yet."""
    start, due = at("03-01 10:00"), at("03-22 10:00")
    path = feed(spark, f"{tmp_dir}/feed", "order_updates", [
        ("silent", "placed", start, start), ("late report", "placed", start, start),
        ("late report", "delivered", at("03-05 00:00"), due + timedelta(seconds=1)), ("canceled", "placed", start, start),
        ("canceled", "canceled", due, due), ("late row", "placed", start, at("03-25 00:00")),
        ("not due", "placed", at("03-20 00:00"), at("03-20 00:00")), ("odd", "PLACED", start, start)])
    got = feeds.run_overdue_orders(spark, path, f"{tmp_dir}/ck", f"{tmp_dir}/sink").collect()
    assert {r.order_id: r.alert_at for r in got} == {"silent": due, "late report": due, "late row": at("03-25 00:00")}


def test_a_late_update_corrects_the_history(spark, tmp_dir):
    """Made-up updates in two batches; unusable rows keep their repeats."""
    def run(part, values):
        path = feed(spark, f"{tmp_dir}/feed", "order_updates", values, part)
        return rows(feeds.run_order_history(spark, path, f"{tmp_dir}/ck", f"{tmp_dir}/sink"))

    day = lambda d: at(f"06-{d:02} 00:00")
    assert run(0, [("a", "delivered", day(9), day(9)), ("a", "placed", day(1), day(9)), ("a", "paid", None, day(9)),
                   ("a", "paid", None, day(9)), ("b", "Paid", day(2), day(9))]) == [
        ("a", 1, "placed", day(1), day(9)), ("a", 2, "delivered", day(9), None)]
    assert run(1, [("a", "paid", day(1), day(12)), ("a", "placed", day(1), day(12))]) == [
        ("a", 1, "placed", day(1), day(1)), ("a", 2, "paid", day(1), day(9)), ("a", 3, "delivered", day(9), None)]
    quarantine = spark.read.parquet(f"{tmp_dir}/sink/quarantine")
    assert sorted(r.reason for r in quarantine.collect()) == ["no time", "no time", "unknown status"]


def test_a_late_event_joins_two_visits(spark, tmp_dir):
    """Made-up events of one user: 10:00 and 10:50, then one at 10:25."""
    def run(part, *events):
        values = [(i, at(f"01-01 {time}"), user, kind, None, None) for i, time, user, kind in events]
        path = feed(spark, f"{tmp_dir}/feed", "events", values, part)
        return rows(feeds.run_shop_visits(spark, path, f"{tmp_dir}/ck", f"{tmp_dir}/sink"))

    first = run(0, (1, "10:00", 7, "view"), (2, "10:50", 7, "purchase"), (2, "10:50", 7, "purchase"), (3, "11:20", 7, "view"),
                (4, "10:00", None, "view"))
    assert first == [(7, at(f"01-01 {a}"), at(f"01-01 {a}"), 1, n) for a, n in (("10:00", 0), ("10:50", 1), ("11:20", 0))]
    assert run(1, (5, "10:25", 7, "view")) == [(7, at("01-01 10:00"), at("01-01 10:50"), 3, 1),
                                               (7, at("01-01 11:20"), at("01-01 11:20"), 1, 0)]
