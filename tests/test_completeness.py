"""Results cover all data: late, added and neighbouring files, whole history."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from marketlens import queries
from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators import quality
from marketlens.plans.batch_job import run_sales_cleaning_job
from marketlens.plans.incremental import IncrementalSalesStore
from marketlens.plans.sales import SalesPlan
from marketlens.sources.csv_io import write_fact_csv
from marketlens.sources.tables import TABLES, SourceError, load_table
from marketlens.streaming import queries as streams
from tests.test_plans import plan_text


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_stream_ignores_neighbouring_files(spark, sf001, tmp_dir):
    for name in ("order_payments.parquet", "order_payments.parquet_old"):
        shutil.copy(f"{sf001}/order_payments.parquet", f"{tmp_dir}/{name}")
    got = queries.streaming_payment_totals(spark, tmp_dir)
    assert rows(got) == rows(queries.payment_summary(spark, sf001))


def test_table_shows_rows_added_in_a_partition_folder(spark, sf001, tmp_dir):
    buyers, folder = pq.read_table(f"{sf001}/buyers.parquet"), f"{tmp_dir}/buyers.parquet/year=2017"
    os.makedirs(folder)
    pq.write_table(buyers.slice(0, 10), f"{folder}/a.parquet")
    assert load_table(spark, tmp_dir, "buyers").count() == 10
    pq.write_table(buyers.slice(10, 7), f"{folder}/b.parquet")
    assert load_table(spark, tmp_dir, "buyers").count() == 17


def test_daily_revenue_counts_items_that_came_before_their_order(spark, sf001, tmp_dir):
    orders = load_table(spark, sf001, "shop_orders")
    half = orders.where("hash(order_id) % 2 = 0")
    paths = f"{sf001}/order_items.parquet", f"{tmp_dir}/ck", f"{tmp_dir}/sink"
    first = streams.run_daily_revenue(spark, paths[0], half, *paths[1:])
    early = first.agg({"items": "sum"}).first()[0]
    late = streams.run_daily_revenue(spark, paths[0], orders, *paths[1:])
    assert early < late.agg({"items": "sum"}).first()[0]
    assert rows(late) == rows(queries.streaming_daily_revenue(spark, sf001))


def test_time_text_with_a_trailing_newline_is_not_a_time(spark):
    df = spark.createDataFrame([("2018-01-02 03:04:05",), ("2018-01-02 03:04:05\n",)], "t string")
    assert [r[0] is None for r in df.select(parse_timestamp("t")).collect()] == [False, True]


def test_times_in_another_format(spark):
    df = spark.createDataFrame([("02/01/2018 03:04",), ("31/02/2018 03:04",), ("2018-01-02 03:04:05",)], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t", "dd/MM/yyyy HH:mm")).collect()]
    assert str(got[0]) == "2018-01-02 03:04:00" and got[1:] == [None, None]


def test_csv_without_a_required_column_stops(spark, tmp_dir):
    with open(f"{tmp_dir}/buyers.csv", "w") as f:
        f.write("customer_id,customer_city\nc1,town\n")
    with pytest.raises(SourceError):
        load_table(spark, tmp_dir, "buyers", "csv")


def test_job_reads_exports_under_their_own_names(spark, sf001, tmp_dir):
    paths = {}
    for table in TABLES:
        paths[table] = f"{tmp_dir}/export of {table}.csv"
        write_fact_csv(load_table(spark, sf001, table), paths[table])
    got = run_sales_cleaning_job(spark, tmp_dir, f"{tmp_dir}/from_csv", fmt="csv", paths=paths)
    want = run_sales_cleaning_job(spark, sf001, f"{tmp_dir}/from_parquet")
    assert rows(got.outputs) == rows(want.outputs) and got.cleaning_log == want.cleaning_log


def test_reports_read_stored_distinct_rows(spark, sf001):
    for query in (queries.clean_sales, queries.customer_rfm, queries.summary_statistics):
        text = plan_text(query(spark, sf001))
        assert "review_comment_message" not in text.replace("ReadSchema", "") or "SortMergeJoin" not in text
        assert "order_reviews.parquet" not in text


def test_store_refuses_other_settings_and_replaces_a_corrected_batch(spark, sf001, tmp_dir):
    tables = {t: load_table(spark, sf001, t) for t in TABLES}
    store = IncrementalSalesStore(spark, f"{tmp_dir}/store", buckets=4)
    store.merge_batch("all", tables)
    with pytest.raises(ValueError, match="built with"):
        IncrementalSalesStore(spark, f"{tmp_dir}/store", buckets=8)
    one = store.read_fact().select("order_id").first()[0]
    fewer = tables["order_items"].where(f"order_id = '{one}'")
    store.merge_batch("all", {"order_items": fewer})
    assert {r[0] for r in store.read_fact().select("order_id").collect()} == {one}


def test_merge_joins_only_the_orders_it_touches(spark, sf001, tmp_dir):
    tables = {t: load_table(spark, sf001, t) for t in TABLES}
    store = IncrementalSalesStore(spark, f"{tmp_dir}/store", buckets=4, compact_every=2)
    store.merge_batch("all", tables)
    before = store.read_fact()
    one = before.select("order_id").first()[0]
    paid = spark.createDataFrame([(one, 99, "voucher", 24, 1000)], tables["order_payments"].columns)
    paid = paid.select(*(paid[f.name].cast(f.dataType) for f in tables["order_payments"].schema))
    others = rows(before.where(f"order_id <> '{one}'"))
    store.merge_batch("late", {"order_payments": paid})
    assert {r[0] for r in spark.read.parquet(f"{tmp_dir}/store/sales/version=2").select("order_id").collect()} == {one}
    for _ in range(2):  # before and after the table is written whole
        now = store.read_fact()
        assert rows(now.where(f"order_id <> '{one}'")) == others
        assert {r[0] for r in now.where(f"order_id = '{one}'").select("payment_installments").collect()} == {24}
        store.merge_batch("late", {"order_payments": paid})
    assert store._current_versions() == (4, 5)


def test_log_counts_the_cells_that_stay_missing(spark, sf001):
    plan = SalesPlan.load(spark, sf001)
    log = {r.step: r.rows for r in quality.cleaning_log(plan.counted_stages).collect()}
    missing = plan.stages.trimmed.where("review_score IS NULL").count()
    assert log.get("review_score_filled", 0) == missing
