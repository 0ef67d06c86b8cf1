"""CSV input and output, the batch job, the order quarantine and the streams."""

import os
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketlens import queries, sql
from tests import compare
from marketlens.operators import validation
from marketlens.plans.batch_job import OUTPUTS, run_sales_cleaning_job
from marketlens.sources.csv_io import scan_csv, write_fact_csv
from marketlens.sources.schemas import SCHEMAS
from marketlens.sources.tables import SourceError, load_table
from marketlens.streaming import queries as streams
from marketlens.streaming.common import read_upserted, upsert_log_writer
from tests.conftest import duck


def test_csv_round_trip_keeps_quotes_newlines_and_nulls(spark, tmp_dir):
    # Made-up review comments holding awkward characters for the CSV writer.
    comment = 'one, "two"\nthree \\'
    rows = [("r1", "o1", 5, comment, "2018-01-01 00:00:00"),
            ("r2", "o2", None, "na", "2018-01-01 00:00:00"),
            ("r3", "o3", 3, None, "2018-01-01 00:00:00")]
    df = spark.createDataFrame(rows, SCHEMAS["order_reviews"])
    path = f"{tmp_dir}/reviews"
    write_fact_csv(df.coalesce(1), path)
    back = scan_csv(spark, path, SCHEMAS["order_reviews"]).collect()
    got = {r.review_id: (r.review_score, r.review_comment_message) for r in back}
    assert got == {"r1": (5, comment), "r2": (None, "na"), "r3": (3, None)}


def test_csv_reader_nulls_missing_tokens_and_keeps_zip_text(spark, tmp_dir):
    text = ("customer_id,customer_zip_code_prefix,customer_city,customer_state\n"
            "c1,01234,NA,SP\nc2,,na,N/A\n")
    Path(tmp_dir, "buyers.csv").write_text(text)
    got = {r.customer_id: tuple(r)[1:] for r in load_table(spark, tmp_dir, "buyers", "csv")
           .collect()}
    assert got == {"c1": ("01234", None, "SP"), "c2": (None, "na", None)}


def test_missing_table_or_column_stops(spark, tmp_dir):
    import pytest

    with pytest.raises(SourceError):
        load_table(spark, tmp_dir, "buyers")
    spark.createDataFrame([("c1",)], "customer_id string").write.parquet(
        f"{tmp_dir}/buyers.parquet")
    with pytest.raises(SourceError):
        load_table(spark, tmp_dir, "buyers")


def test_batch_job_writes_outputs_and_reruns_cleanly(spark, sf001, tmp_dir):
    out = f"{tmp_dir}/out"
    first = {r.output: r.rows for r in run_sales_cleaning_job(spark, sf001, out).outputs.collect()}
    again = {r.output: r.rows for r in run_sales_cleaning_job(spark, sf001, out).outputs.collect()}
    assert first == again and set(first) == set(OUTPUTS)
    assert first["summary_statistics"] == 10
    assert first["sales_fact"] == queries.sales_fact_features(spark, sf001).count()
    for name in ("category_summary", "monthly_trend", "summary_statistics"):
        parts = [p for p in os.listdir(f"{out}/{name}") if p.endswith(".csv")]
        assert len(parts) == 1
    lines = Path(out, "category_summary", parts_of(out, "category_summary")).read_text().splitlines()
    assert lines[0] == "category,order_count,total_revenue,avg_rating"
    want = [r.category for r in queries.category_summary(spark, sf001).collect()]
    assert [ln.split(",")[0] for ln in lines[1:]] == want
    stats = Path(out, "summary_statistics", parts_of(out, "summary_statistics")).read_text()
    assert stats.splitlines()[1].startswith("Total Orders,")


def parts_of(out, name):
    return next(p for p in os.listdir(f"{out}/{name}") if p.endswith(".csv"))


def test_quarantine_split_covers_every_row(spark, odd, tmp_dir):
    orders = load_table(spark, odd, "shop_orders")
    validation.write_split(orders, f"{tmp_dir}/valid", f"{tmp_dir}/bad")
    valid = spark.read.parquet(f"{tmp_dir}/valid").count()
    bad = spark.read.parquet(f"{tmp_dir}/bad")
    assert valid + bad.count() == orders.count()
    assert set(r.reason for r in bad.select("reason").distinct().collect()) <= {
        "null_customer", "bad_status", "bad_purchase_time", "bad_delivery_time",
        "delivered_before_purchase"}


def _split_into_files(src, dest, parts, repeat_late=True):
    """Write a table as several files, as if it arrived in pieces; optionally
    the last piece repeats rows of the first (late exact repeats)."""
    t = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    step = (t.num_rows + parts - 1) // parts
    pieces = [t.slice(i * step, step) for i in range(parts)]
    if repeat_late:
        import pyarrow as pa

        pieces[-1] = pa.concat_tables([pieces[-1], pieces[0].slice(0, 50)])
    return pieces


def _batch_rows(con, name):
    return compare.rows_of(con.sql(sql.reference_sql(name)).fetchall())


def _run_in_two_halves(spark, tmp_dir, table, pieces, run):
    """Deliver half the files, run, deliver the rest, run again (a restart)."""
    src = f"{tmp_dir}/{table}"
    os.makedirs(src, exist_ok=True)
    half = len(pieces) // 2
    for i, p in enumerate(pieces[:half]):
        pq.write_table(p, f"{src}/part-{i:03d}.parquet")
    ck, sink = f"{tmp_dir}/ck", f"{tmp_dir}/sink"
    run(src, ck, sink).count()
    for i, p in enumerate(pieces[half:], start=half):
        pq.write_table(p, f"{src}/part-{i:03d}.parquet")
    first = run(src, ck, sink)
    rerun = run(src, ck, sink)
    return (compare.rows_of([tuple(r) for r in first.collect()]),
            compare.rows_of([tuple(r) for r in rerun.collect()]))


def test_stream_item_dedup_restarts_without_repeats(spark, sf001, tmp_dir):
    pieces = _split_into_files(f"{sf001}/order_items.parquet", tmp_dir, 4)
    got, rerun = _run_in_two_halves(
        spark, tmp_dir, "order_items", pieces,
        lambda src, ck, sink: streams.run_item_dedup(spark, src, ck, sink, 1))
    want = _batch_rows(duck(sf001), "dedupe_order_items")
    assert not compare.diff_multisets(got, want)
    assert not compare.diff_multisets(rerun, want)


def test_stream_daily_revenue_restarts(spark, sf001, tmp_dir):
    pieces = _split_into_files(f"{sf001}/order_items.parquet", tmp_dir, 4)
    orders = load_table(spark, sf001, "shop_orders")
    got, _ = _run_in_two_halves(
        spark, tmp_dir, "order_items", pieces,
        lambda src, ck, sink: streams.run_daily_revenue(spark, src, orders, ck, sink, 1))
    assert not compare.diff_multisets(got, _batch_rows(duck(sf001), "streaming_daily_revenue"))


def test_stream_review_scores_restarts(spark, sf001, tmp_dir):
    pieces = _split_into_files(f"{sf001}/order_reviews.parquet", tmp_dir, 4)
    got, _ = _run_in_two_halves(
        spark, tmp_dir, "order_reviews", pieces,
        lambda src, ck, sink: streams.run_review_scores(spark, src, ck, sink, 1))
    assert not compare.diff_multisets(got, _batch_rows(duck(sf001), "streaming_review_scores"))


def test_stream_payment_totals_upserts(spark, sf001, tmp_dir):
    pieces = _split_into_files(f"{sf001}/order_payments.parquet", tmp_dir, 4, repeat_late=False)
    got, rerun = _run_in_two_halves(
        spark, tmp_dir, "order_payments", pieces,
        lambda src, ck, sink: streams.run_payment_totals(spark, src, ck, sink, 1))
    want = _batch_rows(duck(sf001), "payment_summary")
    assert not compare.diff_multisets(got, want)
    assert not compare.diff_multisets(rerun, want)


def test_csv_sources_give_the_same_reports(spark, sf001, tmp_dir):
    from marketlens.operators import reports
    from marketlens.plans.sales import SalesPlan
    from marketlens.sources.tables import TABLES, load_sources, source_row_counts

    parquet = load_sources(spark, sf001)
    for name in TABLES:
        write_fact_csv(parquet.table(name).coalesce(1), f"{tmp_dir}/{name}.csv")
    csv = load_sources(spark, tmp_dir, "csv")
    def counts(s):
        return sorted(tuple(r) for r in source_row_counts(s).collect())

    assert counts(csv) == counts(parquet)
    want = reports.category_summary(SalesPlan(parquet).fact).collect()
    got = reports.category_summary(SalesPlan(csv).fact).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def _batches(spark, data_dir, n):
    from marketlens.sources.tables import TABLES, load_sources

    s = load_sources(spark, data_dir)
    out = []
    for b in range(n):
        part = {}
        for t in TABLES:
            df = s.table(t)
            part[t] = df.where(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n)) == b)
        out.append(part)
    return out


def test_written_fact_reads_back_exactly(spark, sf01, tmp_dir):
    from marketlens.sources.csv_io import read_written_csv

    fact = queries.sales_fact_features(spark, sf01)
    out = f"{tmp_dir}/fact"
    write_fact_csv(fact, out)
    back = read_written_csv(spark, out, fact.schema)
    got = compare.rows_of([tuple(r) for r in back.collect()])
    want = compare.rows_of([tuple(r) for r in fact.collect()])
    assert not compare.diff_multisets(got, want)
    comments = [r.review_comment_message for r in back.select("review_comment_message").collect()]
    assert any(c is not None and "\n" in c for c in comments)
    assert any(c == "" for c in comments) and any(c is None for c in comments)


def test_continuous_payment_stream_keeps_totals_current(spark, sf001, tmp_dir):
    pieces = _split_into_files(f"{sf001}/order_payments.parquet", tmp_dir, 3, repeat_late=False)
    src, ck, sink = f"{tmp_dir}/payments", f"{tmp_dir}/ck", f"{tmp_dir}/sink"
    os.makedirs(src)
    pq.write_table(pieces[0], f"{src}/part-000.parquet")
    q = streams.start_payment_totals(spark, src, ck, sink, once=False)
    try:
        q.processAllAvailable()
        for i, p in enumerate(pieces[1:], start=1):
            pq.write_table(p, f"{src}/part-{i:03d}.parquet")
        q.processAllAvailable()
    finally:
        q.stop()
    got = compare.rows_of([tuple(r) for r in streams.read_upserted(
        spark, sink, ["order_id"], streams.PAYMENT_COLUMNS).collect()])
    assert not compare.diff_multisets(got, _batch_rows(duck(sf001), "payment_summary"))


def test_reports_over_the_stored_fact_equal_the_lazy_ones(spark, sf001, tmp_dir):
    from marketlens.operators import reports
    from marketlens.plans.sales import SalesPlan, store_fact

    plan = SalesPlan.load(spark, sf001)
    stored = store_fact(plan.fact, f"{tmp_dir}/fact")
    assert stored.columns == plan.fact.columns
    for report in (reports.category_summary, reports.monthly_trend, reports.revenue_totals):
        got = compare.rows_of([tuple(r) for r in report(stored).collect()])
        want = compare.rows_of([tuple(r) for r in report(plan.fact).collect()])
        assert not compare.diff_multisets(got, want, ordered=True, tolerance=0)


def test_upsert_log_is_compacted(spark, tmp_dir):
    """The current table equals the whole log, read from few files."""
    write = upsert_log_writer(tmp_dir, ["k"], compact_every=3)
    expected = {}
    for batch in [0, 1, 2, 3, 2, 3, 4, 5]:  # batches 2 and 3 are replayed
        changed = {batch: f"new {batch}", batch // 2: f"changed by {batch}"}
        expected |= changed
        write(spark.createDataFrame(list(changed.items()), "k int, v string"), batch)
        current = read_upserted(spark, tmp_dir, ["k"], ["k", "v"])
        if batch >= 4:
            assert {r.k: r.v for r in current.collect()} == expected
    assert all("/_current/5/" in name for name in current.inputFiles())
