"""CSV exports with marks, times and labels of their own (made-up rows)."""

import dataclasses
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_CONFIG
from marketlens.functions.timestamps import parse_timestamp
from marketlens.operators.features import add_features
from marketlens.sources.tables import SourceError, load_table


def test_quoted_text_survives(spark, tmp_dir):
    file = Path(tmp_dir) / "ratings 2018.csv"
    file.write_bytes(b'order_id,review_id,review_score,review_comment_message,review_creation_date\n'
                     b'o1,r1,5,"",2018-01-01\no2,r2,,,2018-01-01\no3,r3,4,NA,2018-01-01\n'
                     b'o4,r4,x," a ""b""\r\n, c\\ ",2018-01-01\n')
    got = {r.order_id: (r.review_score, r.review_comment_message)
           for r in load_table(spark, tmp_dir, "order_reviews", "quoted_csv", str(file)).collect()}
    assert got == {"o1": (5, ""), "o2": (None, None), "o3": (4, "NA"), "o4": (None, ' a "b"\r\n, c\\ ')}
    file.write_text("order_id,review_id\no1,r1\n")
    with pytest.raises(SourceError, match="review_score"):
        load_table(spark, tmp_dir, "order_reviews", "quoted_csv", str(file))


def test_times_of_any_shape_know_no_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:  # Berlin's clocks skipped this half hour
        df = spark.createDataFrame([("25/03/2018 02:30:00",), ("30/02/2018 02:30:00",), ("5/3/2018 02:30:00",)], "t string")
        got = [str(r[0]) for r in df.select(parse_timestamp("t", "dd/MM/yyyy HH:mm:ss")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == ["2018-03-25 02:30:00", "None", "None"]


def test_price_bands_and_seasons_are_parameters(spark, sf001):
    from marketlens.queries import clean_sales

    config = dataclasses.replace(DEFAULT_CONFIG, price_bands=(("Low", 100), ("High", None)),
                                 seasons=(("Cold", (10, 11, 12, 1, 2, 3)),), season_other="Warm")
    rows = add_features(clean_sales(spark, sf001), config)
    wrong = rows.where((F.col("price_segment") != F.when(F.col("price") <= 100, "Low").otherwise("High"))
                       | (F.col("season") != F.when(F.col("order_month").between(4, 9), "Warm").otherwise("Cold")))
    assert rows.count() > 0 and wrong.count() == 0


def test_a_large_export_is_read_by_several_tasks(spark, tmp_dir):
    """Made-up products; only tables with free text need whole files."""
    file = Path(tmp_dir) / "products.csv"
    file.write_text("product_id,product_category_name,product_weight_g,product_length_cm,product_height_cm,product_width_cm\n"
                    + "".join(f'p{i},"",{i},1,1,1\n' for i in range(50000)))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200KB")
    try:
        products = load_table(spark, tmp_dir, "products", "quoted_csv", str(file))
        assert products.rdd.getNumPartitions() > 1 and products.where("product_category_name = ''").count() == 50000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
