"""Column functions on boundary values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions import formatting, labels
from marketlens.functions.calendar import calendar_columns
from marketlens.functions.money import convert_whole
from marketlens.functions.timestamps import parse_timestamp, whole_days_between


def one_col(spark, values, type_):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_parse_timestamp_accepts_only_the_exact_shape(spark):
    texts = ["2018-01-02 03:04:05", "2018-01-03", "2018-02-30 00:00:00", "x",
             "2018-01-02T03:04:05", " 2018-01-02 03:04:05", "", "0000-00-00 00:00:00",
             "2018-01-02 24:00:00", None]
    got = [r[0] for r in one_col(spark, texts, "string").select(parse_timestamp("v")).collect()]
    assert got[0] == dt.datetime(2018, 1, 2, 3, 4, 5)
    assert got[1:] == [None] * (len(texts) - 1)


def test_whole_days_round_down(spark):
    rows = [("2018-01-01 23:00:00", "2018-01-02 01:00:00", 0),
            ("2018-01-01 00:00:00", "2018-01-08 23:59:59", 7),
            ("2018-01-02 01:00:00", "2018-01-02 00:00:00", -1),
            ("2018-01-02 01:00:00", None, None)]
    df = spark.createDataFrame(rows, "a string, b string, want int")
    out = df.select(whole_days_between(parse_timestamp("a"), parse_timestamp("b")).alias("d"),
                    "want").collect()
    assert [r["d"] for r in out] == [r["want"] for r in out]


@pytest.mark.parametrize("fn,type_,cases", [
    (labels.delivery_category, "int",
     [(None, "Unknown"), (-1, "Fast"), (7, "Fast"), (8, "Normal"), (14, "Normal"), (15, "Slow"),
      (21, "Slow"), (22, "Very Slow")]),
    (labels.satisfaction, "double",
     [(None, "No Review"), (4.5, "Excellent"), (5.0, "Excellent"), (4.0, "Good"),
      (3.0, "Average"), (3.5, "Average"), (2.5, "Poor")]),
    (labels.product_size, "double",
     [(None, "Unknown"), (0.0, "Mini"), (99.0, "Mini"), (100.0, "Regular"), (499.0, "Regular"),
      (500.0, "Large")]),
    (labels.installment_category, "int",
     [(None, "Cash/Single"), (1, "Cash/Single"), (0, "Short-term"), (2, "Short-term"),
      (3, "Short-term"), (4, "Medium-term"), (6, "Medium-term"), (7, "Long-term")]),
    (labels.price_segment, "decimal(18,2)",
     [(-1, None), (0, None), (0.01, "Budget"), (50, "Budget"), (50.01, "Mid-range"),
      (150, "Mid-range"), (150.01, "Premium"), (500, "Premium"), (500.01, "Luxury"),
      (None, None)]),
    (labels.season, "int", [(12, "Summer"), (3, "Fall"), (6, "Winter"), (9, "Spring")]),
    (labels.vn_season, "int",
     [(12, "Q1-TetSeason"), (3, "Q2-SummerPrep"), (6, "Q3-MidYear"), (9, "Q4-YearEnd")]),
])
def test_labels(spark, fn, type_, cases):
    from decimal import Decimal

    values = [Decimal(str(v)) if type_.startswith("decimal") and v is not None else v
              for v, _ in cases]
    got = [r[0] for r in one_col(spark, values, type_).select(fn("v")).collect()]
    assert got == [want for _, want in cases]


def test_converted_amounts_round_half_to_even(spark):
    from decimal import Decimal

    df = one_col(spark, [Decimal("19.99")], "decimal(18,2)")
    assert df.select(convert_whole("v", 23000)).first()[0] == 459770
    df = one_col(spark, [Decimal("0.50"), Decimal("1.50"), Decimal("2.50")], "decimal(18,2)")
    assert [r[0] for r in df.select(convert_whole("v", 1)).collect()] == [0, 2, 2]


def test_calendar_parts_use_iso_week_and_monday_zero(spark):
    df = spark.createDataFrame([("2017-01-01 10:00:00",)], "t string")
    cols = calendar_columns(parse_timestamp("t"))
    r = df.select(*[c.alias(n) for n, c in cols.items()]).first()
    assert (r.order_year, r.order_dayofweek, r.order_week, r.month_name, r.quarter,
            r.is_weekend, r.season, r.vn_season) == (2017, 6, 52, "January", 1, 1, "Summer",
                                                     "Q1-TetSeason")


def test_formatting_follows_binary_half_even(spark):
    df = spark.createDataFrame([(1234.5, 0.125, 2.675, 96.44)], "a double, b double, c double, d double")
    r = df.select(formatting.currency("a", True), formatting.currency("a", False),
                  formatting.fixed("b", 2), formatting.fixed("c", 2),
                  formatting.percent("d", 1), formatting.score_of_five("a")).first()
    assert list(r) == ["$1,234.50", "$1234.50", "0.12", "2.67", "96.4%", "1234.50/5.0"]


def test_grouped_integer(spark):
    df = spark.createDataFrame([(1234567,)], "n bigint")
    assert df.select(formatting.grouped_integer("n")).first()[0] == "1,234,567"
    assert df.select(formatting.grouped_integer(F.lit(0))).first()[0] == "0"
