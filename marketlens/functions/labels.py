"""Rule-based labels: value sets and ordered threshold rules.

``map_labels`` and ``bucketize`` generate a ``CASE WHEN`` chain, and the named
labels below are their instances with the rules of the analysis.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPS = {"<": operator.lt, "<=": operator.le, ">": operator.gt, ">=": operator.ge,
        "==": operator.eq}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_labels(col: str | Column, groups: Sequence[tuple[str, Sequence]],
               default: str | None = None) -> Column:
    """Label a value by the first group whose value set holds it."""
    c = _col(col)
    expr = None
    for label, values in groups:
        cond = c.isin(*values)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


def bucketize(col: str | Column, rules: Sequence[tuple[str, object, str]],
              default: str | None = None, null_label: str | None = None) -> Column:
    """Label a value by the first matching ``(op, threshold, label)`` rule.

    ``null_label`` is tested first; without it a NULL falls through every rule
    to the default. Each rule names its own comparison, so left- and
    right-closed bins can be mixed.
    """
    c = _col(col)
    expr = F.when(c.isNull(), F.lit(null_label)) if null_label is not None else None
    for op, threshold, label in rules:
        cond = _OPS[op](c, F.lit(threshold))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if default is not None else expr


# Month groups of the two season labels (the second set names seasons of the
# Vietnamese retail calendar; its prefixes are not calendar quarters).
SEASONS = (("Summer", (12, 1, 2)), ("Fall", (3, 4, 5)), ("Winter", (6, 7, 8)))
SEASON_OTHER = "Spring"
VN_SEASONS = (("Q1-TetSeason", (12, 1, 2)), ("Q2-SummerPrep", (3, 4, 5)),
              ("Q3-MidYear", (6, 7, 8)))
VN_SEASON_OTHER = "Q4-YearEnd"

# Price segments by their upper ends, which belong to them; the last has none.
PRICE_BANDS = (("Budget", 50), ("Mid-range", 150), ("Premium", 500), ("Luxury", None))


def season(month: str | Column, seasons: Sequence[tuple[str, Sequence]] = SEASONS,
           other: str | None = SEASON_OTHER) -> Column:
    """Season of a month number, by default of the southern hemisphere."""
    return map_labels(month, seasons, other)


def vn_season(month: str | Column) -> Column:
    """Retail season label of a month number."""
    return map_labels(month, VN_SEASONS, VN_SEASON_OTHER)


def price_segment(price: str | Column,
                  bands: Sequence[tuple[str, float | None]] = PRICE_BANDS) -> Column:
    """Label of the first band that reaches up to the price; NULL for a NULL,
    zero or negative price."""
    c = _col(price)
    expr = F.when(c <= 0, F.lit(None).cast("string"))
    for label, upper in bands:
        expr = expr.when(c.isNotNull() if upper is None else c <= upper, F.lit(label))
    return expr


def delivery_category(days: str | Column) -> Column:
    """Delivery speed class of whole delivery days."""
    return bucketize(days, [("<=", 7, "Fast"), ("<=", 14, "Normal"), ("<=", 21, "Slow")],
                     default="Very Slow", null_label="Unknown")


def satisfaction(score: str | Column) -> Column:
    """Satisfaction level of a (possibly fractional) review score."""
    return bucketize(score, [(">=", 4.5, "Excellent"), (">=", 4.0, "Good"), (">=", 3.0, "Average")],
                     default="Poor", null_label="No Review")


def product_size(weight: str | Column) -> Column:
    """Size class of a product weight in grams; lower bin ends inclusive."""
    return bucketize(weight, [("<", 100, "Mini"), ("<", 500, "Regular")],
                     default="Large", null_label="Unknown")


def installment_category(installments: str | Column) -> Column:
    """Payment term class of an instalment count, first matching rule wins."""
    c = _col(installments)
    return (F.when(c.isNull() | (c == 1), F.lit("Cash/Single"))
            .when(c <= 3, F.lit("Short-term"))
            .when(c <= 6, F.lit("Medium-term"))
            .otherwise(F.lit("Long-term")))
