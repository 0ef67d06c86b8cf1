"""Text formatting of report figures.

Numbers are formatted from their binary double value with halves to even, as
Python's format specifications do (0.125 gives ``0.12``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _num(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def grouped_integer(c: str | Column) -> Column:
    """``12,345``."""
    return F.format_number(_num(c), 0)


def fixed(c: str | Column, decimals: int = 2) -> Column:
    """``1234.50``: fixed decimals without group separators."""
    pattern = "0." + "0" * decimals if decimals else "0"
    return F.call_function("format_number", _num(c), F.lit(pattern))


def currency(c: str | Column, grouped: bool = True) -> Column:
    """``$1,234.50`` or, ungrouped, ``$1234.50``."""
    body = F.format_number(_num(c), 2) if grouped else fixed(c, 2)
    return F.concat(F.lit("$"), body)


def percent(c: str | Column, decimals: int = 1) -> Column:
    """``96.4%``."""
    return F.concat(fixed(c, decimals), F.lit("%"))


def score_of_five(c: str | Column) -> Column:
    """``4.20/5.0``."""
    return F.concat(fixed(c, 2), F.lit("/5.0"))


def date_range_text(first: str | Column, last: str | Column) -> Column:
    """``yyyy-MM-dd to yyyy-MM-dd``; NULL if either end is NULL."""
    f = F.col(first) if isinstance(first, str) else first
    l_ = F.col(last) if isinstance(last, str) else last
    return F.concat(F.date_format(f, "yyyy-MM-dd"), F.lit(" to "), F.date_format(l_, "yyyy-MM-dd"))
