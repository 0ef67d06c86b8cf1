"""Money arithmetic on exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def revenue(price: str | Column = "price", freight: str | Column = "freight_value") -> Column:
    """Price plus freight as an exact decimal; NULL if either part is NULL."""
    p = F.col(price) if isinstance(price, str) else price
    f = F.col(freight) if isinstance(freight, str) else freight
    return p + f


def convert_whole(amount: str | Column, rate: int) -> Column:
    """Amount times a fixed rate, rounded to a whole number with halves to even."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return F.bround(a * F.lit(rate), 0).cast("bigint")
