"""Calendar parts of a purchase timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.functions.labels import season, vn_season


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """Year, month, day, weekday (Monday 0), ISO week, month name, quarter,
    seasons and weekend flag of ``ts``, as named columns in output order.

    The week is the ISO-8601 week while the year stays the calendar year, so
    2017-01-01 is year 2017, week 52. The month name is the full English name.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    month = F.month(t)
    return {
        "order_year": F.year(t),
        "order_month": month,
        "order_day": F.dayofmonth(t),
        "order_dayofweek": F.weekday(t),
        "order_week": F.weekofyear(t),
        "month_name": F.date_format(t, "MMMM"),
        "quarter": F.quarter(t),
        "season": season(month),
        "vn_season": vn_season(month),
        "is_weekend": (F.weekday(t) >= 5).cast("int"),
    }
