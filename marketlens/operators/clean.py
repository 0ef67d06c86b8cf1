"""Cleaning the joined sales table.

The steps run in a fixed order and each sees only the previous step's rows:
parse times, keep delivered orders, drop incomplete rows, drop full-row
repeats, trim price outliers by exact percentiles, fill review scores with
the median of the trimmed rows, fill payment values from price plus freight.

The two global statistics (price bounds, review median) are one-row
aggregates joined back to every row; a one-row side is broadcast by the
planner. Bounds, median and final rows all need the de-duplicated rows, so a
caller can have these stored once (``store``) instead of worked out each time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.config import DEFAULT_CONFIG, CleaningConfig
from marketlens.functions.stats import exact_median, exact_percentiles
from marketlens.functions.timestamps import parse_timestamp

TIME_COLUMNS = ("order_purchase_timestamp", "order_delivered_customer_date")


def parse_timestamps(df: DataFrame, cols: Sequence[str] = TIME_COLUMNS,
                     fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Replace each text column by its strictly parsed timestamp (bad text -> NULL)."""
    return df.withColumns({c: parse_timestamp(c, fmt) for c in cols})


def filter_status(df: DataFrame, status: str = "delivered") -> DataFrame:
    """Keep rows whose order status equals ``status`` exactly; NULL is dropped."""
    return df.where(F.col("order_status") == F.lit(status))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``cols``."""
    return df.dropna(how="any", subset=list(cols))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one row of each set equal in all columns, NULL equal to NULL."""
    return df.dropDuplicates()


def price_bounds(df: DataFrame, col: str = "price", low: float = 0.01,
                 high: float = 0.99, split_buckets: int | None = None) -> DataFrame:
    """Exact, linearly interpolated percentiles of ``col`` as one row (p_low, p_high)."""
    return exact_percentiles(df, col, [low, high], ["_p_low", "_p_high"],
                             split_buckets=split_buckets)


def trim_by_bounds(df: DataFrame, bounds: DataFrame, col: str = "price") -> DataFrame:
    """Keep rows whose value lies in [p_low, p_high], compared as doubles.

    Rows are removed, never clipped; a NULL value or NULL bound drops the row.
    """
    v = F.col(col).cast("double")
    return (df.crossJoin(bounds)
            .where((v >= F.col("_p_low")) & (v <= F.col("_p_high")))
            .drop("_p_low", "_p_high"))


def trim_price_outliers(df: DataFrame, col: str = "price", low: float = 0.01,
                        high: float = 0.99) -> DataFrame:
    """Remove rows outside the exact percentile band of ``col`` over ``df``."""
    return trim_by_bounds(df, price_bounds(df, col, low, high), col)


def fill_with_median(df: DataFrame, median: DataFrame, col: str = "review_score") -> DataFrame:
    """Set NULL ``col`` to the one-row ``median`` (stays NULL if it is NULL)."""
    filled = F.coalesce(F.col(col).cast("double"), F.col("_median"))
    return df.crossJoin(median).withColumn(col, filled).drop("_median")


def fill_payment_value(df: DataFrame) -> DataFrame:
    """Set NULL payment_value to price + freight_value (NULL if either is NULL)."""
    filled = F.coalesce(F.col("payment_value"), F.col("price") + F.col("freight_value"))
    return df.withColumn("payment_value", filled.cast("decimal(28,2)"))


@dataclass(frozen=True)
class CleaningStages:
    """Every intermediate table of the cleaning, for audits and the log."""

    joined: DataFrame
    parsed: DataFrame
    delivered: DataFrame
    complete: DataFrame
    distinct: DataFrame
    bounds: DataFrame
    trimmed: DataFrame
    median: DataFrame
    cleaned: DataFrame


def clean_stages(joined: DataFrame, config: CleaningConfig = DEFAULT_CONFIG,
                 store: Callable[[DataFrame], DataFrame] | None = None) -> CleaningStages:
    """Run the cleaning steps and keep every stage; all of it is lazy, except
    that ``store`` gets the de-duplicated rows and returns them stored."""
    parsed = parse_timestamps(joined, TIME_COLUMNS, config.timestamp_format)
    delivered = filter_status(parsed, config.status)
    complete = drop_missing(delivered, config.critical_columns)
    distinct = drop_duplicate_rows(complete)
    if store:
        distinct = store(distinct)
    bounds = price_bounds(distinct, "price", config.price_low, config.price_high,
                          config.percentile_split_buckets)
    trimmed = trim_by_bounds(distinct, bounds, "price")
    median = exact_percentiles(trimmed, "review_score", [0.5], ["_median"],
                               split_buckets=config.percentile_split_buckets, count_first=False)
    cleaned = fill_payment_value(fill_with_median(trimmed, median, "review_score"))
    return CleaningStages(joined, parsed, delivered, complete, distinct, bounds, trimmed,
                          median, cleaned.select(*joined.columns))


def clean_sales(joined: DataFrame, config: CleaningConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cleaned 24-column sales table."""
    return clean_stages(joined, config).cleaned
