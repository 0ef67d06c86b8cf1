"""Parameters of the sales cleaning job, with the defaults of the original analysis."""

from __future__ import annotations

from dataclasses import dataclass

from marketlens.functions.labels import PRICE_BANDS, SEASON_OTHER, SEASONS

# Product categories (English names) that the sales reports cover.
DEFAULT_CATEGORIES = (
    "health_beauty",
    "perfumery",
    "fashion_cosmetics",
    "fashion_bags_accessories",
    "diapers_and_hygiene",
)

# Columns a sales row must have to be kept by the cleaning step.
DEFAULT_CRITICAL_COLUMNS = ("customer_id", "price", "order_purchase_timestamp")


@dataclass(frozen=True)
class CleaningConfig:
    """Every constant of the cleaning job in one immutable object.

    categories: chosen English category names, matched exactly.
    status: the order status kept by the delivered filter, matched exactly.
    critical_columns: a row missing any of these is dropped.
    price_low / price_high: percentile band kept by the outlier trim.
    vnd_rate: fixed conversion rate used for the converted amounts.
    payment_type_default: payment type of an order whose types are all missing.
    timestamp_format: the one accepted shape of purchase and delivery texts.
    price_bands: price segments from the lowest up, as (label, upper end);
        an upper end belongs to its segment, None stands for no end.
    seasons / season_other: seasons as (label, months), and the label of all
        other months.
    null_safe_joins: match NULL keys to NULL keys in the lookups.
    percentile_split_buckets: compute the exact percentiles and the median by
        range selection over about this many value ranges (for columns with
        very many distinct values); None counts by value and merges once.
    """

    categories: tuple[str, ...] = DEFAULT_CATEGORIES
    status: str = "delivered"
    critical_columns: tuple[str, ...] = DEFAULT_CRITICAL_COLUMNS
    price_low: float = 0.01
    price_high: float = 0.99
    vnd_rate: int = 23000
    payment_type_default: str = "credit_card"
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss"
    price_bands: tuple[tuple[str, float | None], ...] = PRICE_BANDS
    seasons: tuple[tuple[str, tuple[int, ...]], ...] = SEASONS
    season_other: str | None = SEASON_OTHER
    null_safe_joins: bool = False
    percentile_split_buckets: int | None = None


DEFAULT_CONFIG = CleaningConfig()
