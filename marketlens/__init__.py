"""marketlens: order analytics for a marketplace, built on Spark DataFrames.

The library turns raw marketplace exports (orders, items, payments, reviews,
buyers, products and a category translation) into one cleaned sales fact
table with derived features, and produces data-quality audits and business
reports from it. Every step is a lazy ``DataFrame -> DataFrame`` function made
of built-in Spark expressions, so the same code runs on a laptop or a cluster.
"""

from marketlens.config import CleaningConfig, DEFAULT_CONFIG

__all__ = ["CleaningConfig", "DEFAULT_CONFIG"]
