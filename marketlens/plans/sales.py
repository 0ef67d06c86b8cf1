"""The sales table plan from the seven raw tables to the 43-column fact.

``SalesPlan`` builds every stage once. The joined rows are lazy; the
de-duplicated ones are written as Parquet when a report first needs them, to a
new folder under the shared checkpoint folder, because the price bounds, the
median and the report itself each read them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from marketlens.config import DEFAULT_CONFIG, CleaningConfig
from marketlens.operators import clean, enrich, features
from marketlens.session import fresh_folder
from marketlens.sources.tables import Sources, load_sources


@dataclass(frozen=True)
class SalesPlan:
    """Lazy stages of the sales job over one set of sources."""

    sources: Sources
    config: CleaningConfig = DEFAULT_CONFIG
    stage_dir: str | None = None

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, config: CleaningConfig = DEFAULT_CONFIG,
             fmt: str = "parquet", paths: dict[str, str] | None = None,
             stage_dir: str | None = None) -> "SalesPlan":
        return cls(load_sources(spark, data_dir, fmt, paths), config, stage_dir)

    @cached_property
    def translated_products(self) -> DataFrame:
        s = self.sources
        return enrich.translate_categories(s.products, s.category_translation,
                                           self.config.null_safe_joins)

    @cached_property
    def chosen_products(self) -> DataFrame:
        return enrich.filter_categories(self.translated_products, self.config.categories)

    @cached_property
    def chosen_items(self) -> DataFrame:
        return enrich.chosen_items(self.sources.order_items, self.chosen_products)

    @cached_property
    def payment_summary(self) -> DataFrame:
        return enrich.payment_summary(self.sources.order_payments,
                                      self.config.payment_type_default)

    @cached_property
    def joined(self) -> DataFrame:
        s = self.sources
        return enrich.build_sales_fact(s.order_items, s.products, s.shop_orders, s.buyers,
                                       s.order_reviews, s.order_payments,
                                       s.category_translation, self.config)

    @cached_property
    def lazy_stages(self) -> clean.CleaningStages:
        """The cleaning stages as one plan over the raw tables."""
        return clean.clean_stages(self.joined, self.config)

    @cached_property
    def stages(self) -> clean.CleaningStages:
        """The cleaning stages over stored de-duplicated rows."""
        return clean.clean_stages(self.joined, self.config, self._stored)

    @cached_property
    def counted_stages(self) -> clean.CleaningStages:
        """As ``stages``, with the joined rows stored as well: the log counts
        the rows that each filter removes from them."""
        return clean.clean_stages(self._stored(self.joined), self.config, self._stored)

    def _stored(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        folder = f"{self.stage_dir}/{uuid4().hex}" if self.stage_dir else fresh_folder(spark, "sales_stages")
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    @cached_property
    def cleaned(self) -> DataFrame:
        return self.stages.cleaned

    @cached_property
    def fact(self) -> DataFrame:
        """The cleaned table with its nineteen derived columns."""
        return features.add_features(self.cleaned, self.config)


def store_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write the 43-column sales table once as Parquet, partitioned by purchase
    year and month, and return it read back in its column order.

    Many reports over the same data then scan only the columns and months
    they need, instead of each recomputing the joins and the cleaning. The
    write overwrites ``path``, so a rerun replaces a partial table.
    """
    fact.write.mode("overwrite").partitionBy("order_year", "order_month").parquet(path)
    return fact.sparkSession.read.parquet(path).select(*fact.columns)
