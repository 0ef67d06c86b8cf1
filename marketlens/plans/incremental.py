"""Keeping a stored sales table current as raw rows arrive in batches.

Layout under the store folder:

* ``raw/<table>/`` holds every merged batch of each raw table, partitioned by
  ``_batch``.
* ``orders/version=N/`` names the orders that merge N could change, and
  ``sales/version=N/`` holds their joined sales rows.
* ``versions/`` records the finished merges.

Orders are told apart by ``_order``, a hash of ``order_id``. Everything keyed
by order is stored in hash buckets of it (as external tables of the session's
catalog), so picking a merge's orders from all merged rows, and the newest
rows of each order, shuffles none of the stored rows. Orders that share a hash
are merged together, which costs a little work and changes no result.

A merge writes its raw rows (replacing those of the same batch), works out
which orders they can change (their own, those of arriving buyers, those with
arriving products or category names), and joins the sales rows of just these
orders anew. The current table is each order's rows from the last merge that
touched it. After ``compact_every`` merges the current table is written whole
and earlier versions are no longer read. A merge that stopped leaves no
version; the next one takes its number and also covers the orders it named.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.config import DEFAULT_CONFIG, CleaningConfig
from marketlens.operators.enrich import (
    FACT_COLUMNS,
    build_sales_fact,
    filter_categories,
    key_join,
    translate_categories,
)
from marketlens.session import checkpointed
from marketlens.sources import fs
from marketlens.sources.schemas import SCHEMAS, TABLES

ORDER_KEYED = ("shop_orders", "order_items", "order_reviews", "order_payments")


def order_key():
    """The hash that stands for an order (a missing order id has one too)."""
    return F.xxhash64("order_id").alias("_order")


class IncrementalSalesStore:
    """A stored joined sales table with batch-wise, idempotent merges."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 64,
                 config: CleaningConfig = DEFAULT_CONFIG, compact_every: int = 32):
        self.spark = spark
        self.root = fs.absolute(spark, root).rstrip("/")
        self.buckets = buckets
        self.config = config
        self.compact_every = compact_every
        self._check_settings()
        self._open_tables()

    def _check_settings(self) -> None:
        """Keep the bucket count and the join settings with the store; refuse
        others, as rows merged under different ones would not meet."""
        c = self.config
        path = f"{self.root}/settings"
        own = (self.buckets, repr((c.categories, c.payment_type_default, c.null_safe_joins, "hashed orders")))
        if not self._exists(path):
            self.spark.createDataFrame([own], "buckets int, config string").coalesce(1).write.parquet(path)
            return
        found = tuple(self.spark.read.parquet(path).first())
        if found != own:
            raise ValueError(f"the store at {self.root} was built with {found}, not {own}")

    # Paths and reads

    def _open_tables(self) -> None:
        """Make the stored order-keyed tables known to the session's catalog,
        which alone can read and write buckets."""
        stored = {f"raw/{t}": (SCHEMAS[t].fields, "_batch string") for t in ORDER_KEYED}
        stored |= {"orders": ([], "version long"), "sales": (build_schema().fields, "version long")}
        store = f"{hashlib.sha1(self.root.encode()).hexdigest()}_{self.buckets}"
        self._names = {}
        for folder, (fields, part) in stored.items():
            name = f"spark_catalog.default.marketlens_{store}_{folder.replace('/', '_')}"
            columns = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}_order long, {part}) USING parquet "
                f"OPTIONS (compression 'zstd') PARTITIONED BY ({part.split()[0]}) "
                f"CLUSTERED BY (_order) INTO {self.buckets} BUCKETS LOCATION {_quoted(f'{self.root}/{folder}')}")
            self._names[folder] = name
        self._find_parts()

    def _find_parts(self) -> None:
        """Take in what other sessions merged."""
        for folder, name in self._names.items():
            if self._exists(f"{self.root}/{folder}"):
                self.spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")

    def _write_part(self, folder: str, part: str, rows: DataFrame, how: str = "OVERWRITE TABLE") -> None:
        part = part.replace("{", "{{").replace("}", "}}")
        self.spark.sql(f"INSERT {how} {self._names[folder]} PARTITION ({part}) SELECT * FROM {{rows}}", rows=rows)

    def _raw_path(self, table: str) -> str:
        return f"{self.root}/raw/{table}"

    def _exists(self, path: str) -> bool:
        return fs.exists(self.spark, path)

    def _raw(self, table: str) -> DataFrame:
        """All merged rows of a raw table (empty before the first merge)."""
        if table in ORDER_KEYED:
            return self.spark.table(self._names[f"raw/{table}"]).drop("_batch")
        path, schema = self._raw_path(table), SCHEMAS[table]
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def _versions(self) -> DataFrame:
        """Finished merges; a compaction has no batch."""
        schema, path = "version long, batch_id string", f"{self.root}/versions"
        if not self._exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _current_versions(self) -> tuple[int, int]:
        """The first and last version that make up the current table."""
        return tuple(self._versions().agg(
            F.coalesce(F.max(F.when(F.col("batch_id").isNull(), F.col("version"))), F.lit(1)),
            F.coalesce(F.max("version"), F.lit(0))).first())

    def merged_batches(self) -> DataFrame:
        return self._versions().where("batch_id is not null").select("batch_id").distinct()

    def read_fact(self) -> DataFrame:
        """The current sales table (24 columns, multiset of rows)."""
        first, last = self._current_versions()
        if not last:
            return self.spark.createDataFrame([], build_schema())
        self._find_parts()
        current = F.col("version").between(first, last)
        newest = (self.spark.table(self._names["orders"]).where(current)
                  .groupBy("_order").agg(F.max("version").alias("_newest")))
        # No row is newer than its order's last merge. Asking for equal
        # versions would make them a join key and shuffle both sides.
        rows = self.spark.table(self._names["sales"]).where(current).alias("s")
        return rows.join(newest.alias("n"), F.expr("s._order = n._order AND s.version >= n._newest"),
                         "left_semi").select(*FACT_COLUMNS)

    # Merging

    def _batch_path(self, batch_id: str, table: str) -> str:
        return f"{self._raw_path(table)}/_batch={quote(batch_id, safe='')}"

    def _write_raw(self, batch_id: str, table: str, rows: DataFrame) -> None:
        """Store a batch's rows in place of all those it had before."""
        rows = rows.select(*SCHEMAS[table].fieldNames())
        if table in ORDER_KEYED:
            self._write_part(f"raw/{table}", f"_batch = {_quoted(str(batch_id))}", rows.select("*", order_key()))
        else:
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .parquet(self._batch_path(batch_id, table)))

    def _column(self, batch_id: str, batch: dict[str, DataFrame], table: str, column: str) -> DataFrame:
        """A column of a batch's rows and of those that it had before."""
        path = self._batch_path(batch_id, table)
        rows = batch[table].select(column)
        return rows.unionByName(self.spark.read.schema(SCHEMAS[table]).parquet(path).select(column)) if self._exists(path) else rows

    def _orders(self, version: int) -> DataFrame:
        return self.spark.table(self._names["orders"]).where(F.col("version") == version).select("_order")

    def _name_orders(self, version: int, batch_id: str, batch: dict[str, DataFrame]) -> None:
        """Add the orders whose sales rows the batch can change to a version."""
        own = self.spark.createDataFrame([], "_order long")
        for table in ORDER_KEYED:
            if table in batch:
                before = self.spark.table(self._names[f"raw/{table}"]).where(F.col("_batch") == str(batch_id))
                own = own.unionByName(batch[table].select(order_key())).unionByName(before.select("_order"))
        self._write_part("orders", f"version = {version}", own.distinct(), "INTO")

        def others(table):
            return self._raw(table).join(self._orders(version), "_order", "left_anti")

        found = []
        if "buyers" in batch:
            buyers = self._column(batch_id, batch, "buyers", "customer_id")
            found.append(others("shop_orders").join(buyers, "customer_id", "left_semi"))
        products = []
        if "products" in batch:
            products.append(self._column(batch_id, batch, "products", "product_id"))
        if "category_translation" in batch:
            names = self._column(batch_id, batch, "category_translation", "product_category_name")
            products.append(self._raw("products").join(names, "product_category_name", "left_semi").select("product_id"))
        if products:
            found.append(others("order_items").join(reduce(DataFrame.unionByName, products), "product_id", "left_semi"))
        if found:
            rest = reduce(DataFrame.unionByName, [rows.select("_order") for rows in found])
            self._write_part("orders", f"version = {version}", rest.distinct(), "INTO")

    def merge_batch(self, batch_id: str, batch: dict[str, DataFrame]) -> None:
        """Merge one batch of raw rows (any subset of the seven tables)."""
        unknown = set(batch) - set(TABLES)
        if unknown:
            raise ValueError(f"unknown tables in batch: {sorted(unknown)}")
        first, last = self._current_versions()
        version = last + 1
        self._find_parts()
        # Orders are named before any row is replaced, and only ever added to
        # a version, so what a stopped merge had changed is joined anew as well.
        self._name_orders(version, batch_id, batch)
        for table, rows in batch.items():
            self._write_raw(batch_id, table, rows)
        self._write_part("sales", f"version = {version}", self._join_orders(self._orders(version)).select("*", order_key()))
        self._finish(version, str(batch_id))
        if version - first >= self.compact_every:
            self._compact()

    def _finish(self, version: int, batch_id: str | None) -> None:
        (self.spark.createDataFrame([(version, batch_id)], "version long, batch_id string").coalesce(1)
         .write.mode("append").parquet(f"{self.root}/versions"))

    def _join_orders(self, orders: DataFrame) -> DataFrame:
        """The sales rows of the given orders, from all merged raw rows."""
        products, translation, ns = self._raw("products"), self._raw("category_translation"), self.config.null_safe_joins
        raw = {t: self._raw(t) for t in ORDER_KEYED}
        # At most ``buckets`` hashes reach the driver, to prune the scans.
        few = [r["_order"] for r in orders.limit(self.buckets + 1).collect()]
        if len(few) <= self.buckets:
            raw = {t: rows.where(F.col("_order").isin(few)) for t, rows in raw.items()}
        # Only orders with an item of a chosen category have sales rows, so
        # the others are left out before whole rows are shuffled.
        chosen = filter_categories(translate_categories(products, translation, ns), self.config.categories)
        items = raw["order_items"].select("_order", "product_id").join(orders, "_order", "left_semi")
        wanted = checkpointed(key_join(items, chosen.select("product_id"), "product_id", "left_semi", ns)
                              .select("_order").distinct())
        keyed = {t: rows.join(wanted, "_order", "left_semi").drop("_order") for t, rows in raw.items()}
        return build_sales_fact(keyed["order_items"], products, keyed["shop_orders"],
                                self._raw("buyers"), keyed["order_reviews"], keyed["order_payments"],
                                translation, self.config).select(*FACT_COLUMNS)

    def _compact(self) -> None:
        """Write the current table whole, so that reads skip earlier versions."""
        version = self._current_versions()[1] + 1
        part = f"version = {version}"
        # Nothing is stored under this number yet: what a stopped run left
        # there was replaced by the merge after it.
        self._write_part("sales", part, self.read_fact().select("*", order_key()), "INTO")
        self._write_part("orders", part, self.spark.table(self._names["sales"]).where(part).select("_order").distinct(), "INTO")
        self._finish(version, None)


def _quoted(text: str) -> str:
    """``text`` as a SQL string."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_schema():
    """Schema of the 24-column joined sales table."""
    types = {**{f.name: f.dataType for t in TABLES for f in SCHEMAS[t].fields},
             "payment_value": T.DecimalType(28, 2)}
    types["product_category_name_english"] = T.StringType()
    return T.StructType([T.StructField(c, types[c], True) for c in FACT_COLUMNS])
