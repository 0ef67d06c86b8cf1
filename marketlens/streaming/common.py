"""Stream sources, triggers and the keyed upsert store."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources import fs
from marketlens.sources.schemas import FEEDS, SCHEMAS

# State store for unbounded keyed state (de-duplication, per-order totals):
# RocksDB keeps state on local disk and checkpoints changes to the shared folder.
ROCKSDB_PROVIDER = ("org.apache.spark.sql.execution.streaming.state."
                    "RocksDBStateStoreProvider")


def read_table_stream(spark: SparkSession, path: str, table: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a raw table or feed with its declared schema.

    ``path`` is the table's folder or its single file. A stream reads folders,
    so a single file is picked out of its folder by its exact name.
    """
    reader = spark.readStream.schema({**SCHEMAS, **FEEDS}[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return reader.option("pathGlobFilter", re.sub(r"([\\*?\[\]{}])", r"\\\1", name)).parquet(folder or "/")
    return reader.parquet(path)


def row_digest(columns: list[str]):
    """SHA-256 of a row's values (NULLs and types kept apart by the JSON
    encoding). De-duplicating on this digest keeps 32 bytes of state per
    distinct row instead of the row itself (reviews hold long free text);
    distinct rows colliding would need a SHA-256 collision."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256)


def drop_repeated_rows(stream: DataFrame) -> DataFrame:
    """Each distinct row once, however late its repeats arrive (state keeps
    one digest per distinct row, without a watermark)."""
    cols = stream.columns
    return stream.withColumn("_digest", row_digest(cols)).dropDuplicates(["_digest"]).select(*cols)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store for queries started after this call
    (a checkpoint keeps the provider it was created with)."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process every available file."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def overwrite_each_batch(path: str):
    """A ``foreachBatch`` writer for complete-mode aggregates: each batch
    replaces the stored table, so a replayed batch writes the same content."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def upsert_log_writer(path: str, key: list[str], compact_every: int = 50):
    """A ``foreachBatch`` writer for update-mode rows: the changed rows of
    batch N go to ``path/batch_id=N`` (overwritten if the batch is replayed).

    After every ``compact_every`` batches the current table is stored beside
    them, so ``read_upserted`` reads that and the batches since, however long
    the stream has run. Older batches are no longer read and may be deleted.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            current = read_upserted(batch.sparkSession, path, key, batch.columns, batch_id)
            current.write.mode("overwrite").parquet(f"{path}/_current/{batch_id}")

    return write


def _read_log(spark: SparkSession, path: str, last_batch: int | None) -> DataFrame | None:
    """The rows written since the last stored table and that table, each with
    its ``batch_id``; None before anything was written."""
    batches = [int(name.partition("=")[2]) for name in fs.names(spark, path) if name.startswith("batch_id=")]
    stored = [int(name) for name in fs.names(spark, f"{path}/_current")
              if fs.exists(spark, f"{path}/_current/{name}/_SUCCESS")]
    if last_batch is not None:
        batches = [b for b in batches if b <= last_batch]
        stored = [s for s in stored if s < last_batch]
    start = max(stored, default=-1)
    parts = [f"{path}/batch_id={b}" for b in sorted(batches) if b > start]
    tables = [spark.read.option("basePath", path).parquet(*parts)] if parts else []
    if stored:
        tables.append(spark.read.parquet(f"{path}/_current/{start}").withColumn("batch_id", F.lit(start)))
    return reduce(DataFrame.unionByName, tables) if tables else None


def read_upserted(spark: SparkSession, path: str, key: list[str], columns: list[str],
                  last_batch: int | None = None) -> DataFrame:
    """The table of an upsert log: per key, the row of the latest batch (up to
    and with ``last_batch``, if given).

    A grouped ``max_by`` keeps one row per key without collecting groups.
    """
    log = _read_log(spark, path, last_batch)
    if log is None:
        log = spark.read.option("basePath", path).parquet(path)
    latest = F.max_by(F.struct(*[F.col(c) for c in columns if c not in key]), F.col("batch_id"))
    return (log.groupBy(*key).agg(latest.alias("_row"))
            .select(*key, *[F.col(f"_row.{c}").alias(c) for c in columns if c not in key])
            .select(*columns))


def read_replaced(spark: SparkSession, path: str, key: str, schema: str, last_batch: int | None = None) -> DataFrame:
    """The table of a log whose batches hold all rows of each key they touch:
    per key, the rows of the latest batch."""
    log = _read_log(spark, path, last_batch)
    if log is None:
        return spark.createDataFrame([], schema)
    newest = log.groupBy(F.col(key).alias("_key")).agg(F.max("batch_id").alias("_newest"))
    current = (F.col(key) == F.col("_key")) & (F.col("batch_id") == F.col("_newest"))
    return log.join(newest, current, "left_semi").select(*spark.createDataFrame([], schema).columns)


def replacing_writer(path: str, key: str, schema: str, merge, compact_every: int = 50):
    """A ``foreachBatch`` writer that keeps several rows per key current.

    ``merge`` gets the arriving rows and the stored rows of the keys among them,
    and returns all rows that these keys have from now on. A replayed batch
    starts from the same stored rows, so it writes the same again.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = read_replaced(spark, path, key, schema, batch_id - 1)
        touched = stored.join(batch.select(key).distinct(), key, "left_semi")
        merge(batch, touched).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if (batch_id + 1) % compact_every == 0:
            read_replaced(spark, path, key, schema, batch_id).write.mode("overwrite").parquet(f"{path}/_current/{batch_id}")

    return write
