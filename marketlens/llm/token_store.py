"""A token-id store in Parquet that serves selective reads.

Documents lie in ascending key order over the files. The ids are a
dictionary-encoded list column; the key, position and count columns are
delta-encoded and can be read without touching the ids. Small pages with page
indexes let a reader fetch a few documents without scanning a row group.
"""

from __future__ import annotations

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from marketlens.llm.arrow_columns import SMALL_SLICE_BYTES, add_columns, int_lists
from marketlens.llm.words import TokenizerFile, library_ids

FILE_FORMAT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#token_ids.list.element": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}

STORED = StructType([StructField("part", IntegerType()), StructField("start_in_part", LongType()),
                     StructField("n_tokens", LongType()),
                     StructField("token_ids", ArrayType(IntegerType()))])


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same lists, each followed by ``end_id``."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def write_tokens(df: DataFrame, path: str, key: str = "doc_id", text: str = "text",
                 tokenizer: str | None = None, end_id: int = 1) -> None:
    """Encode every whole text and write the store to the new folder ``path``.

    Each document's ids end with ``end_id``; a null or empty text has only
    that one. Rows with equal keys are all stored, ordered by text; null keys
    come first. An empty table gives an empty store. Other columns of ``df``
    are left out.
    """
    file = df.sparkSession.sparkContext.broadcast(TokenizerFile.read(tokenizer))

    def open_task():
        table, part, start = library_ids(file.value.text), TaskContext.get().partitionId(), 0

        def compute(rows):
            nonlocal start
            ids, at = with_end(*table.values(rows.column(text)), end_id)
            counts, starts = np.diff(at), at[:-1] + start
            start += len(ids)
            import pyarrow as pa

            return [pa.array(np.full(len(counts), part, np.int32)), pa.array(starts), pa.array(counts),
                    int_lists(ids, at)]

        return compute

    ordered = df.select(key, text).repartitionByRange(key).sortWithinPartitions(key, text)
    coded = add_columns(ordered, text, STORED, open_task, SMALL_SLICE_BYTES)
    coded.drop(text).write.options(**FILE_FORMAT).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents with ``start``, the number of ids before each one.

    The starts come from the count columns alone: one total per written part
    (there are as many as files), summed up in order and broadcast.
    """
    stored = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (stored.groupBy("part").agg(F.sum("n_tokens").alias("total"))
             .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")))
    return (stored.join(F.broadcast(parts), "part")
            .withColumn("start", F.col("before") + F.col("start_in_part"))
            .drop("part", "before", "start_in_part"))
