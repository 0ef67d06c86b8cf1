"""Finding benchmark passages in training documents.

A window is a fixed number of consecutive words of a benchmark item. A document
can only contain a window if it has every shingle of it, so the shingle that is
rarest over all documents decides where to look: documents and windows are
joined on that one alone. A candidate must leave room for the whole window
around the shingle, and then its words must equal the window's.

Nothing that grows with the benchmark is sent to every task: the tasks only get
a bit table of fixed size, which lets few other shingles through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from marketlens.llm.arrow_columns import slices
from marketlens.llm.shipping import ship_package
from marketlens.session import fresh_folder

WINDOW, SHINGLE = 10, 3
SLICE_BYTES = 1 << 20
TABLE_BITS = 25

SPACE = 0x20
# What each byte of a text counts as: capitals as small letters; ASCII
# characters that are neither letters nor digits end a word. All bytes of
# other characters belong to words.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[:128] = [ord(c.lower()) if c.isalnum() else SPACE for c in map(chr, range(128))]

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    powers = np.full(size, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


class Words:
    """The words of a column of texts: where they lie and a number for each.

    ``starts`` and ``ends`` are byte positions in ``data``; text ``t`` has the
    words from ``of_text[t]`` up to ``of_text[t + 1]``. Equal words have equal
    numbers; different ones could share a number, so matches are verified.
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
        at = at - at[0]
        self.data = FOLDED[data]
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = self.data != SPACE
        before = np.concatenate([[False], inside[:-1]])
        before[at] = False
        self.starts = np.flatnonzero(inside & ~before)
        after = inside[1:].copy()
        after[at[1:][at[1:] > 0] - 1] = False
        self.ends = np.flatnonzero(inside[:-1] & ~after) + 1
        self.of_text = np.searchsorted(self.starts, at)

    @cached_property
    def numbers(self) -> np.ndarray:
        size = 1 << max(len(self.data), SLICE_BYTES).bit_length()
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(self.data * _powers(_BASE, size)[:len(self.data)], out=sums[1:])
        inverse = _powers(pow(_BASE, -1, 1 << 64), size)
        return _mixed((sums[self.ends] - sums[self.starts]) * inverse[self.starts])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, number, text) of every run of ``size`` words within a text."""
        numbers, owner = self.numbers, np.repeat(np.arange(len(self.of_text) - 1), np.diff(self.of_text))
        count = max(len(numbers) - size + 1, 0)
        total = np.full(count, size, np.uint64)
        for i in range(size):
            total = _mixed(total + numbers[i:i + count])
        first = np.flatnonzero(owner[:count] == owner[size - 1:size - 1 + count])
        return first, total[first].view(np.int64), owner[first]

    def text(self, first: int, stop: int) -> str:
        """Words ``first`` up to ``stop``, joined by one space."""
        if first == stop:
            return ""
        return " ".join(filter(None, self.data[self.starts[first]:self.ends[stop - 1]].tobytes().decode().split(" ")))


def item_shingles(items: DataFrame, key: str, text: str, window: int, shingle: int) -> DataFrame:
    """One row per shingle of each item, with the window that starts there.

    ``words`` is null where too few words follow for a window. An item with
    fewer words than a window is one window; with fewer than a shingle it has
    one shingle of all its words, of that ``size``.
    """
    schema = StructType.fromDDL("row long, item string, start int, size int, length int, number long, words string")
    kinds = [pa.int64(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found, rows = Words(part.column(1)), []
                counts, ids = np.diff(found.of_text).tolist(), part.column(0).to_pylist()
                for size in range(1, shingle + 1):
                    for i, number, t in zip(*(x.tolist() for x in found.shingles(size))):
                        if size == min(shingle, counts[t]):
                            start, length = i - int(found.of_text[t]), min(window, counts[t])
                            words = found.text(i, i + length) if start + length <= counts[t] else None
                            rows.append((row + t, ids[t], start, size, length, number, words))
                row += len(part)
                columns = list(zip(*rows)) or [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=schema.names)

    ship_package(items.sparkSession)
    return items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text")).mapInArrow(run, schema)


def bit_table(numbers: DataFrame) -> np.ndarray:
    """A table of 2^25 bits (4 MB) with those of the given numbers set."""
    place = F.shiftrightunsigned("number", 64 - TABLE_BITS)
    rows = (numbers.select(F.shiftright(place, 6).alias("slot"), place.bitwiseAND(F.lit(63)).cast("int").alias("bit"))
            .groupBy("slot").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")).collect())
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[[r.slot for r in rows]] = [r.bits for r in rows]
    return table.view(np.uint64)


def in_table(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    place = numbers.view(np.uint64) >> np.uint64(64 - TABLE_BITS)
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def shingle_counts(docs: DataFrame, sizes: list[int], table) -> DataFrame:
    """How often the shingles in the table occur over all documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = Words(part.column(0))
                found = [n[in_table(table.value, n)] for n in (words.shingles(size)[1] for size in sizes)]
                numbers, counts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(counts)], names=["number", "found"])

    counted = docs.select("text").mapInArrow(run, "number long, found long")
    return counted.groupBy("number").agg(F.sum("found").alias("found"))


def shingle_places(docs: DataFrame, sizes: list[int], reach: int, table) -> DataFrame:
    """One row per document with its number of words and the places of shingles
    in the table, each with up to ``reach`` words on both sides of it."""
    schema = StructType([StructField("key", docs.schema["key"].dataType)] + StructType.fromDDL(
        "row long, n_words long, places array<struct<number: long, place: int, before: int, context: string>>").fields)
    kind = pa.list_(pa.struct([("number", pa.int64()), ("place", pa.int32()), ("before", pa.int32()),
                               ("context", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words, places = Words(part.column(1)), [[] for _ in range(len(part))]
                for size in sizes:
                    first, numbers, owner = words.shingles(size)
                    near = in_table(table.value, numbers)
                    for i, number, t in zip(first[near].tolist(), numbers[near].tolist(), owner[near].tolist()):
                        start, stop = int(words.of_text[t]), int(words.of_text[t + 1])
                        left = max(start, i - reach)
                        places[t].append({"number": number, "place": i - start, "before": i - left,
                                          "context": words.text(left, min(stop, i + size + reach))})
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.arange(row, row + len(part))), pa.array(np.diff(words.of_text)),
                     pa.array(places, kind)], names=schema.names)
                row += len(part)

    return docs.select("key", "text").mapInArrow(run, schema)


def rarest_shingles(shingles: DataFrame, counts: DataFrame, window: int, shingle: int) -> DataFrame:
    """(item, words, length, number, offset): each window with its rarest
    shingle; windows with a shingle that no document has are left out."""
    inside = Window.partitionBy("row").orderBy("start").rowsBetween(0, window - shingle)
    rarest = F.min(F.struct(F.coalesce("found", F.lit(0)).alias("found"), "start", "number")).over(inside)
    return (shingles.join(counts, "number", "left").withColumn("rarest", rarest)
            .where("words is not null and rarest.found > 0")
            .select("item", "words", "length", "rarest.number", (F.col("rarest.start") - F.col("start")).alias("offset")))


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """(key, n_words, n_hit, items): how many words of each document lie inside
    passages of ``window`` words that a benchmark item also has, and the sorted
    ids (as strings) of the items with such passages.

    Words are runs of letters, digits and characters outside ASCII; capitals
    A-Z count as small letters. An item with fewer words than a window must
    occur whole. Null and empty texts have no words. Every row of ``docs`` gives
    one row, rows with equal or null keys too. Items with equal ids count as
    one item; an item without an id is named by the empty string.
    """
    spark, shingle = docs.sparkSession, min(shingle, window)
    folder = fresh_folder(spark, "decontamination")
    item_shingles(items, item_key, item_text, window, shingle).write.parquet(f"{folder}/shingles")
    shingles = spark.read.parquet(f"{folder}/shingles")
    sizes = sorted(r[0] for r in shingles.select("size").distinct().collect()) or [shingle]
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    table = spark.sparkContext.broadcast(bit_table(shingles))
    rarest_shingles(shingles, shingle_counts(texts, sizes, table), window, shingle).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")

    table = spark.sparkContext.broadcast(bit_table(windows))
    shingle_places(texts, sizes, window - 1, table).write.parquet(f"{folder}/places")
    rows = spark.read.parquet(f"{folder}/places")

    first = F.col("place") - F.col("offset")
    own = F.slice(F.split("context", " "), F.col("before") - F.col("offset") + 1, F.col("length"))
    hits = (rows.select("row", "n_words", F.inline("places"))
            .join(windows.drop("item").dropDuplicates(["words"]), "number")
            .where((F.col("before") >= F.col("offset")) & (first + F.col("length") <= F.col("n_words")))
            .where(F.array_join(own, " ") == F.col("words"))
            .select("row", first.alias("first"), (first + F.col("length")).alias("stop"), "words"))

    before = Window.partitionBy("row").orderBy("first", "stop").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.greatest("first", F.coalesce(F.max("stop").over(before), F.lit(0)))
    words = (hits.withColumn("new", F.greatest(F.col("stop") - reached, F.lit(0)))
             .groupBy("row").agg(F.sum("new").alias("n_hit")))
    named = windows.select(F.coalesce("item", F.lit("")).alias("item"), "words").distinct()
    found = (hits.select("row", "words").distinct().join(named, "words").select("row", "item").distinct()
             .groupBy("row").agg(F.sort_array(F.collect_list("item")).alias("items")))
    return (rows.drop("places").join(words, "row", "left").join(found, "row", "left")
            .select(F.col("key").alias(key), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
