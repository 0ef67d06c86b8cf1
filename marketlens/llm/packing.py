"""Packing documents into training sequences of related text.

Token ids weigh as in BM25, by how many documents of the whole table hold them.
Documents are first sorted over the table by their heaviest shared ids, so that
those with the same rare content meet wherever they were stored; where many
share the first id, the next ones part them. Each task then packs its range of
that order, shard by shard. A shard has an inverted index over token ids; a
related document whose own heaviest ids put it into another shard is not found.
The next unused document seeds a sequence; its nearest unused neighbours in the
shard follow until the window is full. The document
that crosses the border is cut there and seeds the next window with the rest,
so windows have no padding. What is left at the end of a partition goes into
sequences whose lengths are powers of two, which need none either.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from marketlens.llm.arrow_columns import int_lists, slices
from marketlens.llm.shipping import ship_package
from marketlens.llm.token_store import with_end
from marketlens.llm.words import TokenizerFile, library_ids
from marketlens.session import fresh_folder

K1, B = 1.2, 0.75
SHARD_TOKENS = 1_000_000
PLACE_TERMS = 6
TASK_TOKENS = 4_000_000  # about as many ids are packed by one task
SAMPLED_PLACES = 200  # per task, to cut the order into ranges of equal size
SLICE_BYTES, TEXT_SLICE_BYTES = 1 << 20, 2 << 20
STORE_FORMAT = {"compression": "zstd", "parquet.enable.dictionary": "false", "parquet.block.size": str(16 << 20)}


def distinct_ids(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, id, count) of every distinct id of each document, in order."""
    width = int(ids.max(initial=0)) + 1
    small = np.int32 if len(offsets) * width < 1 << 31 else np.int64
    keys = np.repeat(np.arange(len(offsets) - 1, dtype=small) * small(width), np.diff(offsets)) + ids
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys
    return *np.divmod(keys[first], width), np.diff(np.append(first, len(keys)))


@dataclass(frozen=True)
class Frequencies:
    """How many documents there are, their mean length, and how many hold each id."""

    documents: int
    mean_length: float
    found: np.ndarray

    def weights(self, docs: np.ndarray, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """BM25 weights; ids found in more than half of the documents have none."""
        found = self.found[terms]
        rarity = np.log(np.maximum((self.documents - found + 0.5) / (found + 0.5), 1.0))
        norm = K1 * (1 - B + B * lengths / max(self.mean_length, 1))
        return rarity * counts * (K1 + 1) / (counts + norm[docs])


def places(ids: np.ndarray, offsets: np.ndarray, table: Frequencies) -> list[bytes]:
    """Sort keys: each document's heaviest ids that others hold too, heaviest first."""
    docs, terms, counts = distinct_ids(ids, offsets)
    weights = table.weights(docs, terms, counts, np.diff(offsets))
    shared = (weights > 0) & (table.found[terms] > 1)
    docs, terms, weights = docs[shared], terms[shared], weights[shared]
    order = np.lexsort((-weights, docs))
    starts = np.searchsorted(docs, np.arange(len(offsets)))
    heaviest = terms[order].astype(">u4")
    return [heaviest[a:min(a + PLACE_TERMS, b)].tobytes() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]


class ShardIndex:
    """BM25 weights of the token ids of a shard's documents.

    A document asks with all its ids that have a weight. Ids weigh by their
    frequencies in the whole ``table``, by default the shard itself.
    """

    def __init__(self, ids: np.ndarray, offsets: np.ndarray, table: Frequencies | None = None):
        self.size, lengths = len(offsets) - 1, np.diff(offsets)
        width = int(ids.max(initial=0)) + 1
        docs, terms, counts = distinct_ids(ids, offsets)
        table = table or Frequencies(self.size, len(ids) / max(self.size, 1), np.bincount(terms, minlength=width))
        weights = table.weights(docs, terms, counts, lengths)
        useful = weights > 0
        docs, terms, weights = docs[useful], terms[useful], weights[useful]
        self.terms = terms
        self.of_doc = np.searchsorted(docs, np.arange(self.size + 1))
        order = np.argsort(terms, kind="stable")
        self.docs, self.scores = docs[order], weights[order]
        self.of_term = np.searchsorted(terms[order], np.arange(width + 1))

    def neighbours(self, doc: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share weighty ids with ``doc``, best first."""
        terms = self.terms[self.of_doc[doc]:self.of_doc[doc + 1]]
        if not len(terms):
            return terms
        starts, ends = self.of_term[terms], self.of_term[terms + 1]
        at = np.repeat(ends - np.cumsum(ends - starts), ends - starts)
        at += np.arange(len(at))
        score = np.bincount(self.docs[at], self.scores[at], self.size)
        near = np.flatnonzero((score > 0) & unused)
        return near[np.argsort(-score[near], kind="stable")]


def packing_order(ids: np.ndarray, offsets: np.ndarray, length: int, filled: int,
                  table: Frequencies | None = None) -> list[int]:
    """The order in which a shard's documents fill windows of ``length``, the
    first of which already holds ``filled`` ids."""
    index, unused = ShardIndex(ids, offsets, table), np.ones(len(offsets) - 1, bool)
    sizes, order, seed = np.diff(offsets).tolist(), [], 0
    while len(order) < len(sizes):
        if order and filled:
            near = index.neighbours(order[-1], unused).tolist()
        else:
            near = []
        if not near:
            while not unused[seed]:
                seed += 1
            near = [seed]
        room = length - filled
        for doc in near:
            order.append(doc)
            unused[doc] = False
            filled = (filled + sizes[doc]) % length
            room -= sizes[doc]
            if room <= 0:
                break
    return order


def power_lengths(total: int) -> list[int]:
    """``total`` as falling powers of two."""
    return [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]


class Packer:
    """Places documents one after another; remembers the open last window."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence, self.open, self.filled = length, first_sequence, [], 0

    def place(self, key, ids: np.ndarray) -> list[tuple]:
        done, start = [], 0
        while start < len(ids):
            take = min(self.length - self.filled, len(ids) - start)
            self.open.append((key, start, ids[start:start + take], len(ids), self.sequence, self.filled))
            start, self.filled = start + take, self.filled + take
            if self.filled == self.length:
                done += self.open
                self.open, self.filled, self.sequence = [], 0, self.sequence + 1
        return done

    def close(self) -> list[tuple]:
        """Cut the last, partly filled window into sequences without padding."""
        pieces, self.open = self.open[::-1], []
        done = []
        for room in power_lengths(self.filled):
            offset = 0
            while offset < room:
                key, start, ids, total, _, _ = pieces.pop()
                take = min(room - offset, len(ids))
                done.append((key, start, ids[:take], total, self.sequence, offset))
                if take < len(ids):
                    pieces.append((key, start + take, ids[take:], total, 0, 0))
                offset += take
            self.sequence += 1
        self.filled = 0
        return done


def _encoded(df: DataFrame, key: str, text: str, tokenizer: str | None, end_id: int) -> DataFrame:
    """(key, number, ids) of every row, stored in a new folder.

    Each task adds one row without a number: how many documents and tokens it
    encoded, and how many of the documents hold each id."""
    spark = df.sparkSession
    file = spark.sparkContext.broadcast(TokenizerFile.read(tokenizer))
    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = StructType([StructField("key", source.schema[0].dataType), StructField("number", LongType()),
                         StructField("ids", BinaryType()), StructField("documents", LongType()),
                         StructField("tokens", LongType()), StructField("found", ArrayType(LongType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, first = library_ids(file.value.text), TaskContext.get().partitionId() << 40
        documents, tokens, found, key_type = 0, 0, np.zeros(0, np.int64), None
        for batch in batches:
            key_type = batch.schema.field(0).type
            for part in slices(batch, "text", TEXT_SLICE_BYTES):
                ids, at = with_end(*table.values(part.column(1)), end_id)
                numbers = np.arange(first + documents, first + documents + len(part))
                documents, tokens = documents + len(part), tokens + len(ids)
                more = np.bincount(distinct_ids(ids, at)[1])
                if len(more) > len(found):
                    found, more = more, found
                found[:len(more)] += more
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(numbers), id_bytes(ids, at), pa.nulls(len(part), pa.int64()),
                     pa.nulls(len(part), pa.int64()), pa.nulls(len(part), pa.list_(pa.int64()))], names=schema.names)
        if documents:
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(1, key_type), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary()), pa.array([documents]),
                 pa.array([tokens]), pa.array([found], pa.list_(pa.int64()))], names=schema.names)

    ship_package(spark)
    path = fresh_folder(spark, "packing")
    source.mapInArrow(run, schema).write.options(**STORE_FORMAT).parquet(path)
    return spark.read.schema(schema).parquet(path)


def id_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Lists of ids as bytes: all low halves of a list, then all high halves,
    which are mostly zero and so take next to no space once compressed."""
    halves = ids.astype("<u4").view("<u2").reshape(-1, 2)
    return pa.array([halves[a:b].T.tobytes() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.binary())


def ids_of(column: pa.Array) -> list[np.ndarray]:
    """The lists that ``id_bytes`` stored."""
    halves = [np.frombuffer(x.as_buffer(), "<u2").reshape(2, -1) for x in column]
    return [low.astype(np.int32) | high.astype(np.int32) << 16 for low, high in halves]


def joined(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(items, offsets) of the lists put together."""
    return np.concatenate(lists), np.concatenate([[0], np.cumsum([len(x) for x in lists])])


def table_frequencies(encoded: DataFrame) -> tuple[Frequencies, int]:
    """Frequencies of the ids over all documents, and the number of tokens.
    There are as many ids as the tokenizer has, whatever the size of the table."""
    counts = encoded.where("number is null")
    rows = counts.select(F.posexplode("found").alias("id", "n")).groupBy("id").agg(F.sum("n")).collect()
    documents, tokens = counts.agg(F.sum("documents"), F.sum("tokens")).first()
    found = np.zeros(max((r[0] for r in rows), default=0) + 1, np.int64)
    for term, count in rows:
        found[term] = count
    return Frequencies(documents or 0, (tokens or 0) / max(documents or 0, 1), found), tokens or 0


def _placed(encoded: DataFrame, table, tokens: int) -> DataFrame:
    """(key, ids) sorted over the whole table by ``places``, then by number.

    The borders of the tasks' ranges come from a sample of the places, so that
    the places of all documents are worked out only once."""
    tasks = min(math.ceil(tokens / TASK_TOKENS), int(encoded.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    documents = encoded.where("number is not null").select("key", "number", "ids")
    schema = StructType([*documents.schema, StructField("place", BinaryType()), StructField("task", IntegerType())])

    def located(borders: list[tuple[bytes, int]]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            library_ids.cache_clear()  # all texts are encoded; leaves its memory to this step
            for batch in batches:
                for part in slices(batch, "ids", SLICE_BYTES):
                    place = places(*joined(ids_of(part.column(2))), table.value)
                    task = [bisect_right(borders, x) for x in zip(place, part.column(1).to_pylist())]
                    yield pa.RecordBatch.from_arrays(
                        [*part.columns, pa.array(place, pa.binary()), pa.array(task, pa.int32())], names=schema.names)
        return run

    borders = []
    if tasks > 1:
        share = min(1.0, SAMPLED_PLACES * tasks / table.value.documents)
        sample = documents.sample(share, seed=7).mapInArrow(located([]), schema).select("place", "number").collect()
        sample = sorted((bytes(r.place), r.number) for r in sample)
        borders = [sample[len(sample) * i // tasks] for i in range(1, tasks)] if sample else []
    return (documents.mapInArrow(located(borders), schema).repartitionById(max(tasks, 1), "task")
            .sortWithinPartitions("place", "number").select("key", "ids"))


def pack_documents(df: DataFrame, length: int = 2048, key: str = "doc_id", text: str = "text",
                   tokenizer: str | None = None, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: its key, ``start`` in the document,
    ``length``, ``token_ids``, ``doc_tokens``, ``sequence_id`` and ``offset``,
    and ``ids_crc32``, the checksum of its ids as unsigned 32-bit integers.

    Every id of every whole text, and the ``end_id`` after it, lies in exactly
    one piece; a null or empty text is its end id alone. Rows with equal or
    null keys are packed as documents of their own. An empty table gives no
    pieces. Other columns are left out. ``length`` must be a power of two.
    """
    if length < 1 or length & (length - 1):
        raise ValueError("length must be a power of two")
    encoded = _encoded(df, key, text, tokenizer, end_id)
    frequencies, tokens = table_frequencies(encoded)
    table = df.sparkSession.sparkContext.broadcast(frequencies)
    longs = ("start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32")
    schema = StructType([df.select(key).schema[0], *(StructField(x, LongType()) for x in longs),
                         StructField("token_ids", ArrayType(IntegerType()))])
    arrow_key = None

    def rows(pieces: list[tuple]) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(pieces), 2000):
            keys, starts, ids, totals, sequences, offsets = zip(*pieces[at:at + 2000])
            sizes = np.array([len(x) for x in ids])
            checksums = [zlib.crc32(x.astype("<u4")) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, arrow_key), *(pa.array(np.array(x, np.int64)) for x in
                                              (starts, sizes, totals, sequences, offsets, checksums)),
                 int_lists(np.concatenate(ids), np.concatenate([[0], np.cumsum(sizes)]))],
                names=schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nonlocal arrow_key
        packer = Packer(length, TaskContext.get().partitionId() << 40)
        keys, shard, held = [], [], 0

        def pack() -> list[tuple]:
            order = packing_order(*joined(shard), length, packer.filled, table.value)
            return [piece for doc in order for piece in packer.place(keys[doc], shard[doc])]

        for batch in batches:
            arrow_key = batch.schema.field(0).type
            for part in slices(batch, "ids", SLICE_BYTES):
                ids = ids_of(part.column(1))
                keys += part.column(0).to_pylist()
                shard += ids
                held += sum(map(len, ids))
                if held >= SHARD_TOKENS:
                    yield from rows(pack())
                    keys, shard, held = [], [], 0
        if shard:
            yield from rows(pack())
        yield from rows(packer.close())

    return _placed(encoded, table, tokens).mapInArrow(run, schema)
