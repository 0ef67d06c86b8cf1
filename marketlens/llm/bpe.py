"""Byte-pair encoding and decoding of text columns.

A word starts as a doubly linked list of its characters. All adjacent pairs
that can merge wait in a priority queue by merge rank; the lowest rank merges
first and puts its new neighbour pairs into the queue. Entries whose symbols
have meanwhile changed are skipped.
"""

from __future__ import annotations

import functools
import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from marketlens.llm.arrow_columns import SMALL_SLICE_BYTES, add_columns, int_lists, list_parts
from marketlens.llm.words import TokenizerFile, WordTable, parsed, special_ids


class MergeTable:
    """A vocabulary with ranked merges, applied to one word at a time."""

    def __init__(self, vocabulary: dict[str, int], merges: list, word_end: str):
        self.vocabulary, self.word_end = vocabulary, word_end
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
                       for rank, (a, b) in enumerate(merges)}

    def encode(self, word: str) -> list[int]:
        symbols = [self.vocabulary[c] for c in word[:-1]]
        symbols.append(self.vocabulary[word[-1] + self.word_end])
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        queue = []

        def offer(at: int, left: int, right: int) -> None:
            if found := self.merges.get((left, right)):
                heapq.heappush(queue, (found[0], at, left, right, found[1]))

        for i in range(end - 1):
            offer(i, symbols[i], symbols[i + 1])
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= end or symbols[j] != right:
                continue
            symbols[i], symbols[j] = merged, -1
            after[i] = after[j]
            if after[i] < end:
                before[after[i]] = i
                offer(i, merged, symbols[after[i]])
            if before[i] >= 0:
                offer(before[i], symbols[before[i]], merged)
        return [s for s in symbols if s >= 0]


@functools.lru_cache(maxsize=2)
def merged_ids(text: str) -> WordTable:
    spec = parsed(text)
    model = spec["model"]
    table = MergeTable(model["vocab"], model["merges"], model["end_of_word_suffix"])
    return WordTable(lambda words: [np.array(table.encode(w), "<i4").tobytes() for w in words],
                     "<i4", special_ids(spec), text)


@functools.lru_cache(maxsize=2)
def token_strings(text: str) -> list[str]:
    """The string of each id; ids outside the vocabulary have none."""
    spec = parsed(text)
    pairs = [*spec["model"]["vocab"].items(), *((x["content"], x["id"]) for x in spec["added_tokens"])]
    strings = [""] * (max(i for _, i in pairs) + 1)
    for string, i in pairs:
        strings[i] = string
    return strings


def encode(df: DataFrame, tokenizer: str | None = None, text: str = "text",
           ids: str = "token_ids") -> DataFrame:
    """Add the token ids of the whole text; a null or empty text has none.

    ``tokenizer`` is the path of a tokenizer file that merges within words
    (by default the one in the folder TOKENIZER_DIR names). Its special tokens
    are recognised where their strings occur in a text.
    """
    file = df.sparkSession.sparkContext.broadcast(TokenizerFile.read(tokenizer))

    def open_task():
        table = merged_ids(file.value.text)
        return lambda rows: [int_lists(*table.values(rows.column(text)))]

    return add_columns(df, text, StructType([StructField(ids, ArrayType(IntegerType()))]), open_task,
                       SMALL_SLICE_BYTES)


def decode(df: DataFrame, tokenizer: str | None = None, ids: str = "token_ids",
           text: str = "decoded") -> DataFrame:
    """Add the vocabulary strings of the ids, joined by one space each.

    Word ends and special tokens stay visible, as the vocabulary writes them.
    A null list or an empty one gives the empty text; an id outside the
    vocabulary raises an error.
    """
    file = df.sparkSession.sparkContext.broadcast(TokenizerFile.read(tokenizer))

    def open_task():
        strings = token_strings(file.value.text)

        def compute(rows: pa.RecordBatch) -> list[pa.Array]:
            flat, at = list_parts(rows.column(ids))
            found = [strings[i] for i in flat.tolist()]
            bounds = at.tolist()
            return [pa.array([" ".join(found[a:b]) for a, b in zip(bounds, bounds[1:])], pa.string())]

        return compute

    return add_columns(df, ids, StructType([StructField(text, StringType())]), open_task, SMALL_SLICE_BYTES)
