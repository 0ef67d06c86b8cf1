"""Token counts of texts under greedy longest-match word pieces.

The vocabulary becomes a trie with failure links. Where no edge continues the
current match, the failure link pops the pieces that are now certain; their
number was worked out when the link was made. So a word takes time linear in
its length, and no piece is built.
"""

from __future__ import annotations

import functools
from collections import deque
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.llm.arrow_columns import add_columns
from marketlens.llm.words import TokenizerFile, WordTable, parsed, special_ids


class PieceCounter:
    """Counts the greedy longest-match pieces of a sequence of symbols.

    ``first`` are the pieces a word may begin with, ``later`` those that may
    follow (by default the same). A sequence that has no such pieces counts as
    one unknown token.
    """

    def __init__(self, first: Iterable[Sequence[str]], later: Iterable[Sequence[str]] | None = None):
        self.edges: list[dict[str, int]] = [{}]
        ends: set[int] = set()
        self.root = 0
        self._insert(self.root, first, ends)
        self.later = self.root
        if later is not None:
            self.edges.append({})
            self.later = len(self.edges) - 1
            self._insert(self.later, later, ends)
        self.link, self.popped = [-1] * len(self.edges), [0] * len(self.edges)
        self._connect(ends)

    def _insert(self, root: int, pieces: Iterable[Sequence[str]], ends: set[int]) -> None:
        for piece in pieces:
            node = root
            for symbol in piece:
                if symbol not in self.edges[node]:
                    self.edges[node][symbol] = len(self.edges)
                    self.edges.append({})
                node = self.edges[node][symbol]
            if node != root:
                ends.add(node)

    def _connect(self, ends: set[int]) -> None:
        waiting = deque({self.root, self.later})
        while waiting:
            node = waiting.popleft()
            for symbol, child in self.edges[node].items():
                waiting.append(child)
                if child in ends:
                    self.link[child], self.popped[child] = self.later, 1
                    continue
                at, count = self.link[node], self.popped[node]
                while at >= 0 and symbol not in self.edges[at]:
                    at, count = self.link[at], count + self.popped[at]
                if at >= 0:
                    self.link[child], self.popped[child] = self.edges[at][symbol], count

    def count(self, symbols: Sequence[str]) -> int:
        edges, link, popped, node, total = self.edges, self.link, self.popped, self.root, 0
        for symbol in symbols:
            while symbol not in edges[node]:
                if link[node] < 0:
                    return 1
                total += popped[node]
                node = link[node]
            node = edges[node][symbol]
        while node != self.later and node != self.root:
            if link[node] < 0:
                return 1
            total += popped[node]
            node = link[node]
        return total


@functools.lru_cache(maxsize=2)
def piece_counts(text: str) -> WordTable:
    """Pieces per word for the vocabulary of a tokenizer file, in which the
    last symbol of a word carries the word-end mark."""
    spec = parsed(text)
    end = spec["model"]["end_of_word_suffix"]

    def symbols(piece: str) -> list[str]:
        if not piece.endswith(end):
            return list(piece)
        return [*piece[:-len(end) - 1], piece[-len(end) - 1:]]

    counter = PieceCounter([symbols(piece) for piece in spec["model"]["vocab"]])
    one = np.array([1], "<i4").tobytes()
    return WordTable(lambda words: [np.array([counter.count([*w[:-1], w[-1] + end])], "<i4").tobytes()
                                    for w in words], "<i4", dict.fromkeys(special_ids(spec), one), text)


def count_tokens(df: DataFrame, text: str = "text", counts: str = "n_tokens",
                 tokenizer: str | None = None) -> DataFrame:
    """Add the number of word pieces of the whole text; a null or empty text
    has none. Special tokens of the tokenizer file count as one each."""
    file = df.sparkSession.sparkContext.broadcast(TokenizerFile.read(tokenizer))

    def open_task():
        table = piece_counts(file.value.text)

        def compute(rows: pa.RecordBatch) -> list[pa.Array]:
            per_word, at = table.values(rows.column(text))
            sums = np.concatenate([[0], np.cumsum(per_word, dtype=np.int64)])
            return [pa.array(np.diff(sums[at]))]

        return compute

    return add_columns(df, text, StructType([StructField(counts, LongType())]), open_task)
