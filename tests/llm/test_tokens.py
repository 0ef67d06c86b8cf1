"""Encoding, counting, storing and packing of tokens, against the tokenizers library."""

import os
import re
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import bpe, packing, token_counts, token_store
from marketlens.llm.checksums import crc32_of_ids


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def expected(library, df):
    return {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in df.collect()}


def test_encoding_and_decoding_equal_the_library(spark, documents, library):
    got = {r.doc_id: (r.token_ids, r.decoded) for r in bpe.decode(bpe.encode(documents)).collect()}
    want = expected(library, documents)
    assert got == {k: (v, library.decode(v, skip_special_tokens=False)) for k, v in want.items()}


def test_every_character_gets_the_ids_of_the_library(library):
    """Each code point between two letters, a hundred to a text."""
    import numpy as np
    import pyarrow as pa

    from marketlens.llm.words import TokenizerFile, library_ids

    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = [" ".join(f"a{c}b" for c in points[i:i + 100]) for i in range(0, len(points), 100)]
    table = library_ids(TokenizerFile.read().text)
    for at in range(0, len(texts), 1000):
        ids, ends = table.values(pa.array(texts[at:at + 1000]))
        for i, want in enumerate(library.encode_batch(texts[at:at + 1000], add_special_tokens=False)):
            assert np.array_equal(ids[ends[i]:ends[i + 1]], want.ids), texts[at + i]


def test_result_columns_replace_equal_names_and_keep_others(documents, empty):
    wide = documents.selectExpr("*", "'kept' AS lang", "1 AS TOKEN_IDS")
    got = bpe.encode(wide)
    assert got.columns == ["doc_id", "text", "lang", "token_ids"] and got.count() == 9
    assert bpe.decode(bpe.encode(empty)).count() == 0


def test_store_keeps_order_and_starts(spark, documents, empty, library, tmp_dir):
    ids = {k: v + [1] for k, v in expected(library, documents).items()}
    token_store.write_tokens(documents.repartition(4), f"{tmp_dir}/tokens")
    stored = {r.doc_id: r for r in token_store.read_tokens(spark, f"{tmp_dir}/tokens").collect()}
    start = 0
    for key in sorted(ids):
        assert (stored[key].start, stored[key].n_tokens, stored[key].token_ids) == (start, len(ids[key]), ids[key])
        start += len(ids[key])
    token_store.write_tokens(empty, f"{tmp_dir}/none")
    assert token_store.read_tokens(spark, f"{tmp_dir}/none").count() == 0


@pytest.mark.parametrize("length, task_tokens", [(8, 4_000_000), (2048, 4_000_000), (16, 50)])
def test_packing_places_every_id_once_without_padding(documents, empty, library, length, task_tokens, monkeypatch):
    monkeypatch.setattr(packing, "TASK_TOKENS", task_tokens)
    ids = {k: v + [1] for k, v in expected(library, documents).items()}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(documents.repartition(2), length).collect():
        assert r.token_ids == ids[r.doc_id][r.start:r.start + r.length] and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.token_ids))
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts, total in [*((pieces[k], len(v)) for k, v in ids.items()), *((s, None) for s in sequences.values())]:
        end = 0
        for start, size in sorted(parts):
            assert start == end and size > 0
            end += size
        assert end == total if total else end <= length and end & (end - 1) == 0
    assert packing.pack_documents(empty, length).count() == 0


def test_neighbours_share_rare_ids():
    import numpy as np

    docs = [[5, 6, 7, 7], [1, 2, 3], [1, 2, 9], [7, 6, 8], [4, 1, 2]]
    index = packing.ShardIndex(np.concatenate(docs), np.cumsum([0, *map(len, docs)]))
    assert index.neighbours(0, np.array([False, True, True, True, True])).tolist() == [3]


def test_neighbours_are_found_by_any_weighty_id():
    import numpy as np

    docs = [[*range(10, 60), *range(10, 60), 5], [5, 1], [2], [3], [4], [6]]
    index = packing.ShardIndex(np.concatenate(docs), np.cumsum([0, *map(len, docs)]))
    assert index.neighbours(0, np.arange(6) > 0).tolist() == [1]


def test_related_documents_meet_from_anywhere_in_the_table(spark):
    """Made-up texts: each of 40 has a twin with the same rare words, stored far away."""
    texts = [" ".join(f"{a}{b}x{c}" for c in "abcdefghij") for a in "bcdfghjk" for b in "aeiou"]
    rows = [(i + 100 * half, text) for half in (0, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 8), "doc_id long, text string")
    found = defaultdict(set)
    for r in packing.pack_documents(docs, 128).collect():
        found[r.doc_id].add(r.sequence_id)
    assert all(found[i] & found[i + 100] for i in range(len(texts)))


def greedy(word: str, first: set, later: set) -> int:
    at, count = 0, 0
    while at < len(word):
        end = next((e for e in range(len(word), at, -1) if word[at:e] in (first if at == 0 else later)), None)
        if end is None:
            return 1
        at, count = end, count + 1
    return count


PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=12)


@settings(max_examples=300, deadline=None)
@given(PIECES, PIECES, st.text("abcd", max_size=14))
def test_piece_counts_equal_greedy_matching(first, later, word):
    assert token_counts.PieceCounter(first, later).count(word) == greedy(word, first, later)
    assert token_counts.PieceCounter(first).count(word) == greedy(word, first, first)


def test_counts_of_whole_texts(documents, library):
    vocabulary = set(library.get_vocab())

    def pieces(word: str) -> int:
        at, count, marked = 0, 0, word + "</w>"
        while at < len(word):
            at = next(e for e in range(len(word), at, -1)
                      if (marked[at:] if e == len(word) else word[at:e]) in vocabulary)
            count += 1
        return count

    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents).collect()}
    for r in documents.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        words = re.findall(r"(\S*?)</w>", "".join(library.id_to_token(i) for i in ids if i < 49406))
        assert got[r.doc_id] == sum(map(pieces, words)) + sum(i >= 49406 for i in ids)


def test_checksum_of_an_empty_or_null_list_is_zero(spark):
    df = spark.createDataFrame([([],), (None,)], "token_ids array<int>")
    assert [r.ids_crc32 for r in crc32_of_ids(df).collect()] == [0, 0]
