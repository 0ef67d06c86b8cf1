"""Benchmark passages in documents, against comparing every window in plain Python."""

import random
import re

import pytest

from marketlens.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain(docs, items, window):
    found = []
    for key, text in docs:
        words, hit, held = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            size = min(window, len(own))
            for i in range(len(own) - size + 1 if own else 0):
                for j in range(len(words) - size + 1):
                    if words[j:j + size] == own[i:i + size]:
                        hit.update(range(j, j + size))
                        held.add(str(item) if item is not None else "")
        found.append((key, len(words), len(hit), sorted(held)))
    return sorted(found, key=repr)


@pytest.mark.parametrize("window", [10, 4])
def test_passages_equal_a_plain_search(spark, window):
    """Made-up texts over few words, so that passages and parts of them recur."""
    rng = random.Random(window)
    some = ["Ab", "c", "é1", "Σ", "d-e", "x y", "ÀB", "7"]
    text = lambda n: " ".join(rng.choice(some) + rng.choice(["", ".", ",\n", "  "]) for _ in range(n))
    items = [(i, text(rng.choice([1, 2, 3, 5, 12, 30]))) for i in range(8)]
    items += [(3, text(15)), (None, text(14)), (50, None), (51, " ... "), items[4]]
    docs = [(i, text(rng.randrange(40))) for i in range(40)]
    docs += [(100 + i, f"{text(9)} {t} {text(4)}") for i, (_, t) in enumerate(items[:10])]
    docs += [(1, None), (None, ""), (7, items[7][1]), (7, items[7][1]), (8, "long " * 4000 + (items[9][1] or ""))]
    got = find_passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
                        spark.createDataFrame(items, "item_id long, text string"), window=window)
    assert sorted(map(tuple, got.collect()), key=repr) == plain(docs, items, window)


def test_empty_tables_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "some text here", "x", 4)], "doc_id long, text string, context string, row int")
    items = spark.createDataFrame([(1, "text")], "item_id long, text string")
    assert [tuple(r) for r in find_passages(docs, items).collect()] == [(1, 3, 1, ["1"])]
    assert [tuple(r) for r in find_passages(docs, items.limit(0)).collect()] == [(1, 3, 0, [])]
    assert find_passages(docs.limit(0), items).count() == 0
