"""Spelling variants, against comparing all pairs of words in plain Python."""

import random
from collections import Counter

import pytest

from marketlens.llm.spelling import letter_runs, spelling_variants


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain(words, min_length, ratio):
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= min_length and n >= 2}
    close = {w: [v for v in counts if near(v, w)] for w in counts}
    forms = {}
    for w, n in counts.items():
        best = min(close[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * n else None
    rows = []
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows.append((w, forms[w], root, n, len(close[w]), counts.get(forms[w])))
    return sorted(rows)


@pytest.mark.parametrize("min_length,ratio,letters", [(1, 2, "aabÿ😀"), (3, 3, "aabÿz")])
def test_variants_equal_all_pairs(spark, min_length, ratio, letters):
    """Made-up words over few letters, so that most have near ones."""
    rng = random.Random(ratio)
    kinds = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 10))) for _ in range(300)]
    words = [w for w in kinds for _ in range(int(2 ** rng.uniform(0, 9)))] + [None, None, "", "", "é" * 3000, "é" * 3000, "é" * 2999, "é" * 2999]
    got = spelling_variants(spark.createDataFrame([(w,) for w in words], "word string").repartition(7),
                            min_length=min_length, ratio=ratio)
    assert sorted(map(tuple, got.collect())) == plain(words, min_length, ratio)


def test_letter_runs(spark):
    df = spark.createDataFrame([(1, "Don't STOP, ÀÉ×x 12ab_c\nΩend"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in letter_runs(df).collect()] == ["don", "t", "stop", "ÀÉ×x", "ab", "c", "end"]


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).count() == 0
