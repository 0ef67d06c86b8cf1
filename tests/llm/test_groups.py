"""Near-duplicate groups of texts and embeddings, against comparing all pairs."""

import numpy as np
import pytest

from marketlens.llm import simhash
from marketlens.llm.components import components
from marketlens.llm.embedding_links import near_vectors


def groups(n: int, near) -> list[int]:
    found = list(range(n))
    while True:
        new = [min(found[j] for j in (i, *near(i))) for i in range(n)]
        if new == found:
            return found
        found = new


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, x) for x in range(101, 130)] + [(201, 202), (202, 203), (203, 201)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100),
                   **dict.fromkeys(range(201, 204), 201)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("crowd", [4096, 5])
def test_fingerprints_link_within_the_distance(spark, crowd):
    rng = np.random.default_rng(1)
    prints = {int(base) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 5), replace=False))
              for base in rng.integers(0, 1 << 62, 3) for _ in range(60)}
    bits = np.array(sorted(prints), np.uint64)
    want = groups(len(bits), lambda i: np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 4).tolist())
    df = spark.createDataFrame(list(enumerate(map(int, bits))), "node long, simhash long")
    got = dict(map(tuple, components(simhash.near_links(df, 4, crowd)).collect()))
    assert [got.get(i, i) for i in range(len(bits))] == want


def test_odd_texts_group_by_fingerprint(spark, documents, empty):
    df = documents.selectExpr("doc_id", "text").union(spark.createDataFrame([(None, "no id")], "doc_id long, text string"))
    got = {r.doc_id: (r.simhash, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert len(got) == 10 and got[None][1] is None
    assert got[1] == got[2] == got[3] == (0, 1) and got[0] == got[4] and got[4][1] == 0
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("tile", [2048, 7])
def test_embedding_links_equal_all_pairs(spark, tile):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    vectors = (centres[rng.integers(0, 12, 120)] + rng.normal(size=(120, 24)) * 0.12).tolist()
    vectors += [vectors[0], [2 * x for x in vectors[0]], [0.0] * 24, None, [float("nan")] * 24, [None] * 24, [], [1.0]]
    labels = [i % 2 for i in range(120)] + [0, 0, 0, 0, 0, 0, 0, 0]
    labels[5] = None
    rows = [(i, v, lab, "other") for i, (v, lab) in enumerate(zip(vectors, labels))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, copies string")
    ok = [i for i in range(122) if labels[i] is not None]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in ok}
    near = {i: [j for j in ok if j != i and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98] if i in unit else []
            for i in range(len(rows))}
    assert 50 < sum(map(len, near.values()))
    want = groups(len(rows), near.__getitem__)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors(df, tile=tile).collect()}
    assert got == {i: (len(near[i]), want[i]) for i in range(len(rows))}
    assert near_vectors(df.limit(0)).count() == 0
