"""SimHash fingerprints of texts and the groups they form.

Fingerprints that differ in few bits are found by meeting in the middle: each
one emits the variants within half the distance, and two near ones share a
variant. Of a distance over 64 bits at most half falls into one of the two
32-bit halves, so the variants are taken per half (within a quarter of the
distance, 66 of them for 4 bits instead of 2,081), and fingerprints that meet
are compared in full. Where thousands meet in one variant, their comparison is
replaced by variants of the whole fingerprint: all that share one of those are
near each other, so each links to the least of them and nothing is compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.llm.arrow_columns import add_columns
from marketlens.llm.components import components
from marketlens.llm.shipping import ship_package
from marketlens.session import checkpointed

SEED = 42
CROWD = 4096


def fingerprint_of(text: str | None, words_per_shingle: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles."""
    import xxhash

    digest = xxhash.xxh64_digest
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[words_per_shingle - 1:] if len(words) >= words_per_shingle else ends[-1:]
    first = np.concatenate([[0], ends + 1])[:len(last)]
    hashes = b"".join([digest(line[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())])
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 20):
        part = np.frombuffer(hashes[at:at + (1 << 20)], np.uint8).reshape(-1, 8)
        total += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(last)).tobytes(), "big", signed=True)


def fingerprints(df: DataFrame, text: str = "text", shingle: int = 4,
                 fingerprint: str = "simhash") -> DataFrame:
    """Add the 64-bit fingerprint of the whole text.

    A-Z count as lower case; words lie between ASCII white space. A text with
    fewer words than a shingle has one shingle of all of them; one without
    words, or a null, has fingerprint 0. A bit is set if it is set in more
    than half of the shingles' XXH64 values, repeated shingles included.
    """
    def compute(rows: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([fingerprint_of(t, shingle) for t in rows.column(text).to_pylist()], pa.int64())]

    return add_columns(df, text, StructType([StructField(fingerprint, LongType())]), lambda: compute)


def ball(bits: int, radius: int) -> list[int]:
    """All masks of ``bits`` bits with at most ``radius`` set, as signed longs."""
    masks = [sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(range(bits), r)]
    return [m - (1 << 64) if m >= 1 << 63 else m for m in masks]


def _compare_runs(distance: int, crowd: int):
    """For rows sorted by variant: a link (a, b) from each fingerprint to the
    first one that near ones sharing the variant connect it with, and (a, null)
    for each member of a crowded variant."""
    def near_pairs(fp: np.ndarray, key: np.ndarray) -> Iterator[tuple]:
        for step in range(1, len(key)):
            same = np.flatnonzero(key[step:] == key[:-step])
            if not len(same):
                break
            close = same[np.bitwise_count(fp[same] ^ fp[same + step]) <= distance]
            if len(close):
                yield close, close + step

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(a, b=None) -> pa.RecordBatch:
            other = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)
            return pa.RecordBatch.from_arrays([pa.array(a), other], names=["a", "b"])

        held, crowded = np.empty((3, 0), np.int64), None
        for batch in batches:
            rows = np.stack([np.asarray(batch.column(i)) for i in range(3)])
            if not rows.shape[1]:
                continue
            if crowded is not None:
                more = rows[0] == crowded
                yield out(rows[2][more])
                rows = rows[:, ~more]
                if not rows.shape[1]:
                    continue
                crowded = None
            rows = np.concatenate([held, rows], axis=1)
            cut = int(np.searchsorted(rows[0], rows[0][-1]))
            held, whole = rows[:, cut:], rows[:, :cut]
            if held.shape[1] > crowd:
                crowded = held[0][0]
                yield out(held[2])
                held = held[:, :0]
            yield from settled(whole, out)
        yield from settled(held, out)

    def settled(rows: np.ndarray, out) -> Iterator[pa.RecordBatch]:
        _, at, size = np.unique(rows[0], return_inverse=True, return_counts=True)
        many = size[at] > crowd if len(at) else np.zeros(0, bool)
        if many.any():
            yield out(rows[2][many])
        rows = rows[:, ~many & (size[at] > 1)] if len(at) else rows
        fp, first, before = rows[1].view(np.uint64), np.arange(rows.shape[1]), None
        while before is None or (first != before).any():
            before = first.copy()
            for i, j in near_pairs(fp, rows[0]):
                least = np.minimum(first[i], first[j])
                np.minimum.at(first, i, least)
                np.minimum.at(first, j, least)
        moved = first != np.arange(len(first))
        if moved.any():
            yield out(rows[2][moved], rows[2][first[moved]])

    return run


def near_links(prints: DataFrame, distance: int = 4, crowd: int = CROWD) -> DataFrame:
    """Links (a, b) that connect the rows (node, simhash), all with different
    fingerprints, into the same groups as all pairs within ``distance`` bits."""
    spark = prints.sparkSession
    ship_package(spark)
    masks = F.lit(ball(32, distance // 4)) if distance else F.array(F.lit(0).cast("long"))
    low = F.col("simhash").bitwiseAND((1 << 32) - 1)
    high = F.shiftrightunsigned("simhash", 32)
    keys = F.concat(F.transform(masks, lambda m: low.bitwiseXOR(m)),
                    F.transform(masks, lambda m: high.bitwiseXOR(m).bitwiseOR(1 << 32)))
    met = prints.select(F.explode(keys).alias("variant"), "simhash", "node")
    met = met.repartition("variant").sortWithinPartitions("variant")
    found = checkpointed(met.mapInArrow(_compare_runs(distance, crowd), "a long, b long"))
    crowds = found.where("b is null").select(F.col("a").alias("node")).distinct().join(prints, "node")
    whole = crowds.select("node", F.explode(F.transform(
        F.lit(ball(64, distance // 2)), lambda m: F.col("simhash").bitwiseXOR(m))).alias("variant"))
    least = whole.groupBy("variant").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = whole.join(least, "variant").select(F.col("node").alias("a"), "b").distinct()
    return found.where("b is not null").union(stars)


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4,
                    distance: int = 4) -> DataFrame:
    """(key, simhash, component_id) of every row: the component is the smallest
    key reachable over fingerprints that differ in at most ``distance`` bits.

    ``distance`` is a multiple of 4. Rows with equal fingerprints, exact copies
    and texts without words among them, belong together. A row whose key is
    null forms no group and has a null component. An empty table gives an
    empty result. Other columns are left out.
    """
    if distance < 0 or distance % 4:
        raise ValueError("distance must be a multiple of 4")
    prints = checkpointed(fingerprints(df.select(F.col(key), F.col(text)), text, shingle).drop(text))
    distinct = checkpointed(prints.where(F.col(key).isNotNull()).groupBy("simhash")
                            .agg(F.min(key).cast("long").alias("node")))
    groups = components(near_links(distinct, distance))
    found = distinct.join(groups, "node", "left").select(
        "simhash", F.coalesce("component", "node").alias("component_id"))
    own = F.when(F.col(key).isNotNull(), F.col("component_id"))
    return prints.join(found, "simhash", "left").select(key, "simhash", own.alias("component_id"))
