"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors with a cosine of at least c lie within a squared distance of
2 - 2c. After a random rotation the vectors are cut into blocks of a few
dimensions; in at least one block two near vectors differ by no more than that
block's share of the squared distance. So each block is joined by range: its
leading coordinates form a grid, a vector is at home in one cell and visits
the cells that its range touches. Pairs that meet and keep a block's budget
are then verified on the whole vectors, each in the first such block only.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.shipping import ship_package
from marketlens.session import checkpointed

BLOCK = 8
GRID = 2
CELL = 0.25
TILE = 2048
SLACK = 1 + 1e-9


def rotation(dimensions: int) -> np.ndarray:
    """A fixed random rotation, which spreads differences over all blocks."""
    return np.linalg.qr(np.random.default_rng(7).normal(size=(dimensions, dimensions)))[0]


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def blocks(dimensions: int) -> list[slice]:
    return [slice(i, min(i + BLOCK, dimensions)) for i in range(0, dimensions, BLOCK)]


def squared(a: np.ndarray, b: np.ndarray, part: slice) -> np.ndarray:
    """Squared distances, summed in one order whatever the arrays' shapes."""
    total = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]))
    for i in range(part.start, part.stop):
        total += (a[..., i] - b[..., i]) ** 2
    return total


def places(rows: pd.DataFrame, limit: float) -> pd.DataFrame:
    """One row per block and grid cell that a vector is in or visits."""
    found = []
    for size, group in rows.groupby(rows["embedding"].map(len)):
        turned = unit(np.stack(group["embedding"].to_numpy())) @ rotation(size)
        for b, part in enumerate(blocks(size)):
            reach = np.sqrt(limit * (part.stop - part.start) / size) * SLACK
            axes = turned[:, part][:, :GRID]
            home = np.floor(axes / CELL).astype(np.int64)
            low, high = np.floor((axes - reach) / CELL), np.floor((axes + reach) / CELL)
            span = int((high - low).max(initial=0)) + 1
            for step in product(range(span), repeat=axes.shape[1]):
                cell = low.astype(np.int64) + np.array(step)
                inside = (cell <= high).all(axis=1)
                spot = group.loc[inside, ["node", "label", "copies", "embedding"]].copy()
                spot["cell"] = [f"{size}/{b}/" + ",".join(map(str, c)) for c in cell[inside].tolist()]
                spot["home"] = (cell[inside] == home[inside]).all(axis=1)
                found.append(spot)
    return pd.concat(found) if found else pd.DataFrame(columns=["node", "label", "copies", "embedding", "cell", "home"])


def compare(homes: pd.DataFrame, guests: pd.DataFrame, block: int, cosine: float) -> pd.DataFrame:
    """Per vector at home: how many others it links to, and the least vector
    that the links found here connect it with."""
    if not len(homes) or not len(guests):
        return pd.DataFrame({"a": [], "links": [], "b": []})
    left, right = (unit(np.stack(x["embedding"].to_numpy())) for x in (homes, guests))
    size, limit = left.shape[1], 2 - 2 * cosine
    turn, parts = rotation(size), blocks(left.shape[1])
    # The product's shape must not change a value: the rotation is applied row by row.
    left_turned, right_turned = (np.einsum("ij,jk->ik", x, turn) for x in (left, right))
    budget = [limit * (p.stop - p.start) / size * SLACK for p in parts]
    a_ids, b_ids = homes["node"].to_numpy(), guests["node"].to_numpy()
    copies, links = guests["copies"].to_numpy(), np.zeros(len(homes), np.int64)
    pairs = []
    for at in range(0, len(homes), 256):
        mine = slice(at, at + 256)
        near = squared(left_turned[mine, None], right_turned[None], parts[block]) <= budget[block]
        i, j = np.nonzero(near)
        i += at
        keep = a_ids[i] != b_ids[j]
        for earlier in range(block):
            i, j = i[keep], j[keep]
            keep = squared(left_turned[i], right_turned[j], parts[earlier]) > budget[earlier]
        i, j = i[keep], j[keep]
        keep = np.einsum("ij,ij->i", left[i], right[j]) >= cosine
        i, j = i[keep], j[keep]
        np.add.at(links, i, copies[j])
        pairs.append((i, j))
    i, j = (np.concatenate(x) for x in zip(*pairs))
    here, of_guest = a_ids.copy(), b_ids.copy()
    while True:
        old = here.copy(), of_guest.copy()
        np.minimum.at(here, i, of_guest[j])
        np.minimum.at(of_guest, j, here[i])
        if (old[0] == here).all() and (old[1] == of_guest).all():
            break
    mine, theirs = np.unique(i), np.unique(j)
    return pd.DataFrame({"a": np.concatenate([a_ids[mine], b_ids[theirs]]),
                         "links": np.concatenate([links[mine], np.zeros(len(theirs), np.int64)]),
                         "b": np.concatenate([here[mine], of_guest[theirs]])})


def valid_vector(vector: str):
    """True for a vector with a direction: neither null, empty or zero nor with
    null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(df: DataFrame, cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                 label: str = "label", tile: int = TILE) -> DataFrame:
    """(key, n_links, component_id) of every row: how many other rows with the
    same label have a cosine of at least ``cosine`` with it, and the smallest
    key reachable over such links.

    Vectors without a direction, rows with a null label and vectors of other
    lengths link with nothing. Equal vectors are compared once and counted as
    often as they occur. Crowded cells are cut into tiles of at most about
    ``tile`` by ``tile`` vectors, so no task holds a whole cell. Other columns
    are left out; a row whose key is null links with nothing.
    """
    ship_package(df.sparkSession)
    rows = df.select(F.col(key).alias("key"), F.col(vector).alias("embedding"), F.col(label).alias("label"))
    usable = F.col("key").isNotNull() & F.col("label").isNotNull() & valid_vector("embedding")
    distinct = checkpointed(rows.where(usable).groupBy("label", "embedding")
                            .agg(F.min("key").cast("long").alias("node"), F.count("*").alias("copies")))
    limit = 2 - 2 * cosine
    fields = {f.name: f.dataType.simpleString() for f in distinct.schema}
    schema = ", ".join(f"{n} {fields[n]}" for n in ("node", "label", "copies", "embedding"))

    def place(parts):
        for part in parts:
            for at in range(0, len(part), 2000):
                yield places(part.iloc[at:at + 2000], limit)

    placed = distinct.mapInPandas(place, f"{schema}, cell string, home boolean")
    tiles = (placed.groupBy("label", "cell").agg(F.count("*").alias("n"), F.count_if("home").alias("homes"))
             .where("n > 1 and homes > 0")
             .select("label", "cell", F.ceil(F.col("homes") / tile).cast("int").alias("home_tiles"),
                     F.ceil(F.col("n") / tile).cast("int").alias("guest_tiles")))
    placed = placed.join(tiles, ["label", "cell"])
    own = F.xxhash64("node")
    as_guest = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("home_tiles") - 1)).alias("i"),
                             F.pmod(own, "guest_tiles").cast("int").alias("j"), F.lit(False).alias("host"))
    as_home = placed.where("home").select("*", F.pmod(own, "home_tiles").cast("int").alias("i"),
                                          F.explode(F.sequence(F.lit(0), F.col("guest_tiles") - 1)).alias("j"),
                                          F.lit(True).alias("host"))

    def meet(group: pd.DataFrame) -> pd.DataFrame:
        block = int(group["cell"].iloc[0].split("/")[1])
        return compare(group[group["host"]], group[~group["host"]], block, cosine)

    met = checkpointed(as_home.unionByName(as_guest).groupBy("label", "cell", "i", "j")
                       .applyInPandas(meet, "a long, links long, b long"))
    groups = components(met.select("a", "b")).withColumnRenamed("component", "group")
    counts = met.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    found = (distinct.join(counts, "node", "left").join(groups, "node", "left")
             .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("group", "node").alias("component_id")))
    linked = rows.where(usable).join(found, ["label", "embedding"]).select("key", "n_links", "component_id")
    alone = rows.where(~usable).select("key", F.lit(0).cast("long").alias("n_links"),
                                       F.col("key").cast("long").alias("component_id"))
    return linked.unionByName(alone).withColumnRenamed("key", key)
