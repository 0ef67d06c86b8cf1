"""Connected components of a link table, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpointed


def _to_least(links: DataFrame) -> DataFrame:
    """Hang the partners of each ``a`` onto the least among them and ``a``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(least, "a")


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); the component is
    the smallest node reachable.

    Links alternate between two steps until none changes: each node's larger
    partners move to its least partner, then its smaller ones do. Hubs cost no
    more than their links: each step is one pre-aggregated minimum and a join.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = checkpointed(links.distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_least(large)
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            small.select("a", F.col("least").alias("b")))
        links = checkpointed(small.where("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(links.select("b", "b")).distinct()
