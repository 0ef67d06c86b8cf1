"""Exact order statistics and modes that scale with the data.

Spark's ``percentile`` keeps a count per distinct value and merges all of them
in one task. Counting by value first (a distributed, partially aggregated
shuffle) and then passing the counts as frequencies makes that final merge
hold each distinct value once, so its size is bounded by the value domain
(prices in cents, scores 1-5) instead of by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import checkpointed


def exact_percentiles(df: DataFrame, value: str | Column, probs: Sequence[float],
                      names: Sequence[str], group_by: Sequence[str] = (),
                      split_buckets: int | None = None, count_first: bool = True) -> DataFrame:
    """Linearly interpolated percentiles of the non-NULL values of ``value``.

    For sorted x1..xn and probability p, with h = (n - 1) p, the result is
    x[floor h + 1] + (h - floor h)(x[floor h + 2] - x[floor h + 1]).
    Values are compared as doubles. One row per group (one row in total
    without groups); NULL when a group has no value.

    By default the values are counted first (a distributed, partially
    aggregated shuffle) and the two values around each rank are picked by a
    running count over the distinct values, which then appear once each:
    this suits bounded domains (money in cents, scores). With
    ``split_buckets`` the distinct values are stored in about that many value
    ranges of similar size and only the ranges holding the needed ranks are
    sorted, so no task holds all distinct values of a group (for
    high-cardinality columns). ``count_first=False`` skips the counting shuffle for columns of
    a handful of values (review scores), where each task's partial map is
    already tiny.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    keyed = df.select(*group_by, v.alias("_v"))
    if not count_first and not split_buckets:
        pct = F.percentile(F.col("_v"), F.array(*[F.lit(float(p)) for p in probs]))
        grouped = keyed.groupBy(*group_by) if group_by else keyed
        out = grouped.agg(pct.alias("_p"))
        return out.select(*group_by, *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])
    counted = (keyed.where(F.col("_v").isNotNull())
               .groupBy(*group_by, "_v").agg(F.count(F.lit(1)).alias("_n")))
    if split_buckets:
        return _ranged_percentiles(counted, probs, names, list(group_by), split_buckets)
    return _selected_percentiles(counted, probs, names, list(group_by))


def _interpolate(lo: Column, hi: Column, total: Column, p: float) -> Column:
    """lo + (h - floor h)(hi - lo) with h = (n - 1) p, in double arithmetic."""
    h = (total - 1).cast("double") * F.lit(float(p))
    return lo + (hi - lo) * (h - F.floor(h))


def _selected_percentiles(counted: DataFrame, probs: Sequence[float], names: Sequence[str],
                          group_by: list[str]) -> DataFrame:
    """Exact percentiles from (group, value, count) rows: a running count over
    the distinct values of each group gives every value its rank range, the
    two values around each (n - 1) p are picked, and interpolated.

    The window holds each distinct value of a group once, so its size is
    bounded by the value domain, like the count-first merge it replaces.
    """
    running = Window.partitionBy(*group_by).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group_by)
    ranked = (counted.withColumn("_end", F.sum("_n").over(running))
              .withColumn("_total", F.sum("_n").over(whole)))
    return _values_at_ranks(ranked, probs, names, group_by)


def _ranks(p: float) -> tuple[Column, Column]:
    """The zero-based ranks on both sides of (n - 1) p."""
    low = F.floor((F.col("_total") - 1).cast("double") * F.lit(float(p)))
    return low, F.least(low + 1, F.col("_total") - 1)


def _values_at_ranks(ranked: DataFrame, probs: Sequence[float], names: Sequence[str],
                     g: list[str]) -> DataFrame:
    """Percentiles from values that know the rank after their last copy."""
    picks = []
    for i, p in enumerate(probs):
        k_lo, k_hi = _ranks(p)
        start = F.col("_end") - F.col("_n")
        picks.append(F.max(F.when((k_lo >= start) & (k_lo < F.col("_end")), F.col("_v")))
                     .alias(f"_lo{i}"))
        picks.append(F.max(F.when((k_hi >= start) & (k_hi < F.col("_end")), F.col("_v")))
                     .alias(f"_hi{i}"))
    agg = (ranked.groupBy(*g) if g else ranked).agg(F.max("_total").alias("_total"), *picks)
    return agg.select(*g, *[_interpolate(F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col("_total"), p)
                            .alias(n) for i, (p, n) in enumerate(zip(probs, names))])


def _ranged_percentiles(counted: DataFrame, probs: Sequence[float], names: Sequence[str],
                        group_by: list[str], ranges: int) -> DataFrame:
    """Exact percentiles from (group, value, count) rows by range selection.

    Spark's range partitioning cuts the sorted distinct values into ``ranges``
    parts of similar size, however unevenly they lie. It samples the values, so
    the parts are checkpointed: a second sample could cut elsewhere. Counts per
    part tell which ones hold the needed ranks, and only these are sorted.
    """
    g = group_by
    parts = checkpointed(counted.repartitionByRange(ranges, *g, "_v")
                         .withColumn("_range", F.spark_partition_id()))
    whole = Window.partitionBy(*g)
    before = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy(*g, "_range").agg(F.sum("_n").alias("_size")).select(
        *[F.col(c).alias(f"_g{i}") for i, c in enumerate(g)], F.col("_range").alias("_part"), "_size",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"),
        F.sum("_size").over(whole).alias("_total"))
    needed = F.lit(False)
    for p in probs:
        low, high = _ranks(p)
        needed |= (low < F.col("_start") + F.col("_size")) & (high >= F.col("_start"))
    same = F.col("_range") == F.col("_part")
    for i, c in enumerate(g):
        same &= F.col(c).eqNullSafe(F.col(f"_g{i}"))
    running = Window.partitionBy(*g, "_range").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (parts.join(starts.where(needed), same)
              .withColumn("_end", F.col("_start") + F.sum("_n").over(running)))
    return _values_at_ranks(ranked, probs, names, g)


def exact_median(df: DataFrame, value: str | Column, name: str = "median",
                 group_by: Sequence[str] = ()) -> DataFrame:
    """Exact median (mean of the two middle values for an even count)."""
    return exact_percentiles(df, value, [0.5], [name], group_by)


def most_frequent_value(value: str | Column, labels: Sequence[str] | None = None) -> Column:
    """Aggregate: the most frequent non-NULL value; ties go to the smallest.

    Strings compare in code-point order. With ``labels`` the values are ranked
    by their position in that list instead (for ordered categories, so the
    lower bin wins a tie). Spark's ``mode`` keeps a map of distinct values per
    group and merges the partial maps, so its size is bounded by the number of
    distinct values of a group (payment types, categories, bins), not rows.
    """
    v = F.col(value) if isinstance(value, str) else value
    if labels is None:
        return F.mode(v, deterministic=True)
    names = F.array(*[F.lit(x) for x in labels])
    ordinal = F.array_position(names, v)
    pick = F.mode(F.when(ordinal > 0, ordinal), deterministic=True)
    return F.element_at(names, pick.cast("int"))


def most_frequent(df: DataFrame, value: str | Column, name: str,
                  group_by: Sequence[str] = (), labels: Sequence[str] | None = None) -> DataFrame:
    """``most_frequent_value`` per group (one row in total without groups)."""
    best = most_frequent_value(value, labels)
    if group_by:
        return df.groupBy(*group_by).agg(best.alias(name))
    return df.agg(best.alias(name))


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order: Sequence[Column], k: int,
                    rank_name: str = "rank", split_on: str | None = None,
                    splits: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    A group can be very large (one category holding most products), so the
    ranking runs in two phases: rows are first ranked within
    (group, hash bucket of ``split_on``) and only each bucket's first ``k``
    survive; the final ranking then sees at most ``splits * k`` rows per
    group. ``order`` must be a total order for the result to be unique.
    """
    if split_on is not None:
        salt = F.pmod(F.xxhash64(F.col(split_on)), F.lit(splits))
        w1 = Window.partitionBy(*group_by, salt).orderBy(*order)
        df = df.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1")
    w = Window.partitionBy(*group_by).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w).cast("int"))
            .where(F.col(rank_name) <= k))
