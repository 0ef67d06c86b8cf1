"""Comparing two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def version_diff(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Per ``key``, how many rows the new version added and removed.

    Rows are equal if all columns are, NULL equal to NULL, and repeated rows
    count as often as they occur. ``change`` is 'added' or 'removed' where only
    one version has the key, else 'changed'; keys without a difference are left
    out. Both versions are dealt by the key once, which serves both groupings.
    """
    sides = [df.select(*new.columns, F.lit(a).alias("_new"), F.lit(b).alias("_old")) for df, a, b in ((new, 1, 0), (old, 0, 1))]
    counts = (sides[0].unionByName(sides[1]).repartition(key).groupBy(*new.columns)
              .agg(F.sum("_new").alias("_new"), F.sum("_old").alias("_old")))
    surplus = F.col("_new") - F.col("_old")
    return (counts.groupBy(key).agg(
        F.when(F.sum("_old") == 0, "added").when(F.sum("_new") == 0, "removed").otherwise("changed").alias("change"),
        F.sum(F.greatest(surplus, F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(-surplus, F.lit(0))).alias("rows_removed"))
        .where("rows_added > 0 or rows_removed > 0"))
