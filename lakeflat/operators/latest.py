"""Picking one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each key by ``order`` (e.g. latest fetch, then larger id).

    Planned as a window group limit of 1: each task keeps only its best row per key
    before the shuffle, so a hot key sends one row per task, not all of its rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def avg_of_counts(df: DataFrame, outer: str, inner: str, col: str, out: str = "avg_count") -> DataFrame:
    """Count non-null ``col`` per (outer, inner), then average those counts per ``outer``.

    Inner groups with no row are not counted: only combinations present in the data exist.
    """
    counted = df.groupBy(outer, inner).agg(F.count(col).alias("_c"))
    return counted.groupBy(outer).agg(F.avg("_c").alias(out))
