"""Ranking and top-k blocks."""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """At most ``n`` rows per group, numbered 1..n by ``order``; ties are cut.

    ``row_number`` followed by a ``<= n`` filter lets Spark insert a per-partition group
    limit before the shuffle, so each task ships at most ``n`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows of a sort (planned as a top-k, without a full sort)."""
    return df.orderBy(*order).limit(k)


def value_ranks(df: DataFrame, metric: str, rank_col: str, buckets: int | None = None) -> DataFrame:
    """One row per distinct ``metric`` value of ``df`` (null included) with ``rank_col``: 1 plus
    the number of rows of ``df`` with a strictly larger value. Null ranks after every non-null
    value (1 plus the number of non-null rows). Ties share a rank and leave gaps, as SQL
    ``rank()`` over a descending order does.

    A whole-table ``rank()`` window would pull every row into one task. Instead the
    distinct values are counted (a distributed aggregate) and split into value ranges by
    approximate quantiles, which enter the plan as a scalar subquery (one array of
    ``buckets`` numbers). Each range gets a running count within itself plus the total of
    the ranges above it; only the per-range totals - at most ``buckets`` rows - meet in
    one task. The ranks are exact; the quantiles only balance the ranges. There are as many ranges as
    shuffle partitions unless ``buckets`` says otherwise.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.groupBy(metric).agg(F.count(F.lit(1)).alias("_n"))
    nonnull = counts.where(F.col(metric).isNotNull())
    probs = [i / buckets for i in range(1, buckets)] or [0.5]
    bounds = nonnull.select(F.percentile_approx(F.col(metric), probs, 1000)).scalar()
    # The number of distinct bounds below the value: its position in the sorted union of
    # the bounds and itself, minus one. Monotone in the value, which is all a range needs.
    merged = F.sort_array(F.array_union(bounds, F.array(F.col(metric))))
    inside_range = F.coalesce(F.array_position(merged, F.col(metric)) - 1, F.lit(0))
    # Nulls form their own range below every value.
    keyed = counts.withColumn("_bucket", F.when(F.col(metric).isNull(), F.lit(-1)).otherwise(inside_range))
    totals = keyed.groupBy("_bucket").agg(F.sum("_n").alias("_total"))
    above = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_total").over(above), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(F.col(metric).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return keyed.join(F.broadcast(offsets), "_bucket").select(
        metric,
        (F.lit(1) + F.col("_offset") + F.coalesce(F.sum("_n").over(inside), F.lit(0))).cast("int").alias(rank_col),
    )


def competition_rank(df: DataFrame, metric: str, rank_col: str, buckets: int | None = None) -> DataFrame:
    """Add ``rank_col`` to every row of ``df``: its competition rank by descending ``metric``
    (see ``value_ranks``), joined back on the value."""
    ranks = value_ranks(df, metric, rank_col, buckets)
    return df.join(ranks, df[metric].eqNullSafe(ranks[metric]), "left").drop(ranks[metric])
