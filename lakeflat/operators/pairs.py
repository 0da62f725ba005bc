"""Counting co-membership pairs: which members share at least a given number of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.operators.coded import coded_members


def shared_group_pairs(
    members: DataFrame, min_shared: int, node: str = "node", group: str = "group"
) -> DataFrame:
    """Unordered pairs of distinct nodes that share at least ``min_shared`` groups.

    ``members`` holds (group, node) rows. Returns (a, b, n_shared) with a < b in code-point
    order. Exact, and every pair of a group costs one number:

    1. Nodes in fewer than ``min_shared`` groups cannot qualify and are dropped.
    2. Each node of a group sends the list of those behind it to the place where its own
       pairs are counted, so no pair is sent again or looked up afterwards.
    3. Names are put back for the pairs that qualify.

    The lists of a group grow with the square of its size, which suits casts and teams.
    """
    t = max(int(min_shared), 1)
    m, names = coded_members(members, node, group)
    often = m.groupBy("n").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= t)
    groups = m.join(often.select("n"), "n").groupBy("g").agg(F.sort_array(F.collect_list("n")).alias("nodes"))
    lists = groups.select("nodes", F.posexplode("nodes").alias("place", "x")).where(F.col("place") + 1 < F.size("nodes"))
    lists = lists.select("x", F.slice("nodes", F.col("place") + 2, F.size("nodes")).alias("behind")).repartition("x")
    counted = lists.select("x", F.explode("behind").alias("y")).groupBy("x", "y").agg(F.count(F.lit(1)).alias("n_shared"))
    named = (
        counted.where(F.col("n_shared") >= t)
        .join(names.select(F.col("n").alias("x"), F.col("name").alias("x_name")), "x")
        .join(names.select(F.col("n").alias("y"), F.col("name").alias("y_name")), "y")
    )
    return named.select(F.least("x_name", "y_name").alias("a"), F.greatest("x_name", "y_name").alias("b"), "n_shared")
