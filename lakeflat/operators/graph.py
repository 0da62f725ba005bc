"""Graph search over a bipartite membership table (for example actors and the casts they share)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.session import checkpoint_root


def shortest_hops(
    members: DataFrame,
    source: str,
    node: str = "node",
    group: str = "group",
    max_hops: int | None = None,
) -> DataFrame:
    """Breadth-first search from ``source`` over nodes linked by sharing a group.

    ``members`` has one row per (group, node). Two nodes are linked when they share a group,
    but the pairs are never formed: each round maps the frontier to its groups and the
    groups to their members, two equi-joins whose size is that of the frontier's groups.
    Nodes already reached are removed with an anti join. The reached set is cut from its
    lineage every round with a reliable ``checkpoint`` in ``spark.checkpoint.dir``, so long
    searches keep short plans and survive executor loss.

    Returns (``node``, ``hops``) for every node reachable from ``source``; ``source`` itself
    has 0 hops. An unknown ``source`` gives an empty result.
    """
    checkpoint_root(members.sparkSession)
    edges = members.select(F.col(group).alias("g"), F.col(node).alias("n")).where(
        F.col("n").isNotNull() & F.col("g").isNotNull()
    ).distinct()
    edges = edges.checkpoint()
    frontier = edges.where(F.col("n") == source).select("n").distinct().withColumn("hops", F.lit(0)).checkpoint()
    # The reached set is the union of the checkpointed rounds: each round is written once,
    # and the union's plan only grows by one stored piece per round.
    reached = frontier
    hops = 0
    while not frontier.isEmpty():
        if max_hops is not None and hops >= max_hops:
            break
        hops += 1
        groups = frontier.join(edges, "n").select("g").distinct()
        neighbours = groups.join(edges, "g").select("n").distinct()
        frontier = neighbours.join(reached.select("n"), "n", "left_anti").withColumn("hops", F.lit(hops)).checkpoint()
        reached = reached.unionByName(frontier)
    return reached.select(F.col("n").alias(node), F.col("hops").cast("int").alias("hops"))
