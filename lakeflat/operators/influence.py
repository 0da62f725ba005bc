"""Standing of the nodes of a network whose links are shared groups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.operators.coded import coded_members, dealt_out
from lakeflat.session import checkpoint_root


def shared_group_influence(members: DataFrame, node: str, group: str, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Influence of each node: 1 - damping, and ``damping`` times what its neighbours pass on.

    Two nodes are linked once for each group that they share, and a node divides its influence evenly among its
    links. The links are never formed: a group adds up what its members pass on over one link, and each member
    receives that sum without its own part. ``members`` has rows of ``node`` and ``group``.

    Each round combines the two before it (Chebyshev's method), which takes some 25 rounds where repeating
    the plain step would take over 100. Every round is written to ``spark.checkpoint.dir``. The memberships are
    dealt out twice before the rounds, by node and by group, so that a round sends only sums.
    """
    checkpoint_root(members.sparkSession)
    coded, names = coded_members(members, node, group)
    edges = coded.checkpoint()
    sizes = edges.groupBy("g").agg((F.count("*") - 1).alias("others"))
    start = edges.join(sizes, "g").groupBy("n").agg(F.sum("others").alias("links"))
    # Influence grows with the number of links, so their share of all links is a good first guess.
    mean = start.agg(F.avg("links").alias("mean"))  # one row
    guess = (1 - damping) + damping * F.coalesce(F.try_divide(F.col("links"), F.col("mean")), F.lit(0.0))
    state = start.join(F.broadcast(mean)).select("n", "links", guess.alias("value"), guess.alias("before")).checkpoint()
    linked = edges.join(sizes.where("others > 0").select("g"), "g")
    by_node, by_group = dealt_out(linked, "n"), dealt_out(linked, "g")

    rounds = math.ceil(math.log(tolerance / 2) / math.log(damping / (1 + math.sqrt(1 - damping**2))))
    weight = 1.0
    for i in range(rounds):
        if i:
            weight = 1 / (1 - damping**2 / 2) if i == 1 else 1 / (1 - damping**2 * weight / 4)
        passed = F.try_divide(F.col("value"), F.col("links"))
        sums = by_node.join(state.select("n", passed.alias("passed")), "n").groupBy("g").agg(F.sum("passed").alias("total"))
        received = by_group.join(sums, "g").groupBy("n").agg(F.sum("total").alias("received"), F.count("*").alias("linked"))
        step = (1 - damping) + damping * F.coalesce(F.col("received") - F.col("linked") * passed, F.lit(0.0))
        following = F.lit(weight) * (step - F.col("before")) + F.col("before")
        state = state.join(received, "n", "left").select("n", "links", following.alias("value"), F.col("value").alias("before")).checkpoint()
    by_node.unpersist(), by_group.unpersist()
    return state.join(names, "n").select(F.col("name").alias(node), F.col("value").alias("influence"))
