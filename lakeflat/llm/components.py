"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.llm.staging import spread, staged


def _stars(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b: tie the neighbours of every node to its smallest.

    First each node ties its larger neighbours to the smallest node it sees, then its smaller ones;
    alternating the two keeps the number of links within that of the start.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    larger = both.where("b > a").join(spread(lowest), "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    smallest = larger.groupBy("a").agg(F.min("b").alias("low"))
    tied = larger.join(spread(smallest), "a")
    return (
        tied.select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        .unionByName(smallest.select("a", F.col("low").alias("b")))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map every node of the links (columns a and b) to the smallest node it is connected with.

    Returns node and component; the smallest node of a component has no row of its own. The links are
    rewritten in rounds, each written to shared storage, until a round changes nothing; their number
    grows with the logarithm of the longest path. Only two totals per round reach the driver.
    """
    current = staged(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    totals = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = totals(current)
    while before[0]:
        current = staged(_stars(current), "links")
        now = totals(current)
        if now == before:
            break
        before = now
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
