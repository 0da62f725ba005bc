"""Reusable operators against brute-force Python versions on small random inputs."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakeflat.operators.graph import shortest_hops
from lakeflat.operators.latest import avg_of_counts, latest_per_key
from lakeflat.operators.pairs import shared_group_pairs
from lakeflat.operators.ranking import competition_rank, top_n_per_group


def brute_rank(values):
    nonnull = [v for v in values if v is not None]
    return [1 + (len(nonnull) if v is None else sum(1 for u in nonnull if u > v)) for v in values]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_competition_rank_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    values = [rng.choice([None, *range(12)]) for _ in range(300)]
    values = [None if v is None else float(v) for v in values]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v double")
    got = {r.k: r.r for r in competition_rank(df, "v", "r", buckets=4).collect()}
    expected = dict(enumerate(brute_rank(values)))
    assert got == expected


def test_competition_rank_all_null_and_single_value(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k int, v double")
    assert {r.k: r.r for r in competition_rank(df, "v", "r").collect()} == {1: 1, 2: 1}
    df = spark.createDataFrame([(1, 5.0)], "k int, v double")
    assert [r.r for r in competition_rank(df, "v", "r").collect()] == [1]


def test_top_n_per_group_cuts_ties(spark):
    df = spark.createDataFrame([(g, i, 1.0) for g in range(3) for i in range(10)], "g int, i int, v double")
    out = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("i")], 4, "rank").collect()
    assert sorted((r.g, r.i, r.rank) for r in out) == [(g, i, i + 1) for g in range(3) for i in range(4)]


def test_latest_per_key_breaks_ties_by_id(spark):
    df = spark.createDataFrame([(1, 5, 10), (1, 5, 11), (1, 4, 12), (2, 1, 1)], "k int, t int, id int")
    out = latest_per_key(df, ["k"], [F.col("t").desc(), F.col("id").desc()]).collect()
    assert sorted((r.k, r.id) for r in out) == [(1, 11), (2, 1)]


def test_avg_of_counts_ignores_absent_groups(spark):
    df = spark.createDataFrame([(1, 2010, "a"), (1, 2010, "b"), (1, 2012, None), (1, 2012, "c")], "m int, y int, t string")
    assert [(r.m, r.avg_count) for r in avg_of_counts(df, "m", "y", "t").collect()] == [(1, 1.5)]


def _random_groups(seed: int, n_groups: int = 40, n_nodes: int = 30):
    rng = random.Random(seed)
    return [(g, f"n{rng.randrange(n_nodes)}") for g in range(n_groups) for _ in range(rng.randrange(1, 6))]


def brute_hops(members, source):
    by_group, by_node = defaultdict(set), defaultdict(set)
    for g, n in members:
        by_group[g].add(n)
        by_node[n].add(g)
    if source not in by_node:
        return {}
    dist, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for g in by_node[node]:
            for other in by_group[g]:
                if other not in dist:
                    dist[other] = dist[node] + 1
                    queue.append(other)
    return dist


@pytest.mark.parametrize("seed", [4, 5])
def test_shortest_hops_matches_breadth_first_search(spark, seed):
    members = _random_groups(seed)
    df = spark.createDataFrame(members, "group int, node string")
    got = {r.node: r.hops for r in shortest_hops(df, "n0").collect()}
    assert got == brute_hops(members, "n0")
    assert shortest_hops(df, "nobody").count() == 0


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_shared_group_pairs_match_brute_force(spark, min_shared):
    members = _random_groups(6, n_groups=60, n_nodes=12) + [(0, None)]
    df = spark.createDataFrame(members, "group int, node string")
    got = {(r.a, r.b): r.n_shared for r in shared_group_pairs(df, min_shared).collect()}
    by_group = defaultdict(set)
    for g, n in members:
        if n is not None:
            by_group[g].add(n)
    counts = defaultdict(int)
    for nodes in by_group.values():
        for a, b in combinations(sorted(nodes), 2):
            counts[(a, b)] += 1
    assert got == {k: v for k, v in counts.items() if v >= min_shared}


def test_linear_correction_matches_numpy(spark):
    import numpy as np

    from lakeflat.plans.verification import fit_corrections

    rng = np.random.default_rng(7)
    rows = []
    for loc, n in [(1, 50), (2, 12), (3, 9)]:
        x = rng.normal(280, 5, n)
        y = 0.9 * x + 30 + rng.normal(0, 1, n)
        rows += [(loc, float(a), float(b)) for a, b in zip(x, y)]
    rows += [(4, 280.0, 281.0 + i) for i in range(12)]  # forecasts all equal: no fit
    pairs = spark.createDataFrame(rows, "location_id long, temp double, observed double")
    got = {r.location_id: r for r in fit_corrections(pairs).collect()}
    assert sorted(got) == [1, 2]
    for loc, r in got.items():
        x = np.array([a for lc, a, _ in rows if lc == loc])
        y = np.array([b for lc, _, b in rows if lc == loc])
        slope, intercept = np.polyfit(x, y, 1)
        assert r.slope == pytest.approx(slope, rel=1e-9)
        assert r.intercept == pytest.approx(intercept, rel=1e-9)
        assert r.rmse_before == pytest.approx(np.sqrt(np.mean((x - y) ** 2)), rel=1e-9)
        assert r.rmse_after == pytest.approx(np.sqrt(np.mean((intercept + slope * x - y) ** 2)), rel=1e-6)
        assert r.rmse_after <= r.rmse_before


@pytest.mark.parametrize("seed,min_shared", [(11, 2), (12, 3), (13, 4)])
def test_shared_group_pairs_with_a_hot_node_and_a_large_group(spark, seed, min_shared):
    rng = random.Random(seed)
    members = [(g, f"n{rng.randrange(25)}") for g in range(80) for _ in range(rng.randrange(1, 5))]
    members += [(g, "hot") for g in range(0, 80, 2)]
    members += [(999, f"n{i}") for i in range(25)]
    df = spark.createDataFrame(members, "group int, node string")
    got = {(r.a, r.b): r.n_shared for r in shared_group_pairs(df, min_shared).collect()}
    by_group = defaultdict(set)
    for g, n in members:
        by_group[g].add(n)
    counts = defaultdict(int)
    for nodes in by_group.values():
        for a, b in combinations(sorted(nodes), 2):
            counts[(a, b)] += 1
    assert got == {k: v for k, v in counts.items() if v >= min_shared}


def test_shared_group_pairs_are_counted_without_looking_up_every_pair(spark):
    df = spark.createDataFrame(_random_groups(6), "group int, node string")
    plan = shared_group_pairs(df, 2)._jdf.queryExecution().optimizedPlan().toString()
    # One join finds the nodes of enough groups, two put back the names.
    assert plan.count("Join ") == 3
