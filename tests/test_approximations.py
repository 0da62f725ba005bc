"""Queries without reference SQL, checked against exact answers on the dirty test tables."""

from __future__ import annotations

import json
import math
from collections import defaultdict, deque

from pyspark.sql import functions as F

from conftest import duck
from lakeflat.jobs import films, weather
from lakeflat.plans import films as film_plans
from lakeflat.plans import observations
from lakeflat.tables import read_table


def test_approx_top_keywords_meet_the_error_bounds(spark, odd):
    exact = {r.keyword: r.nb_occurences for r in films.top_keywords(spark, odd).collect()}
    approx = films.approx_top_keywords(spark, odd).collect()
    assert len(approx) == min(100, len(exact))
    kth = sorted(exact.values(), reverse=True)[len(approx) - 1]
    for r in approx:
        assert abs(r.nb_occurences - exact[r.keyword]) <= 0.01 * exact[r.keyword]
        assert exact[r.keyword] >= 0.99 * kth


def test_approx_distinct_actors_within_five_percent(spark, odd):
    sql = f"""
    SELECT CAST(year(CASE WHEN regexp_full_match(m.release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                     THEN TRY_STRPTIME(m.release_date, '%Y-%m-%d')::DATE END) AS INTEGER) AS year,
           count(DISTINCT c.name) AS n
    FROM movies m JOIN ({film_plans.CAST_ROWS_SQL}) c ON m.id = c.movie_id
    WHERE c.name IS NOT NULL GROUP BY 1
    """
    exact = {y: n for y, n in duck(odd).execute(sql).fetchall()}
    approx = {r.year: r.n_actors for r in films.approx_distinct_actors_per_year(spark, odd).collect()}
    assert set(approx) == set(exact)
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n


def test_approx_quantiles_pick_values_near_the_right_rank(spark, odd):
    obs = observations.observed_celsius(read_table(spark, odd, "responses"))
    values = defaultdict(list)
    for r in obs.collect():
        values[r.location_id].append(r.celsius)
    out = weather.approx_temperature_quantiles(spark, odd).collect()
    assert {r.location_id for r in out} == set(values)
    for r in out:
        vs = sorted(values[r.location_id])
        n = len(vs)
        assert r.n_obs == n and r.p10 <= r.p50 <= r.p90
        for q, p in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == p]
            assert ranks, "not an observed value"
            target = math.ceil(q * n)
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9


def test_row_ids_are_unique_and_rows_kept(spark, odd):
    df = weather.with_row_id(spark, odd)
    n = read_table(spark, odd, "responses").count()
    assert df.count() == n
    assert df.select("row_id").distinct().count() == n
    assert df.where(F.col("row_id").isNull()).count() == 0


def test_actor_separation_matches_breadth_first_search(spark, odd):
    credits = read_table(spark, odd, "credits").select("cast").collect()
    casts = []
    for (cell,) in credits:
        try:
            entries = json.loads(cell) if cell is not None and cell.lstrip(" ").startswith("[") else None
        except ValueError:
            entries = None
        if isinstance(entries, list):
            casts.append({e.get("name") for e in entries if isinstance(e, dict) and isinstance(e.get("name"), str)})
    by_name = defaultdict(list)
    for i, cast in enumerate(casts):
        for name in cast:
            by_name[name].append(i)
    source = films.most_credited_actor(read_table(spark, odd, "credits"))
    dist, queue = {source: 0}, deque([source])
    while queue:
        name = queue.popleft()
        for i in by_name[name]:
            for other in casts[i]:
                if other not in dist:
                    dist[other] = dist[name] + 1
                    queue.append(other)
    got = {r.actor: r.hops for r in films.actor_separation(spark, odd).collect()}
    assert got == dist
