"""Similar films against all pairs computed plainly, and revenue estimates against a constant."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from lakeflat.jobs import films
from lakeflat.plans.revenue_estimates import estimate_missing_revenue
from lakeflat.schemas import CREDITS, MOVIES
from test_film_edges import movie, names


def keywords_of(cells):
    """Keywords of each film from its cells, as (id, text) pairs."""
    found = defaultdict(set)
    for film, cell in cells:
        try:
            entries = json.loads(cell or "")
        except ValueError:
            entries = []
        found[film] |= {e["name"] for e in entries if e.get("name") is not None}
    return found


def all_similarities(keywords):
    """{film: {other: similarity}} over all pairs."""
    counts = Counter(k for own in keywords.values() for k in own)
    n_films = sum(1 for own in keywords.values() if own)
    square = {k: math.log(n_films / d) ** 2 for k, d in counts.items()}
    norm = {f: math.sqrt(sum(square[k] for k in own)) for f, own in keywords.items()}
    return {
        f: {g: sum(square[k] for k in own & other) / (norm[f] * norm[g]) for g, other in keywords.items() if g != f and norm[f] * norm[g] > 0}
        for f, own in keywords.items()
    }


def test_similar_films_are_nearly_the_best(spark, odd):
    cells = duckdb.sql(f"SELECT id, keywords FROM read_parquet('{os.path.join(odd, 'movies.parquet')}')").fetchall()
    keywords = keywords_of(cells)
    exact, found = all_similarities(keywords), defaultdict(dict)
    for row in films.similar_films(spark, odd).collect():
        assert math.isclose(row.similarity, exact[row.id][row.similar_id], rel_tol=1e-9)
        found[row.id][row.similar_rank] = row.similarity
    good = total = 0
    for film in (f for f, own in keywords.items() if own):
        best = [s for s in sorted(exact[film].values(), reverse=True)[:10] if s > 0]
        total += 1
        good += all(found[film].get(rank, 0) >= 0.9 * s for rank, s in enumerate(best, 1))
        assert sorted(found[film]) == list(range(1, len(found[film]) + 1))
    assert good >= 0.97 * total


def test_revenue_estimates_beat_the_median(spark, odd):
    path = os.path.join(odd, "movies.parquet")
    known = dict(duckdb.sql(f"SELECT id, max(revenue) FROM read_parquet('{path}') WHERE revenue > 0 GROUP BY id").fetchall())
    every = {r[0] for r in duckdb.sql(f"SELECT DISTINCT id FROM read_parquet('{path}')").fetchall()}
    found = films.estimate_missing_revenue(spark, odd).collect()
    assert sorted(r.id for r in found) == sorted(f for f in every if f not in known or f % 5 == 0)
    assert all(r.held_out == (r.id in known) and 0 < r.predicted_revenue < math.inf for r in found)
    median = np.log(np.median([r for f, r in known.items() if f % 5]))
    error = np.mean([abs(math.log(r.predicted_revenue / known[r.id])) for r in found if r.held_out])
    assert error <= 0.85 * np.mean([abs(median - math.log(r)) for f, r in known.items() if f % 5 == 0])


@pytest.mark.parametrize("revenue", [None, 1000])
def test_revenue_estimates_with_little_to_learn_from(spark, revenue):
    odd_numbers = {"runtime": math.nan, "popularity": math.inf, "budget": -5}
    rows = [movie(1, revenue=revenue), movie(2), movie(5, revenue=0, **odd_numbers), movie(10, revenue=7)]
    found = estimate_missing_revenue(spark.createDataFrame(rows, MOVIES), spark.createDataFrame([], CREDITS)).collect()
    assert {r.id: r.held_out for r in found} == {2: False, 5: False, 10: True} | ({1: False} if revenue is None else {})
    assert all(0 < r.predicted_revenue < math.inf for r in found)


def test_films_that_were_compared_are_sent_once(spark, odd):
    plan = films.similar_films(spark, odd)._jdf.queryExecution().executedPlan().toString()
    # One shuffle serves for removing repeats and for ranking.
    assert plan.split("Generate inline")[0].count("Exchange hashpartitioning") == 1
