"""Similar titles, influence and teams against plain versions. All names and titles are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from lakeflat.operators.influence import shared_group_influence
from lakeflat.plans.title_matches import _places, film_title_matches


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_title_matches_equal_comparing_every_pair(spark):
    rng = random.Random(8)
    titles = ["".join(rng.choices("ab é", k=rng.randint(1, 30))) for _ in range(40)] + ["  The\tNight ", "the night", "東京の夜明け前", "東京の夜明け", "abcd", "abce"]
    for _ in range(160):
        changed = list(rng.choice(titles))
        for _ in range(rng.randint(0, 6)):
            place = rng.randrange(len(changed) + 1)
            changed[place : place + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
        titles.append("".join(changed))
    rows = [(rng.randrange(150), title, rng.choice(["2001-01-01", "2001-12-31", "2002-02-02", "2001-13-01", None])) for title in titles]
    want = {}
    plain = [(i, " ".join(t.lower().split()), d[:4]) for i, t, d in rows if d and d != "2001-13-01"]
    for i, a, year in plain:
        for j, b, other in plain:
            if i < j and year == other and a and b and 5 * (d := distance(a, b)) <= (longer := max(len(a), len(b))):
                want[i, j] = max(want.get((i, j), 0), 1 - d / longer)
    found = film_title_matches(spark.createDataFrame(rows + rows[:9], "id long, title string, release_date string"))
    assert {(r.id_a, r.id_b): pytest.approx(r.similarity) for r in found.collect()} == want and len(want) > 30


def test_long_titles_match_as_comparing_every_pair_finds(spark):
    rng = random.Random(12)
    titles = ["".join(rng.choices("abcdé", k=length)) for length in (36, 39, 40, 44, 45, 49, 58, 90)]
    for title in titles[:]:
        for changes in range(len(title) // 5 - 3, len(title) // 5 + 2):
            changed = list(title)
            for _ in range(changes):
                place = rng.randrange(len(changed) + 1)
                changed[place : place + rng.randint(0, 1)] = rng.choice(["", "x", "é"])
            titles.append("".join(changed))
        titles.append("x" * (len(title) // 5) + title)  # every part moved
        titles.append(title[len(title) // 5 :])
    close = {(i, j) for j, b in enumerate(titles) for i, a in enumerate(titles[:j]) if 5 * distance(a, b) <= max(len(a), len(b))}
    rows = [(i, title, "2001-01-01") for i, title in enumerate(titles)] + [(0, None, "2001-01-01"), (1, titles[1], None)]
    found = film_title_matches(spark.createDataFrame(rows, "id long, title string, release_date string"))
    assert {(r.id_a, r.id_b) for r in found.collect()} == close and len(close) > 40


def test_a_very_long_title_has_few_keys(spark):
    titles = spark.createDataFrame([("2001", "".join(random.Random(3).choices("abcdefgh", k=300)))], "year string, title string")
    assert _places(titles).count() < 10_000  # one for each length, part and place would be 105,286


def test_parts_of_titles_are_not_copied_to_every_executor(spark):
    rows = spark.createDataFrame([(1, "one title", "2001-01-01"), (2, "one titel", "2001-02-01")], "id long, title string, release_date string")
    plan = film_title_matches(rows)._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=merge)" in plan


def test_influence_solves_its_equation(spark):
    rng = random.Random(9)
    casts = {film: {min(int(rng.expovariate(0.05)), 99) for _ in range(rng.randint(1, 6))} for film in range(80)} | {80: {200}, 81: {201, 202}}
    members = [(film, str(name)) for film, cast in casts.items() for name in cast]
    names = sorted({name for _, name in members})
    shared = np.zeros((len(names), len(names)))
    for cast in casts.values():
        for a in cast:
            for b in cast - {a}:
                shared[names.index(str(a)), names.index(str(b))] += 1
    total = shared.sum(axis=0)
    exact = np.linalg.solve(np.eye(len(names)) - 0.85 * shared / np.where(total, total, 1), np.full(len(names), 0.15))
    table = spark.createDataFrame(members + members[:20] + [(5, None)], "film int, name string")
    found = {r.name: r.influence for r in shared_group_influence(table, "name", "film").collect()}
    assert found == {name: pytest.approx(value, rel=1e-4) for name, value in zip(names, exact)}


def closed_sets(casts, min_groups):
    """Every set that some films have in common, by intersecting until nothing new appears."""
    found = {frozenset(cast) for cast in casts.values()}
    new = found
    while new:
        new = {a & b for a in new for b in found if len(a & b) >= 3} - found
        found |= new
    counted = {tuple(sorted(team)): sum(team <= cast for cast in casts.values()) for team in found if len(team) >= 3}
    return {team: n for team, n in counted.items() if n >= min_groups}
