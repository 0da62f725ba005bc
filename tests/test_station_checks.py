"""Distances around the edges of the map, and as-of joins against a search of all rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from lakeflat.operators.asof import greatest_before
from lakeflat.plans.station_checks import near_locations


def distance(a, b):
    (la, oa), (lb, ob) = (map(math.radians, place) for place in (a, b))
    cosine = math.sin(la) * math.sin(lb) + math.cos(la) * math.cos(lb) * math.cos(oa - ob)
    return 6371 * math.acos(max(-1.0, min(1.0, cosine)))


def test_near_locations_equal_measuring_every_pair(spark):
    rng = random.Random(5)
    places = [(0.0, 179.9), (0.0, -179.9), (89.9, 0.0), (89.9, 180.0), (-90.0, 10.0), (-89.5, -120.0), (48.1, 11.6), (48.1, 11.6)]
    places += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(150)]
    table = spark.createDataFrame([(i, lat, lon) for i, (lat, lon) in enumerate(places)], "location_id long, lat double, lon double")
    for radius in (30.0, 900.0, 21_000.0):
        found = [tuple(r) for r in near_locations(table, radius).collect()]
        want = {(i, j) for i, a in enumerate(places) for j, b in enumerate(places) if i != j and distance(a, b) <= radius}
        assert len(found) == len(set(found)) and set(found) == want


def test_greatest_before_equals_searching_all_rows(spark):
    rng = random.Random(6)
    start = dt.datetime(2026, 3, 1)
    moment = lambda: start + dt.timedelta(hours=rng.randrange(120))
    rows = [(i, rng.choice("ab"), moment()) for i in range(200)] + [(200, None, start), (201, "c", start)]
    facts = [(rng.choice("ab"), moment(), rng.randrange(1000)) for _ in range(40)]
    left = spark.createDataFrame(rows, "id int, k string, t timestamp_ntz")
    right = spark.createDataFrame(facts, "k string, t timestamp_ntz, v int")
    found = {r.id: r.best for r in greatest_before(left, right, ["k"], "t", F.col("v"), "best").collect()}
    assert found == {i: max((v for key, at, v in facts if key == k and at <= t), default=None) for i, k, t in rows}
