"""Change points, stored summaries and silence alerts against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from functools import lru_cache

import numpy as np
import pytest

from conftest import duck
from helpers import assert_same
from lakeflat.jobs import weather
from lakeflat.plans.change_points import best_segments
from lakeflat.plans.observations import observed_celsius
from lakeflat.schemas import RESPONSES
from lakeflat.session import scratch_path
from lakeflat.sources import daily_sketches
from lakeflat.streaming import jobs as streams
from lakeflat.tables import read_table


def lowest_cost(values, least, penalty):
    """Try every division."""
    spread = lambda part: float(((part - part.mean()) ** 2).sum()) + penalty

    @lru_cache(None)
    def best(start):
        rest = [spread(values[start:end]) + best(end) for end in range(start + least, len(values) - least + 1)]
        return min([spread(values[start:]), *rest])

    return best(0)


@pytest.mark.parametrize("n", [1, 6, 7, 13, 14, 25, 60])
def test_segments_have_the_lowest_cost(n):
    rng = np.random.default_rng(n)
    values = rng.normal(0, 2, n) + np.repeat(rng.normal(0, 8, n // 9 + 1), 9)[:n]
    borders = best_segments(values, 7, 50.0)
    parts = [values[a:b] for a, b in zip(borders, borders[1:])]
    assert borders[0] == 0 and borders[-1] == n and (len(parts) == 1 or min(map(len, parts)) >= 7)
    cost = sum(float(((part - part.mean()) ** 2).sum()) + 50 for part in parts)
    assert cost == pytest.approx(lowest_cost(values, 7, 50.0))


def test_change_points_cover_every_day(spark, sf001):
    days = weather.current_daily_summary(spark, sf001).groupBy("location_id").count()
    segments = weather.temperature_change_points(spark, sf001).groupBy("location_id").sum("n_days")
    assert sorted(map(tuple, days.collect())) == sorted(map(tuple, segments.collect()))


def test_stored_summaries_describe_every_span(spark, odd):
    observed = [(r.fetched_at.date(), r.celsius, r.location_id) for r in observed_celsius(read_table(spark, odd, "responses")).collect()]
    found = {(r.last_day, r.n_days): r for r in weather.stored_daily_sketches(spark, odd).collect()}
    first, last = min(observed)[0], max(observed)[0]
    expected = 0
    for day in (first + dt.timedelta(days=i) for i in range((last - first).days + 1)):
        for n_days in (1, 7, 30):
            span = [(c, place) for at, c, place in observed if day - dt.timedelta(days=n_days) < at <= day]
            if not span:
                continue
            expected += 1
            r, values, places = found[day, n_days], sorted(c for c, _ in span), len({place for _, place in span})
            assert r.n_obs == len(span) and abs(r.n_locations - places) <= max(1, 0.05 * places)
            for value, q in ((r.p10, 0.1), (r.p50, 0.5), (r.p90, 0.9)):
                low, high = values.index(value) + 1, len(values) - values[::-1].index(value)
                wanted, error = np.ceil(q * len(span)), max(1, 0.02 * len(span))
                assert low - error <= wanted <= high + error
    assert len(found) == expected


def test_a_late_day_rewrites_only_its_own_summary(spark):
    root = scratch_path(spark, "summaries")
    rows = lambda day, *values: spark.createDataFrame([(1, dt.datetime(2026, 3, day), v) for v in values], "location_id long, fetched_at timestamp_ntz, celsius double")
    daily_sketches.store_daily_sketches(rows(1, 1.0, 2.0).union(rows(2, 5.0)), root)
    daily_sketches.store_daily_sketches(rows(2, 6.0, 7.0, 8.0), root)
    found = {(r.last_day.day, r.n_days): (r.n_obs, r.p50) for r in daily_sketches.describe_spans(spark, root, (1, 2)).collect()}
    assert found == {(1, 1): (2, 1.0), (2, 1): (3, 7.0), (1, 2): (2, 1.0), (2, 2): (5, 6.0)}


def test_alerts_come_during_the_silence_and_once(spark):
    """Batches are worked off one by one, and the last one twice, as after a stop."""
    start = dt.datetime(2026, 3, 1)
    folder, rng = scratch_path(spark, "silence"), random.Random(4)
    row = lambda hour, place, status: (rng.randrange(1 << 40), place, "current", start, start + dt.timedelta(hours=hour), status, None)
    batches = [
        [row(0, 1, 200), row(1, 2, 200), row(2, 3, 500)],
        [row(24, 1, 200), row(20, 2, None)],  # location 1 is back after exactly 24 hours
        [row(26, 3, 500)],  # location 2 is silent since hour 1
        [row(80, 2, 200), row(81, 1, 200), row(80, 2, 200)],  # location 1 was silent from hour 24
        [row(104, 9, None), row(105, 9, None)],
    ]
    raised = []
    for batch in batches:
        spark.createDataFrame(batch, RESPONSES).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(RESPONSES).parquet(f"{folder}/in")
        streams.silent_locations_stream(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
        alerts = streams.read_silence_alerts(spark, f"{folder}/out").collect()
        raised.append(sorted((r.location_id, (r.last_received_at - start).total_seconds() / 3600) for r in alerts))
    assert raised == [[], [], [(2, 1)], [(1, 24), (2, 1)], [(1, 24), (2, 1), (2, 80)]]


def test_alerts_of_a_whole_table(spark, odd):
    folder = scratch_path(spark, "silence")
    stream = spark.readStream.schema(RESPONSES).parquet(f"{odd}/responses.parquet*")
    streams.silent_locations_stream(stream, f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
    assert_same(streams.read_silence_alerts(spark, f"{folder}/out"), duck(odd), streams.SILENT_LOCATIONS_SQL)
