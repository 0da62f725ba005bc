"""Streaming jobs replayed over small hand-made arrivals, with a stop and a restart.

The responses below are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from lakeflat.schemas import RESPONSES
from lakeflat.session import scratch_path
from lakeflat.sources import lake
from lakeflat.streaming import jobs as streams

T = datetime(2026, 3, 1, 10, 0, 0)


def current(rid, loc, fetched, received, temp, status=200):
    return (rid, loc, "current", fetched, received, status, json.dumps({"main": {"temp": temp}}))


def forecast(rid, loc, fetched, received, temps):
    body = json.dumps({"list": [{"dt_txt": "2026-03-02 00:00:00", "main": {"temp_min": t}} for t in temps]})
    return (rid, loc, "forecast", fetched, received, 200, body)


ARRIVALS = [
    [
        current(1, 1, T, T + timedelta(minutes=1), 280.0),
        current(2, 1, T + timedelta(minutes=20), T + timedelta(minutes=21), 282.0),
        forecast(3, 1, T, T + timedelta(minutes=2), [280.0, "281"]),
        current(4, 1, T, T, 275.0, status=500),
    ],
    [
        current(1, 1, T, T + timedelta(hours=2), 280.0),  # a copy arriving later
        forecast(3, 1, T, T + timedelta(hours=2), [280.0, "281"]),  # a copy arriving later
        current(5, 1, T + timedelta(minutes=30), T + timedelta(hours=6, minutes=59), 290.0),  # late, still counts
        current(6, 1, T + timedelta(minutes=40), T + timedelta(hours=7, minutes=1), 300.0),  # too late for its hour
        current(7, 1, T + timedelta(hours=9), T + timedelta(hours=9), 270.0),
    ],
    [
        forecast(8, 1, T, T + timedelta(days=10), [282.0]),  # ten days late
        current(9, 1, T + timedelta(days=10), T + timedelta(days=10), 270.0),  # closes all hours before it
    ],
]


def replay(spark, name, start):
    folder = scratch_path(spark, name)
    for rows in ARRIVALS:
        spark.createDataFrame(rows, RESPONSES).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(RESPONSES).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in")
        start(stream, f"{folder}/out", f"{folder}/cp").awaitTermination()
    return folder


def test_curated_stream_adds_each_entry_once(spark):
    folder = replay(spark, "t_stream_curate", streams.curate_forecasts_stream)
    rows = sorted((r.response_id, r.pos, round(r.celsius, 2)) for r in spark.read.parquet(f"{folder}/out").collect())
    assert rows == [(3, 0, 6.85), (3, 1, 7.85), (8, 0, 8.85)]


def test_hourly_stream_drops_only_rows_after_the_hour_closes(spark):
    folder = replay(spark, "t_stream_hourly", streams.hourly_observed_stream)
    out = spark.read.parquet(f"{folder}/out").collect()
    assert len({(r.location_id, r.window_start) for r in out}) == len(out)  # each hour is written once
    got = {r.window_start: (r.n_obs, round(r.min_celsius, 2), round(r.max_celsius, 2)) for r in out}
    assert got == {
        datetime(2026, 3, 1, 10): (3, 6.85, 16.85),
        datetime(2026, 3, 1, 19): (1, -3.15, -3.15),
    }


def test_health_stream_counts_copies_once(spark):
    folder = replay(spark, "t_stream_health", streams.response_health_stream)
    out = streams.read_response_health(spark, f"{folder}/out").collect()
    got = {(r.window_start, r.kind): (r.n_total, r.n_accepted, r.n_failed) for r in out}
    assert got[(T, "current")] == (2, 1, 1)
    assert got[(T, "forecast")] == (2, 2, 0)
    assert got[(T + timedelta(minutes=15), "current")] == (1, 1, 0)


def test_history_stream_lands_each_slot_once(spark):
    folder = replay(
        spark, "t_stream_history", lambda s, out, cp: streams.land_current_stream(spark, s, out, cp)
    )
    history = lake.read_history(spark, f"{folder}/out").collect()
    assert sorted(r.response_id for r in history) == [1, 2, 5, 6, 7, 9]


def test_an_observation_received_just_before_its_hour_closes_counts(spark):
    arrivals = [
        [current(1, 1, T + timedelta(hours=6, minutes=1), T + timedelta(hours=6, minutes=1), 280.0)],
        [current(2, 1, T + timedelta(minutes=30), T + timedelta(hours=6, minutes=59), 290.0)],
        [current(3, 1, T + timedelta(days=2), T + timedelta(days=2), 290.0)],
    ]
    folder = scratch_path(spark, "t_stream_late_hour")
    for rows in arrivals:
        spark.createDataFrame(rows, RESPONSES).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        stream = spark.readStream.schema(RESPONSES).parquet(f"{folder}/in")
        streams.hourly_observed_stream(stream, f"{folder}/out", f"{folder}/cp").awaitTermination()
    hours = {r.window_start: r.n_obs for r in spark.read.parquet(f"{folder}/out").collect()}
    assert hours == {T: 1, T + timedelta(hours=6): 1}
