"""Forecast flattening, gating and landing on small hand-made responses.

All bodies below are made up for the tests; they imitate the weather service's format.
"""

from __future__ import annotations

import json
from datetime import datetime

import pytest

from lakeflat.operators.pairing import zip_by_position
from lakeflat.plans import forecasts, responses
from lakeflat.schemas import RESPONSES
from lakeflat.session import scratch_path
from lakeflat.sources import lake


def _forecast(entries) -> str:
    return json.dumps({"cod": "200", "city": {"country": "FR"}, "list": entries})


def _entry(dt_txt, temp_min) -> dict:
    return {"dt_txt": dt_txt, "main": {"temp_min": temp_min, "temp": temp_min}}


def _resp(spark, rows):
    return spark.createDataFrame(rows, RESPONSES)


T0 = datetime(2026, 3, 1, 6, 0, 0)


def row(rid, body, kind="forecast", status=200, loc=1, fetched=T0, received=None):
    return (rid, loc, kind, fetched, received or fetched, status, body)


def test_temperature_text_number_and_junk(spark):
    body = _forecast(
        [_entry("2026-03-01 00:00:00", 280.0), _entry("2026-03-01 03:00:00", "280.0"), _entry("2026-03-01 06:00:00", "oops")]
    )
    out = forecasts.forecast_celsius(_resp(spark, [row(1, body)])).orderBy("pos").collect()
    assert [r.celsius for r in out] == [pytest.approx(6.850000000000023, abs=0), pytest.approx(6.850000000000023, abs=0), None]
    assert [r.pos for r in out] == [0, 1, 2]


def test_empty_null_and_missing_lists_give_no_rows(spark):
    bodies = [json.dumps({"list": []}), json.dumps({"list": None}), json.dumps({"city": {}})]
    df = _resp(spark, [row(i, b) for i, b in enumerate(bodies)])
    assert forecasts.forecast_celsius(df).count() == 0


def test_bad_bodies_and_statuses_are_not_documents(spark):
    good = _forecast([_entry("2026-03-01 00:00:00", 280.0)])
    rows = [
        row(1, good),
        row(2, good[:-5]),  # cut off
        row(3, "<html>502</html>"),
        row(4, good, status=500),
        row(5, good, status=None),
        row(6, good, kind="current"),
        row(7, "[1, 2]"),
        row(8, None),
        row(1, good),  # a copy of response 1
    ]
    out = forecasts.forecast_celsius(_resp(spark, rows)).collect()
    assert [r.response_id for r in out] == [1]


def test_coldest_ignores_null_and_breaks_ties_by_time(spark):
    body = _forecast(
        [
            _entry("2026-03-01 09:00:00", 270.0),
            _entry("2026-03-01 03:00:00", None),
            _entry("2026-03-01 06:00:00", 270.0),
            _entry("2026-03-01 00:00:00", 275.0),
        ]
    )
    nothing = _forecast([_entry("2026-03-01 00:00:00", "n/a")])
    out = forecasts.forecast_coldest(_resp(spark, [row(1, body), row(2, nothing)])).collect()
    assert len(out) == 1
    assert out[0].dt_txt == "2026-03-01 06:00:00"
    assert out[0].celsius == pytest.approx(270.0 - 273.15)


def test_gate_accepts_exactly_200(spark):
    rows = [row(1, "{}", status=200), row(2, "{}", status=204), row(3, "{}", status=500), row(4, "{}", status=None)]
    gated = responses.gate_responses(_resp(spark, rows))
    assert {r.response_id: r.accepted for r in gated.collect()} == {1: True, 2: False, 3: False, 4: False}
    report = {(r.kind, r.status_code): r.n_rejected for r in responses.rejection_report(gated).collect()}
    assert report == {("forecast", 204): 1, ("forecast", 500): 1, ("forecast", None): 1}


def test_zip_pairs_every_row_whatever_the_partitioning(spark):
    left = spark.createDataFrame([(d, p, f"t{d}{p}") for d in range(3) for p in range(40)], "doc int, pos int, t string")
    right = spark.createDataFrame([(d, p, float(p)) for d in range(3) for p in range(40)], "doc int, pos int, v double")
    paired = zip_by_position(left.coalesce(1), right.repartition(3), ["doc"], "pos")
    rows = paired.collect()
    assert len(rows) == 120
    assert all(r.t == f"t{r.doc}{r.pos}" and r.v == r.pos for r in rows)


def test_daily_landing_keeps_latest_and_rerun_changes_nothing(spark):
    body = _forecast([_entry("2026-03-01 00:00:00", 280.0)])
    early, late = datetime(2026, 3, 1, 6), datetime(2026, 3, 1, 18)
    other_day = datetime(2026, 3, 2, 6)
    zone = scratch_path(spark, "test_daily")
    first = _resp(spark, [row(1, body, fetched=early), row(2, body, fetched=late), row(3, body, fetched=other_day)])
    lake.land_daily_forecasts(first, zone)
    lake.land_daily_forecasts(first, zone)
    landed = lake.read_zone(spark, zone, lake.DAILY_SCHEMA)
    assert sorted(r.response_id for r in landed.collect()) == [2, 3]
    # A later run with only the second day replaces that day and keeps the first.
    lake.land_daily_forecasts(_resp(spark, [row(4, body, fetched=datetime(2026, 3, 2, 20))]), zone)
    landed = lake.read_zone(spark, zone, lake.DAILY_SCHEMA)
    assert sorted(r.response_id for r in landed.collect()) == [2, 4]


def test_snapshot_reads_one_partition(spark):
    body = _forecast([_entry("2026-03-01 00:00:00", 280.0)])
    zone = scratch_path(spark, "test_snapshot")
    lake.land_daily_forecasts(
        _resp(spark, [row(1, body, fetched=datetime(2026, 3, 1, 6)), row(2, body, fetched=datetime(2026, 3, 2, 6))]),
        zone,
    )
    day = lake.read_snapshot(spark, zone, "2026-03-02")
    assert [r.response_id for r in day.collect()] == [2]
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan
    assert lake.read_snapshot(spark, zone, "2026-04-01").count() == 0


def test_history_lands_each_fetch_once_and_only_grows(spark):
    obs = json.dumps({"main": {"temp": 280.0}})
    t1, t2 = datetime(2026, 3, 1, 6, 0, 1), datetime(2026, 3, 1, 6, 0, 2)
    zone = scratch_path(spark, "test_history")
    batch = _resp(spark, [row(1, obs, kind="current", fetched=t1), row(2, obs, kind="current", fetched=t2)])
    lake.land_current_history(spark, batch, zone)
    lake.land_current_history(spark, batch, zone)
    history = lake.read_history(spark, zone).collect()
    assert sorted((r.fetch_time, r.response_id) for r in history) == [("06_00_01", 1), ("06_00_02", 2)]
    raw = lake.read_zone(spark, zone, lake.HISTORY_SCHEMA)
    assert raw.count() == 2


def test_by_kind_keeps_kinds_apart(spark):
    f = _forecast([_entry("2026-03-01 00:00:00", 280.0)])
    c = json.dumps({"main": {"temp": 280.0}})
    zone = scratch_path(spark, "test_by_kind")
    lake.land_by_kind(
        _resp(spark, [row(1, f), row(2, c, kind="current", fetched=datetime(2026, 3, 1, 23))]), zone
    )
    landed = lake.read_zone(spark, zone, lake.BY_KIND_SCHEMA)
    assert sorted((r.kind, r.response_id) for r in landed.collect()) == [("current", 2), ("forecast", 1)]


def test_forecast_celsius_has_no_join(spark):
    body = _forecast([_entry("2026-03-01 00:00:00", 280.0)])
    plan = forecasts.forecast_celsius(_resp(spark, [row(1, body)]))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
