"""Series over time, on a few responses made up for the tests and on the dirty test table."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from helpers import rows_of
from lakeflat.jobs import weather
from lakeflat.plans import temperatures
from lakeflat.schemas import RESPONSES
from lakeflat.session import scratch_path
from lakeflat.sources import forecast_series
from lakeflat.tables import read_table


def observed(spark, readings):
    """Invented current-weather responses of one place: (time, temperature in Kelvin)."""
    rows = []
    for i, (at, kelvin) in enumerate(readings):
        when = dt.datetime.fromisoformat(at)
        values = {"response_id": i, "location_id": 1, "kind": "current", "fetched_at": when, "received_at": when,
                  "status_code": 200, "body": json.dumps({"main": {"temp": kelvin}})}
        rows.append(tuple(values.get(name) for name in RESPONSES.names))
    return spark.createDataFrame(rows, RESPONSES)


def test_hours_are_interpolated_across_days(spark):
    readings = [("2026-01-31 22:30", 273.15), ("2026-01-31 23:00", 274.15), ("2026-02-01 01:00", 276.15), ("2026-02-01 01:00", 278.15)]
    found = [(r.hour.hour, round(r.celsius, 6), r.gap_minutes) for r in temperatures.hourly_temperature_series(observed(spark, readings)).orderBy("hour").collect()]
    assert found == [(23, 1.0, 0.0), (0, 2.5, 120.0), (1, 4.0, 0.0)]
    assert temperatures.hourly_temperature_series(observed(spark, [("2026-01-31 22:30", 280)])).count() == 0


def test_frost_spells_cross_month_ends(spark):
    readings = [("2026-01-31 05:00", 270.15), ("2026-02-01 05:00", "271.15"), ("2026-02-01 12:00", 280), ("2026-02-02 05:00", 273.15), ("2026-02-04 05:00", 263.15)]
    found = temperatures.frost_spells(observed(spark, readings)).orderBy("first_day").collect()
    assert [(r.first_day.isoformat(), r.n_days, round(r.min_celsius, 6)) for r in found] == [("2026-01-31", 2, -3.0), ("2026-02-04", 1, -10.0)]


def test_forecasts_merge_in_any_order(spark, odd):
    responses = read_table(spark, odd, "responses")
    want = rows_of(forecast_series.newest_forecasts(responses))
    root = scratch_path(spark, "series_test")
    assert forecast_series.read_series(spark, root).count() == 0
    for part in (2, 0, 1, 2):
        forecast_series.merge_forecasts(responses.where(F.col("response_id") % 3 == part), root)
    assert rows_of(forecast_series.read_series(spark, root)) == want and want


def test_daily_run_repeats_and_takes_empty_days(spark, odd):
    raw, out = scratch_path(spark, "daily_raw"), scratch_path(spark, "daily_out")
    last = weather.daily_lake_run(spark, odd, raw_root=raw, out_root=out)
    day = last.first()["run_date"].isoformat()
    empty = weather.daily_lake_run(spark, odd, "1999-01-01", raw, out)
    assert {r.output: r.n_items for r in empty.collect()} == dict.fromkeys(["raw_forecasts", "history", "series", "index", "rejections"], 0)
    assert rows_of(weather.daily_lake_run(spark, odd, day, raw, out)) == rows_of(last)
