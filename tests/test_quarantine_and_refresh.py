"""Unusable responses, catalogue refreshes and forecast bands, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from lakeflat.plans import uncertainty
from lakeflat.schemas import  RESPONSES
from lakeflat.sources import catalogue, quarantine

START = dt.datetime(2026, 3, 1)


def landed(spark, rows):
    """Responses from (id, kind, hours after the start, status, body)."""
    moments = [(i, kind, START + dt.timedelta(hours=h), status, body) for i, kind, h, status, body in rows]
    return spark.createDataFrame([(i, 1, kind, at, at, status, body) for i, kind, at, status, body in moments], RESPONSES)


def test_each_unusable_item_is_set_aside_and_the_rest_passes(spark, tmp_path):
    good = {"dt_txt": "2026-03-02 00:00:00", "main": {"temp_min": "271.5"}}
    entries = [good, 5, "text", None, [good], {"dt_txt": "2026-02-30 00:00:00", "main": {"temp_min": 1}}, {"main": {"temp_min": 1}},
               {"dt_txt": "2026-03-02 03:00:00", "main": {"temp_min": "280d"}}, {"dt_txt": "2026-03-02 06:00:00"}, good]
    rows = [
        (1, "forecast", 0, 200, json.dumps({"list": entries})), (1, "forecast", 0, 200, json.dumps({"list": entries})),
        (2, "forecast", 0, 200, '{"list": 7}'), (3, "forecast", 0, 200, "{}"), (4, "forecast", 0, 200, None), (5, "forecast", 0, 200, '{"list": ['),
        (6, "forecast", 0, 200, '{"list": []}'), (7, "current", 0, 200, '{"main": {"temp": "NaN"}}'), (8, "current", 0, 200, '{"main": {"temp": 280.5}}'),
        (9, "current", 0, 200, "[1]"), (10, "current", 0, 500, None), (11, "current", 0, None, None), (12, "other", 0, 200, "{}"), (13, None, 0, 200, ""),
    ]
    found = quarantine.quarantine_responses(spark, landed(spark, rows), str(tmp_path)).collect()
    assert sorted((r.response_id, -1 if r.pos is None else r.pos, r.reason) for r in found) == [
        (1, 1, "not_object"), (1, 2, "not_object"), (1, 3, "not_object"), (1, 4, "not_object"), (1, 5, "bad_time"), (1, 6, "bad_time"),
        (1, 7, "bad_temperature"), (1, 8, "bad_temperature"), (2, -1, "no_list"), (3, -1, "no_list"), (4, -1, "not_json"), (5, -1, "not_json"),
        (7, -1, "no_temperature"), (9, -1, "not_json"), (13, -1, "not_json"),
    ]
    responses, parts = spark.read.parquet(f"{tmp_path}/responses"), spark.read.parquet(f"{tmp_path}/entries")
    assert {(r.response_id, r.body) for r in responses.collect()} == {(i, body) for i, _, _, status, body in rows if status == 200}
    assert [json.loads(r.content) for r in parts.orderBy("pos").collect()] == entries
    assert {r.pos for r in parts.where("part = 'clean'").collect()} == {0, 9}


def test_bands_follow_the_errors_of_their_lead(spark):
    """Errors are up to 1 kelvin on the first day and up to 10 on the second."""
    rows = []
    for i in range(0, 400, 2):
        hour, text = 3 * i, lambda h: str(START + dt.timedelta(hours=h))
        entries = [{"dt_txt": text(hour + lead), "main": {"temp": 280 + (i % 101) / 50 * size - size}} for lead, size in ((6, 1), (30, 10))]
        rows.append((i, "forecast", hour, 200, json.dumps({"list": [*entries, {"dt_txt": "never", "main": {"temp": 1}}]})))
        rows += [(1000 + 2 * i + n, "current", hour + lead, 200, '{"main": {"temp": 280}}') for n, lead in enumerate((6, 30))]
    responses = landed(spark, rows)
    learnt = {r.lead_days: r for r in uncertainty.learn_error_bands(responses).collect()}
    assert {lead: r.n_pairs for lead, r in learnt.items()} == {0: 200, 1: 200, None: 400}
    for lead, size in ((0, 1), (1, 10)):
        assert abs(learnt[lead].low_error + 0.8 * size) < 0.05 * size and abs(learnt[lead].high_error - 0.8 * size) < 0.05 * size
    bands = uncertainty.forecast_bands(responses, uncertainty.learn_error_bands(responses))
    held = bands.groupBy("pos").agg(F.avg(F.lit(6.85).between(F.col("low_celsius"), F.col("high_celsius")).cast("int")).alias("share"))
    assert all(0.75 <= r.share <= 0.85 for r in held.collect()) and bands.count() == 400
    unknown = uncertainty.forecast_bands(responses, uncertainty.learn_error_bands(responses.where("kind = 'current'")))
    assert unknown.where("abs(high_celsius - low_celsius - 10) < 1e-6").count() == 400
