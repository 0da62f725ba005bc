"""Monitoring the fetcher: response quality, copies, late arrivals and gaps.

Every result here counts a response once even when the lake holds copies of it. Copies
share a ``response_id`` and are whole-row equal, so distinct counts on ``response_id``
(or a ``distinct`` on the columns a result needs) are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.functions import hour_start, run_stamp
from lakeflat.sources.lake import landable

RESPONSE_COLUMNS = ["response_id", "location_id", "kind", "fetched_at", "received_at", "status_code", "body"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Remove whole-row copies (nulls equal to nulls); all seven columns unchanged."""
    return responses.select(*RESPONSE_COLUMNS).distinct()


def gate_responses(responses: DataFrame) -> DataFrame:
    """One row per response with ``accepted``: true exactly when the status is 200.

    Failures stay queryable instead of being dropped; the body is not inspected, so a 200
    with a cut-off body is accepted here (landing checks the body separately).
    """
    cols = ["response_id", "location_id", "kind", "fetched_at", "status_code"]
    return responses.select(*cols).distinct().withColumn(
        "accepted", F.coalesce(F.col("status_code") == 200, F.lit(False))
    )


def rejection_report(gated: DataFrame) -> DataFrame:
    """Rejected responses counted by kind and status code (null status is its own group)."""
    return (
        gated.where(~F.col("accepted"))
        .groupBy("kind", "status_code")
        .agg(F.count(F.lit(1)).alias("n_rejected"))
    )


def response_quality_daily(responses: DataFrame) -> DataFrame:
    """Daily responses and polled locations by kind and status, copies counted once."""
    rows = responses.select(
        run_stamp("fetched_at", "date").alias("run_date"), "kind", "status_code", "response_id", "location_id"
    )
    return rows.groupBy("run_date", "kind", "status_code").agg(
        F.countDistinct("response_id").alias("n_responses"),
        F.countDistinct("location_id").alias("n_locations"),
    )


def late_arrival_report(responses: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per fetch day: responses, those that reached the lake over ``late_seconds`` late, and
    the worst delay in whole seconds (fractions dropped)."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("fetched_at"), F.col("received_at"))
    rows = responses.select(
        "response_id", run_stamp("fetched_at", "date").alias("run_date"), delay_us.alias("delay_us")
    ).distinct()
    # After the distinct each response is one row, so plain counts are exact.
    return rows.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count(F.when(F.col("delay_us") > late_seconds * 1_000_000, 1)).alias("n_late"),
        F.max(F.col("delay_us")).alias("_max_us"),
    ).select(
        "run_date",
        "n_responses",
        "n_late",
        # Whole seconds toward zero, also for negative delays.
        (F.when(F.col("_max_us") >= 0, F.floor(F.col("_max_us") / 1_000_000))
         .otherwise(F.ceil(F.col("_max_us") / 1_000_000))).cast("long").alias("max_delay_seconds"),
    )


def missing_forecast_days(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Location days in the data span with no usable forecast fetched that day.

    The span runs from the first to the last fetch date of all responses; its ends enter
    the plan as scalar subqueries, so each location row generates its own day sequence and
    no cartesian product is formed. The fetched location days are then removed with an
    anti join.
    """
    first_day = responses.select(F.min(run_stamp("fetched_at", "date"))).scalar()
    last_day = responses.select(F.max(run_stamp("fetched_at", "date"))).scalar()
    grid = locations.select("location_id").distinct().select(
        "location_id", F.explode(F.sequence(first_day, last_day)).alias("day")
    )
    fetched = (
        landable(responses, ("forecast",))
        .select("location_id", run_stamp("fetched_at", "date").alias("day"))
        .distinct()
    )
    return grid.join(fetched, ["location_id", "day"], "left_anti")


def location_observation_gaps(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Location hours in the data span with no accepted current observation fetched.

    The span runs from the hour of the first fetch to the hour of the last, over all
    responses; its ends enter the plan as one scalar subquery (one scan), so each location row generates
    its own hour sequence (no cartesian product), and observed location hours are removed
    with an anti join.
    """
    fetched_hour = hour_start("fetched_at")
    span = responses.select(F.struct(F.min(fetched_hour).alias("first"), F.max(fetched_hour).alias("last"))).scalar()
    grid = (
        locations.select("location_id")
        .distinct()
        .select("location_id", span.alias("span"))
        .select("location_id", F.explode(F.sequence("span.first", "span.last", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    )
    observed = landable(responses, ("current",)).select("location_id", hour_start("fetched_at").alias("hour")).distinct()
    return grid.join(observed, ["location_id", "hour"], "left_anti")


def location_country_mismatches(countries: DataFrame, locations: DataFrame) -> DataFrame:
    """Per polled location with accepted forecasts: documents, and those whose city country
    differs from the location's country (a missing country counts as different).

    ``countries`` is the per-document country table (``forecasts.forecast_country``); it is
    aggregated per location before meeting the locations table, so the join is one row per
    location on each side.
    """
    expected = locations.select("location_id", F.col("country").alias("expected_country"))
    per_doc = countries.join(expected, "location_id", "left")
    differs = ~F.coalesce(F.col("country") == F.col("expected_country"), F.lit(False))
    return per_doc.groupBy("location_id", "expected_country").agg(
        F.count(F.lit(1)).alias("n_documents"),
        F.count(F.when(differs, 1)).alias("n_mismatched"),
    )


RESPONSE_QUALITY_DAILY_SQL = """
SELECT CAST(fetched_at AS DATE) AS run_date, kind, status_code,
       count(DISTINCT response_id) AS n_responses, count(DISTINCT location_id) AS n_locations
FROM responses GROUP BY ALL
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH r AS (SELECT DISTINCT response_id, CAST(fetched_at AS DATE) AS run_date,
                  epoch_us(received_at) - epoch_us(fetched_at) AS d FROM responses)
SELECT run_date, count(DISTINCT response_id) AS n_responses,
       count(DISTINCT CASE WHEN d > 3600000000 THEN response_id END) AS n_late,
       CAST(trunc(max(d) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM r GROUP BY run_date
"""

DISTINCT_RESPONSES_SQL = "SELECT DISTINCT * FROM responses"

LOCATION_OBSERVATION_GAPS_SQL = """
WITH span AS (SELECT date_trunc('hour', min(fetched_at)) AS a, date_trunc('hour', max(fetched_at)) AS b FROM responses),
hours AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 HOUR)) AS TIMESTAMP) AS hour FROM span),
ok AS (SELECT DISTINCT location_id, date_trunc('hour', fetched_at) AS hour FROM responses
       WHERE kind = 'current' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT l.location_id, h.hour FROM locations l, hours h
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.location_id = l.location_id AND ok.hour = h.hour)
"""

LOCATION_COUNTRY_MISMATCHES_SQL = """
WITH d AS (
  SELECT DISTINCT response_id, location_id, json_extract_string(body, '$.city.country') AS country FROM responses
  WHERE kind = 'forecast' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT d.location_id, l.country AS expected_country, count(*) AS n_documents,
       count(*) FILTER (WHERE NOT coalesce(d.country = l.country, false)) AS n_mismatched
FROM d LEFT JOIN locations l ON l.location_id = d.location_id
GROUP BY d.location_id, l.country
"""

GATE_RESPONSES_SQL = """
SELECT DISTINCT response_id, location_id, kind, fetched_at, status_code,
       coalesce(status_code = 200, false) AS accepted
FROM responses
"""

MISSING_FORECAST_DAYS_SQL = """
WITH span AS (SELECT min(CAST(fetched_at AS DATE)) AS a, max(CAST(fetched_at AS DATE)) AS b FROM responses),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
ok AS (SELECT DISTINCT location_id, CAST(fetched_at AS DATE) AS day FROM responses
       WHERE kind = 'forecast' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT l.location_id, d.day FROM locations l, days d
WHERE NOT EXISTS (SELECT 1 FROM ok WHERE ok.location_id = l.location_id AND ok.day = d.day)
"""
