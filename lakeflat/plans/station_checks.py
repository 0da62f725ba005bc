"""Observations set beside what else was known: nearby places in the same hour, and the newest forecast."""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflat.functions import hour_start, iso_datetime, kelvin_to_celsius
from lakeflat.operators.asof import greatest_before
from lakeflat.plans.forecasts import forecast_documents
from lakeflat.plans.observations import observed_celsius

EARTH_RADIUS_KM = 6371.0
NEAREST_ENTRY_US = 90 * 60 * 1_000_000


def _distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance on a sphere (haversine formula, stable for small distances)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    share = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def near_locations(locations: DataFrame, radius_km: float) -> DataFrame:
    """Pairs location_id, near_id (both ways round) of different locations at most ``radius_km`` apart.

    Places lie in space as points of a sphere, cut into cubes as wide as the straight line that spans the
    radius. Near places are in the same cube or in one that touches it, so the join is on cubes. The 180th
    meridian and the poles need no rule of their own.
    """
    width = 2 * EARTH_RADIUS_KM * math.sin(min(radius_km / (2 * EARTH_RADIUS_KM), math.pi / 2)) * (1 + 1e-9) + 1e-6
    lat, lon = F.radians("lat"), F.radians("lon")
    point = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    cell = [F.floor(x * EARTH_RADIUS_KM / width) for x in point]
    placed = locations.select("location_id", "lat", "lon", *(c.alias(axis) for c, axis in zip(cell, "xyz")))
    steps = F.array(*(F.struct(*(F.lit(step).alias(f"d{axis}") for step, axis in zip(move, "xyz"))) for move in product((-1, 0, 1), repeat=3)))
    around = placed.select(
        F.col("location_id").alias("near_id"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"), "x", "y", "z", F.explode(steps).alias("step")
    ).select("near_id", "near_lat", "near_lon", *((F.col(axis) + F.col(f"step.d{axis}")).alias(axis) for axis in "xyz"))
    close = _distance_km(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon")) <= radius_km
    return placed.join(around, ["x", "y", "z"]).where((F.col("location_id") != F.col("near_id")) & close).select("location_id", "near_id")


def nearby_station_check(responses: DataFrame, locations: DataFrame, radius_km: float = 500.0) -> DataFrame:
    """Each observation with the mean temperature observed at near places in the same hour.

    Observations are added up per location and hour first, so a location that reports often sends one row
    an hour to its neighbours. Without any at near places ``n_nearby`` is 0 and the mean null.
    """
    observed = observed_celsius(responses).withColumn("hour", hour_start("fetched_at"))
    hourly = observed.groupBy("location_id", "hour").agg(F.count("*").alias("n"), F.sum("celsius").alias("total"))
    nearby = (
        near_locations(locations, radius_km).join(hourly.withColumnRenamed("location_id", "near_id"), "near_id")
        .groupBy("location_id", "hour").agg(F.sum("n").alias("n_nearby"), F.sum("total").alias("total"))
    )
    return observed.join(nearby, ["location_id", "hour"], "left").select(
        "response_id", "location_id", "fetched_at", "celsius", F.coalesce("n_nearby", F.lit(0)).cast("long").alias("n_nearby"),
        (F.col("total") / F.col("n_nearby")).alias("nearby_celsius"),
    )


def forecast_known_at_observation(responses: DataFrame) -> DataFrame:
    """Each observation with the newest forecast that had arrived by then, and the temperature it gave.

    The newest forecast is the one fetched last (ties: the larger id) among those received by the time of
    the observation. Its entry nearest in time counts, at most 90 minutes away.
    """
    documents = forecast_documents(responses, ("dt_txt", "temp"), keep=("response_id", "location_id", "fetched_at", "received_at"))
    facts = documents.select("location_id", F.col("received_at").alias("at"), "fetched_at", "response_id")
    newest = F.struct(F.col("fetched_at"), F.col("response_id"))
    observed = observed_celsius(responses).withColumn("at", F.col("fetched_at"))
    known = greatest_before(observed, facts, ["location_id"], "at", newest, "forecast").select(
        "response_id", "location_id", "fetched_at", "celsius", F.col("forecast.response_id").alias("forecast_id"), F.col("forecast.fetched_at").alias("forecast_fetched_at")
    )
    entries = documents.select(
        F.col("response_id").alias("forecast_id"),
        F.transform(
            "doc.list",
            lambda e, i: F.struct(iso_datetime(e["dt_txt"]).alias("time"), i.alias("pos"), kelvin_to_celsius(e["main"]["temp"]).alias("celsius")),
        ).alias("entries"),
    )
    away = lambda e: F.abs(F.timestamp_diff("MICROSECOND", F.col("fetched_at"), e["time"]))
    timed = F.transform("entries", lambda e: F.struct(away(e).alias("away"), e["time"].alias("time"), e["pos"].alias("pos"), e["celsius"].alias("celsius")))
    nearest = F.array_min(F.filter(timed, lambda e: e["away"] <= NEAREST_ENTRY_US))
    return known.join(entries, "forecast_id", "left").select(
        "response_id", "location_id", "fetched_at", "celsius", "forecast_id", "forecast_fetched_at", nearest["celsius"].alias("forecast_celsius")
    )


_DOCUMENTS_SQL = """
SELECT DISTINCT response_id, location_id, kind, fetched_at, received_at, body FROM responses
WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

_OBSERVED_SQL = f"""
SELECT response_id, location_id, fetched_at, TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) - 273.15 AS celsius
FROM ({_DOCUMENTS_SQL}) WHERE kind = 'current' AND TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) IS NOT NULL
"""

NEARBY_STATION_CHECK_SQL = f"""
WITH o AS ({_OBSERVED_SQL}),
near AS (
  SELECT a.location_id, b.location_id AS near_id FROM locations a JOIN locations b ON a.location_id <> b.location_id
  WHERE 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 500
)
SELECT o.response_id, o.location_id, o.fetched_at, o.celsius, count(p.response_id) AS n_nearby, avg(p.celsius) AS nearby_celsius
FROM o LEFT JOIN near ON near.location_id = o.location_id
LEFT JOIN o p ON p.location_id = near.near_id AND date_trunc('hour', p.fetched_at) = date_trunc('hour', o.fetched_at)
GROUP BY ALL
"""

FORECAST_KNOWN_AT_OBSERVATION_SQL = f"""
WITH o AS ({_OBSERVED_SQL}), f AS (SELECT * FROM ({_DOCUMENTS_SQL}) WHERE kind = 'forecast'),
known AS (
  SELECT o.*, f.response_id AS forecast_id, f.fetched_at AS forecast_fetched_at, f.body
  FROM o LEFT JOIN f ON f.location_id = o.location_id AND f.received_at <= o.fetched_at
  QUALIFY row_number() OVER (PARTITION BY o.response_id ORDER BY f.fetched_at DESC NULLS LAST, f.response_id DESC) = 1
),
elements AS (
  SELECT response_id, fetched_at, unnest(l) AS e, unnest(range(len(l))) AS pos FROM (
    SELECT response_id, fetched_at, json_extract(body, '$.list[*]') AS l FROM known WHERE json_type(body, '$.list') = 'ARRAY')
),
nearest AS (
  SELECT response_id, TRY_CAST(json_extract_string(e, '$.main.temp') AS DOUBLE) - 273.15 AS forecast_celsius FROM (
    SELECT *, CASE WHEN regexp_full_match(json_extract_string(e, '$.dt_txt'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                   THEN TRY_STRPTIME(json_extract_string(e, '$.dt_txt'), '%Y-%m-%d %H:%M:%S') END AS t FROM elements)
  WHERE abs(epoch_us(t) - epoch_us(fetched_at)) <= 5400000000
  QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY abs(epoch_us(t) - epoch_us(fetched_at)), t, pos) = 1
)
SELECT known.response_id, location_id, fetched_at, celsius, forecast_id, forecast_fetched_at, forecast_celsius
FROM known LEFT JOIN nearest USING (response_id)
"""
