"""Current-weather observations: typed curation, daily statistics and the latest conditions.

An observation is an accepted current-weather response: kind ``current``, status 200 and a
body that parses as a JSON object; copies of one ``response_id`` count once. Bodies are
parsed once, map-side, with a schema holding only the fields used, and the copy removal runs
on the parsed, compact form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeflat.functions import json_objects, kelvin_to_celsius, numeric_text, run_stamp
from lakeflat.operators.latest import latest_per_key
from lakeflat.plans.forecasts import accepted
from lakeflat.schemas import CURRENT_BODY


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def current_schema(fields: tuple[str, ...]) -> T.StructType:
    """The current-weather body schema limited to the top-level ``fields``."""
    return T.StructType([f for f in CURRENT_BODY.fields if f.name in fields])


def observations(
    responses: DataFrame,
    fields: tuple[str, ...] = ("main",),
    keep: tuple[str, ...] = ("response_id", "location_id", "fetched_at"),
) -> DataFrame:
    """One row per accepted current observation: ``keep`` columns and ``obs``, the parsed body
    limited to ``fields`` (top-level body fields: dt, main, wind, weather, name)."""
    schema = current_schema(fields)
    compact = json_objects(accepted(responses, "current"), "body", schema, keep, alias="obs")
    return compact.distinct()


def observed_celsius(responses: DataFrame, keep: tuple[str, ...] = ("response_id", "location_id", "fetched_at")) -> DataFrame:
    """Observations with a numeric ``main.temp``, as ``celsius``."""
    obs = observations(responses, ("main",), keep)
    return obs.select(*keep, kelvin_to_celsius(F.col("obs.main.temp")).alias("celsius")).where(
        F.col("celsius").isNotNull()
    )


def curate_current_observations(responses: DataFrame) -> DataFrame:
    """The typed observation table: time, temperature, humidity, wind, condition and place."""
    obs = observations(responses, ("dt", "main", "wind", "weather", "name"))
    dt = numeric_text("obs.dt")
    return obs.select(
        "response_id",
        "location_id",
        "fetched_at",
        F.timestamp_add("MICROSECOND", F.round(dt * 1_000_000).cast("long"), _epoch()).alias("obs_time"),
        kelvin_to_celsius("obs.main.temp").alias("celsius"),
        F.round(numeric_text("obs.main.humidity")).cast("int").alias("humidity"),
        numeric_text("obs.wind.speed").alias("wind_speed"),
        F.get("obs.weather", 0)["main"].alias("condition"),
        F.col("obs.name").alias("city_name"),
    )


def write_observations(observed: DataFrame, root: str) -> None:
    """Publish the observation table as Parquet partitioned by the fetch date.

    Dynamic partition overwrite replaces only the dates present in ``observed``.
    """
    (
        observed.withColumn("obs_date", run_stamp("fetched_at", "date"))
        .hint("rebalance", "obs_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("obs_date")
        .parquet(root)
    )


def current_daily_summary(responses: DataFrame) -> DataFrame:
    """Observed daily temperature statistics per location."""
    obs = observed_celsius(responses)
    return obs.groupBy("location_id", run_stamp("fetched_at", "date").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("celsius").alias("min_celsius"),
        F.avg("celsius").alias("avg_celsius"),
        F.max("celsius").alias("max_celsius"),
    )


def approx_temperature_quantiles(responses: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of observed Celsius per location.

    ``percentile_approx`` is a mergeable sketch: each task summarises its rows and only the
    sketches are shuffled, so a location holding a large share of the rows costs no more
    than any other. The relative rank error is at most ``1 / accuracy``.
    """
    obs = observed_celsius(responses)
    q = F.percentile_approx("celsius", [0.1, 0.5, 0.9], accuracy)
    return obs.groupBy("location_id").agg(F.count(F.lit(1)).alias("n_obs"), q.alias("q")).select(
        "location_id",
        "n_obs",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
    )


LATEST_COLUMNS = ["location_id", "response_id", "fetched_at", "celsius", "description"]


def latest_conditions(responses: DataFrame) -> DataFrame:
    """Latest observation per location in a batch of responses (ties to the larger id)."""
    obs = observations(responses, ("main", "weather"))
    rows = obs.select(
        "location_id",
        "response_id",
        "fetched_at",
        kelvin_to_celsius("obs.main.temp").alias("celsius"),
        F.get("obs.weather", 0)["description"].alias("description"),
    )
    return merge_latest(None, rows)


def merge_latest(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of conditions into the state: per location the newest observation wins.

    An older observation never replaces a newer one, merging a batch twice changes nothing,
    and the result does not depend on batch order: it is the latest row over the union.
    """
    rows = batch.select(*LATEST_COLUMNS)
    if state is not None:
        rows = state.select(*LATEST_COLUMNS).unionByName(rows)
    order = [F.col("fetched_at").desc(), F.col("response_id").desc()]
    return latest_per_key(rows, ["location_id"], order)


OBSERVATIONS_SQL = """
WITH obs AS (
  SELECT DISTINCT response_id, location_id, fetched_at, body FROM responses
  WHERE kind = 'current' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
)
SELECT response_id, location_id, fetched_at,
       TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) - 273.15 AS celsius,
       json_extract_string(body, '$.weather[0].description') AS description,
       body
FROM obs
"""

CURRENT_DAILY_SUMMARY_SQL = f"""
SELECT location_id, CAST(fetched_at AS DATE) AS obs_date, count(*) AS n_obs,
       min(celsius) AS min_celsius, avg(celsius) AS avg_celsius, max(celsius) AS max_celsius
FROM ({OBSERVATIONS_SQL}) WHERE celsius IS NOT NULL
GROUP BY ALL
"""

LATEST_CONDITIONS_SQL = f"""
SELECT location_id, response_id, fetched_at, celsius, description FROM (
  SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM ({OBSERVATIONS_SQL})
) WHERE rn = 1
"""

CURATE_CURRENT_OBSERVATIONS_SQL = f"""
SELECT response_id, location_id, fetched_at,
       make_timestamp(CAST(TRY_CAST(json_extract_string(body, '$.dt') AS DOUBLE) * 1000000 AS BIGINT)) AS obs_time,
       celsius,
       TRY_CAST(json_extract_string(body, '$.main.humidity') AS INTEGER) AS humidity,
       TRY_CAST(json_extract_string(body, '$.wind.speed') AS DOUBLE) AS wind_speed,
       json_extract_string(body, '$.weather[0].main') AS condition,
       json_extract_string(body, '$.name') AS city_name
FROM ({OBSERVATIONS_SQL})
"""
