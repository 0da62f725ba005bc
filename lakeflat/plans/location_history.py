"""What the weather service called each polled location over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeflat.functions import json_objects
from lakeflat.operators.asof import greatest_before

_COUNTRY, _NAME = T.StructField("country", T.VariantType()), T.StructField("name", T.VariantType())
_PLACE = T.StructType([T.StructField("city", T.StructType([_NAME, _COUNTRY])), _NAME, T.StructField("sys", T.StructType([_COUNTRY]))])


def _text(value: Column) -> Column:
    """A JSON text as it is; numbers, objects and all else are null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _reported_places(responses: DataFrame) -> DataFrame:
    """Name and country in each accepted document that has both."""
    accepted = responses.where((F.col("status_code") == 200) & F.col("body").isNotNull())
    documents = json_objects(accepted, "body", _PLACE, ["response_id", "location_id", "kind", "fetched_at"])
    forecast = F.col("kind") == "forecast"
    return documents.select(
        "response_id", "location_id", "fetched_at",
        F.when(forecast, _text(F.col("doc.city.name"))).otherwise(_text(F.col("doc.name"))).alias("name"),
        F.when(forecast, _text(F.col("doc.city.country"))).otherwise(_text(F.col("doc.sys.country"))).alias("country"),
    ).where("name IS NOT NULL AND country IS NOT NULL").distinct()


def location_history(responses: DataFrame) -> DataFrame:
    """One row per version of a location: its name and country, and the time for which both held.

    A version lasts as long as documents in order of their fetch agree, so a name that returns later is a
    new one. Documents are compared day by day, and each day's first with the last one before it, so
    that a location with many documents is spread over its days. ``n_responses`` counts everything
    fetched from the location in that time.
    """
    place, order = F.struct("name", "country"), F.struct("fetched_at", "response_id")
    documents = _reported_places(responses).withColumn("day", F.to_date("fetched_at"))
    lasts = documents.groupBy("location_id", "day").agg(F.max_by(place, order).alias("last"))
    before = lasts.select("location_id", "day", F.lag("last").over(Window.partitionBy("location_id").orderBy("day")).alias("before"))
    within = F.lag(place).over(Window.partitionBy("location_id", "day").orderBy("fetched_at", "response_id"))
    compared = documents.withColumn("previous", within).join(before, ["location_id", "day"])
    starts = compared.where(~F.coalesce("previous", "before").eqNullSafe(place))

    in_time = Window.partitionBy("location_id").orderBy("fetched_at", "response_id")
    versions = starts.select(
        "location_id", F.row_number().over(in_time).alias("version"), "name", "country", F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(in_time).alias("valid_to"),
    )
    fetched = responses.select("location_id", "response_id", "fetched_at").distinct()
    at_time = versions.select("location_id", F.col("valid_from").alias("fetched_at"), "version")
    counts = (
        greatest_before(fetched, at_time, ["location_id"], "fetched_at", F.col("version"), "version")
        .groupBy("location_id", "version").agg(F.count("*").alias("n_responses"))
    )
    return versions.join(counts, ["location_id", "version"], "left").select(
        "location_id", "version", "name", "country", "valid_from", "valid_to", F.coalesce("n_responses", F.lit(0)).cast("long").alias("n_responses")
    )


LOCATION_HISTORY_SQL = """
WITH documents AS (
  SELECT DISTINCT response_id, location_id, fetched_at,
         CASE WHEN kind = 'forecast' THEN json_extract(body, '$.city.name') ELSE json_extract(body, '$.name') END AS name,
         CASE WHEN kind = 'forecast' THEN json_extract(body, '$.city.country') ELSE json_extract(body, '$.sys.country') END AS country
  FROM responses WHERE status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), places AS (
  SELECT response_id, location_id, fetched_at, name ->> '$' AS name, country ->> '$' AS country
  FROM documents WHERE json_type(name) = 'VARCHAR' AND json_type(country) = 'VARCHAR'
), starts AS (
  SELECT *, lag((name, country)) OVER (PARTITION BY location_id ORDER BY fetched_at, response_id) IS DISTINCT FROM (name, country) AS starts FROM places
), versions AS (
  SELECT location_id, CAST(row_number() OVER w AS INTEGER) AS version, name, country, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
  FROM starts WHERE starts WINDOW w AS (PARTITION BY location_id ORDER BY fetched_at, response_id)
)
SELECT v.*, (SELECT count(DISTINCT response_id) FROM responses r WHERE r.location_id = v.location_id AND r.fetched_at >= v.valid_from
             AND (v.valid_to IS NULL OR r.fetched_at < v.valid_to)) AS n_responses
FROM versions v
"""
