"""Setting aside what later jobs cannot use, with the reason, and passing on everything else.

Accepted responses are checked as a whole, then the entries of the forecasts that pass one by one. Both
tables keep all their items, good and bad apart in the partitions ``part=clean`` and ``part=quarantine``:
``responses`` with their unchanged bodies, ``entries`` with their content as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflat.functions import is_json_object, iso_datetime, numeric_text
from lakeflat.functions.columns import DECIMAL_PATTERN

ITEM = ["response_id", "location_id", "kind", "fetched_at"]


def _part() -> Column:
    return F.when(F.col("reason").isNull(), "clean").otherwise("quarantine").alias("part")


def _field(value: Column, path: str, kind: str = "string") -> Column:
    return F.try_variant_get(value, path, kind)


def check_responses(responses: DataFrame) -> DataFrame:
    """Responses with status 200, one row per response_id, and the ``reason`` against each; null if none.

    'not_json': the body is no JSON object. 'no_list': a forecast without a list. 'no_temperature': an
    observation without a numeric temperature.
    """
    accepted = responses.where("status_code = 200").dropDuplicates(["response_id"])
    body = F.try_parse_json("body")
    reason = (
        F.when(~F.coalesce(is_json_object("body"), F.lit(False)), "not_json")
        .when((F.col("kind") == "forecast") & _field(body, "$.list", "array<variant>").isNull(), "no_list")
        .when((F.col("kind") == "current") & numeric_text(_field(body, "$.main.temp")).isNull(), "no_temperature")
    )
    return accepted.withColumn("reason", reason)


def check_entries(forecasts: DataFrame) -> DataFrame:
    """Every element of the forecasts' lists: its position, content as JSON text, and ``reason`` or null.

    'not_object': no JSON object. 'bad_time': ``dt_txt`` is no valid time. 'bad_temperature':
    ``main.temp_min`` is not numeric. A bad element leaves its neighbours alone.
    """
    elements = forecasts.where("kind = 'forecast'").select(
        *ITEM, F.posexplode(_field(F.try_parse_json("body"), "$.list", "array<variant>")).alias("pos", "element")
    )
    element = F.col("element")
    reason = (
        F.when(~F.coalesce(F.schema_of_variant(element).startswith("OBJECT"), F.lit(False)), "not_object")
        .when(iso_datetime(_field(element, "$.dt_txt")).isNull(), "bad_time")
        .when(numeric_text(_field(element, "$.main.temp_min")).isNull(), "bad_temperature")
    )
    return elements.select(*ITEM, "pos", F.to_json(element).alias("content"), reason.alias("reason"))


def quarantine_responses(spark: SparkSession, responses: DataFrame, out_root: str) -> DataFrame:
    """Write both tables under ``out_root`` and return what was set aside.

    One row per item: the response's columns, ``pos`` (null for a whole response) and ``reason``. A second
    run replaces the tables.
    """
    checked = check_responses(responses)
    checked.select("*", _part()).write.mode("overwrite").partitionBy("part").parquet(f"{out_root}/responses")
    stored = spark.read.schema(checked.schema.add("part", "string")).parquet(f"{out_root}/responses")
    entries = check_entries(stored.where("part = 'clean'"))
    entries.select("*", _part()).write.mode("overwrite").partitionBy("part").parquet(f"{out_root}/entries")
    stored_entries = spark.read.schema(entries.schema.add("part", "string")).parquet(f"{out_root}/entries")
    whole = stored.withColumn("pos", F.lit(None).cast("int"))
    return whole.where("part = 'quarantine'").select(*ITEM, "pos", "reason").unionByName(
        stored_entries.where("part = 'quarantine'").select(*ITEM, "pos", "reason")
    )


QUARANTINE_RESPONSES_SQL = f"""
WITH r AS (
  SELECT DISTINCT response_id, location_id, kind, fetched_at, body,
         coalesce(json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS ok
  FROM responses WHERE status_code = 200
), whole AS (
  SELECT *, CASE
    WHEN NOT ok THEN 'not_json'
    WHEN kind = 'forecast' AND json_type(body, '$.list') IS DISTINCT FROM 'ARRAY' THEN 'no_list'
    WHEN kind = 'current' AND NOT coalesce(regexp_matches(json_extract_string(body, '$.main.temp'), '{DECIMAL_PATTERN}'), false)
      THEN 'no_temperature' END AS reason
  FROM r
), element AS (
  SELECT response_id, location_id, kind, fetched_at, unnest(l) AS e, CAST(unnest(range(len(l))) AS INTEGER) AS pos
  FROM (SELECT *, json_extract(body, '$.list[*]') AS l FROM whole WHERE reason IS NULL AND kind = 'forecast')
), checked AS (
  SELECT response_id, location_id, kind, fetched_at, pos, CASE
    WHEN json_type(e) <> 'OBJECT' THEN 'not_object'
    WHEN NOT coalesce(regexp_full_match(json_extract_string(e, '$.dt_txt'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'), false)
      OR TRY_CAST(json_extract_string(e, '$.dt_txt') AS TIMESTAMP) IS NULL THEN 'bad_time'
    WHEN NOT coalesce(regexp_matches(json_extract_string(e, '$.main.temp_min'), '{DECIMAL_PATTERN}'), false) THEN 'bad_temperature' END AS reason
  FROM element
)
SELECT response_id, location_id, kind, fetched_at, CAST(NULL AS INTEGER) AS pos, reason FROM whole WHERE reason IS NOT NULL
UNION ALL SELECT * FROM checked WHERE reason IS NOT NULL
"""
