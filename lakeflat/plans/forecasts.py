"""Forecast flattening: from landed API responses to per-entry Celsius series.

A *document* is an accepted forecast response: kind ``forecast``, status 200 and a body that
parses as a JSON object. Copies of one ``response_id`` are the same document.

Plan shape, chosen for very large response tables:

* ``kind`` and ``status_code`` filters reach the Parquet scan.
* Each body is parsed once, map-side, with a schema narrowed to the fields the result
  needs, and reduced to a compact array before any shuffle.
* Copies are removed with one hash aggregate on the compact form (partial aggregation
  map-side), never on the raw body text.
* Per-document answers (coldest entry, entry count) are computed inside the array with
  higher-order functions, so they need no shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeflat.functions import iso_datetime, json_objects, kelvin_to_celsius, numeric_text
from lakeflat.operators.pairing import zip_by_position as _zip_by_position

_MAIN_FIELDS = ("temp", "temp_min", "temp_max")


def forecast_schema(entry_fields: tuple[str, ...] = ("dt_txt", "temp_min"), city: bool = False) -> T.StructType:
    """A forecast body schema holding only ``entry_fields`` (``dt_txt`` and ``main`` fields)."""
    main = [T.StructField(f, T.StringType()) for f in entry_fields if f in _MAIN_FIELDS]
    entry = []
    if "dt_txt" in entry_fields:
        entry.append(T.StructField("dt_txt", T.StringType()))
    if main:
        entry.append(T.StructField("main", T.StructType(main)))
    fields = []
    if city:
        fields.append(T.StructField("city", T.StructType([T.StructField("country", T.StringType())])))
    if entry:
        fields.append(T.StructField("list", T.ArrayType(T.StructType(entry))))
    return T.StructType(fields)


def accepted(responses: DataFrame, kind: str) -> DataFrame:
    """Responses of one kind with status exactly 200 and a body."""
    return responses.where(
        (F.col("kind") == kind) & (F.col("status_code") == 200) & F.col("body").isNotNull()
    )


def forecast_documents(
    responses: DataFrame,
    entry_fields: tuple[str, ...] = ("dt_txt", "temp_min"),
    city: bool = False,
    keep: tuple[str, ...] = ("response_id", "location_id"),
    dedupe: bool = True,
) -> DataFrame:
    """One row per accepted forecast document: ``keep`` columns plus ``doc``, the parsed body.

    ``doc.list`` entries hold ``dt_txt`` and ``main`` with the requested fields, all as text.
    Copies of one response are collapsed after parsing, on the compact form. With
    ``dedupe=False`` copies stay, for callers whose result cannot see them (distinct counts,
    minima, maxima) or that collapse them later on a smaller form.
    """
    schema = forecast_schema(entry_fields, city)
    compact = json_objects(accepted(responses, "forecast"), "body", schema, keep)
    return compact.distinct() if dedupe else compact


def _entry_values(entry: Column, entry_fields: tuple[str, ...]) -> list[Column]:
    out = []
    for f in entry_fields:
        if f == "dt_txt":
            out.append(entry["dt_txt"].alias("dt_txt"))
        else:
            out.append(numeric_text(entry["main"][f]).alias(f))
    return out


def forecast_entries(
    responses: DataFrame,
    entry_fields: tuple[str, ...] = ("dt_txt", "temp_min"),
    keep: tuple[str, ...] = ("response_id", "location_id"),
    dedupe: bool = True,
) -> DataFrame:
    """One row per list entry of every document: ``keep``, ``pos`` (0-based) and the fields.

    Temperatures come out as doubles in Kelvin: a JSON number or a numeric string gives its
    value, anything else null, and the entry stays. ``dedupe`` as in ``forecast_documents``.
    """
    docs = forecast_documents(responses, entry_fields, keep=keep, dedupe=dedupe)
    exploded = docs.select(*keep, F.posexplode("doc.list").alias("pos", "entry"))
    return exploded.select(*keep, "pos", *_entry_values(F.col("entry"), entry_fields))


def forecast_country(responses: DataFrame) -> DataFrame:
    """Country code (``city.country``, unchanged text) of each document."""
    docs = forecast_documents(responses, entry_fields=(), city=True)
    return docs.select("response_id", "location_id", F.col("doc.city.country").alias("country"))


def forecast_times(responses: DataFrame) -> DataFrame:
    """Every forecast time (``dt_txt`` text, not parsed) of every document."""
    return forecast_entries(responses, ("dt_txt",))


def forecast_min_kelvin(responses: DataFrame) -> DataFrame:
    """Each entry's ``main.temp_min`` in Kelvin, as given (not an aggregate)."""
    return forecast_entries(responses, ("temp_min",))


def forecast_celsius(responses: DataFrame) -> DataFrame:
    """Each forecast time with its minimum temperature in Celsius.

    Time and temperature always come from the same array element (one explode), so the
    pairing cannot depend on partitioning.
    """
    entries = forecast_entries(responses, ("dt_txt", "temp_min"))
    return entries.select(
        "response_id",
        "location_id",
        "pos",
        "dt_txt",
        (F.col("temp_min") - F.lit(273.15)).alias("celsius"),
    )


def forecast_coldest_first(responses: DataFrame) -> DataFrame:
    """The Celsius series of each document, coldest first (null temperatures first)."""
    return forecast_celsius(responses).orderBy(
        F.col("response_id").asc(),
        F.col("celsius").asc_nulls_first(),
        F.col("dt_txt").asc_nulls_first(),
        F.col("pos").asc(),
    )


def forecast_coldest(responses: DataFrame) -> DataFrame:
    """The coldest entry of each document, ignoring entries without a usable temperature.

    Ties go to the smallest ``dt_txt``, then the smallest position. Computed inside each
    document's array while the body is parsed, so copies are collapsed afterwards on the
    one-entry result instead of on the whole entry list.
    """
    docs = forecast_documents(responses, ("dt_txt", "temp_min"), dedupe=False)
    candidates = F.filter(
        F.transform(
            "doc.list",
            lambda e, i: F.struct(
                kelvin_to_celsius(e["main"]["temp_min"]).alias("celsius"),
                e["dt_txt"].isNull().alias("no_time"),
                e["dt_txt"].alias("dt_txt"),
                i.alias("pos"),
            ),
        ),
        lambda s: s["celsius"].isNotNull(),
    )
    coldest = docs.select("response_id", "location_id", F.array_min(candidates).alias("c"))
    return (
        coldest.where(F.col("c").isNotNull())
        .select("response_id", "location_id", F.col("c.dt_txt").alias("dt_txt"), F.col("c.celsius").alias("celsius"))
        .distinct()
    )


def zip_by_position(responses: DataFrame) -> DataFrame:
    """Pair the time list and the temperature list of each document by array position.

    The two sides are separate projections joined on (document, position), so the pairing
    is exact whatever the partitioning of either side.
    """
    times = forecast_times(responses).select("response_id", "pos", "dt_txt")
    temps = forecast_min_kelvin(responses).select("response_id", "pos", "temp_min")
    return _zip_by_position(times, temps, ["response_id"], "pos").select(
        "response_id", "pos", "dt_txt", "temp_min"
    )


def forecast_spread(responses: DataFrame) -> DataFrame:
    """How far successive forecasts for one place and time disagree.

    Groups every fetched forecast (not only the landed one) by location and ``dt_txt``;
    keeps groups forecast by at least two documents. Copies of a response cannot change a
    distinct count, a minimum or a maximum, so they are not removed first: the entries go
    straight into a map-side combined aggregate.
    """
    entries = forecast_entries(responses, ("dt_txt", "temp"), dedupe=False)
    usable = entries.where(F.col("dt_txt").isNotNull() & F.col("temp").isNotNull()).select(
        "location_id", "dt_txt", "response_id", (F.col("temp") - F.lit(273.15)).alias("celsius")
    )
    grouped = usable.groupBy("location_id", "dt_txt").agg(
        F.countDistinct("response_id").alias("n_runs"),
        F.min("celsius").alias("min_celsius"),
        F.max("celsius").alias("max_celsius"),
    )
    return grouped.where(F.col("n_runs") >= 2).select(
        "location_id",
        "dt_txt",
        "n_runs",
        "min_celsius",
        "max_celsius",
        (F.col("max_celsius") - F.col("min_celsius")).alias("spread"),
    )


def landed_entries(landed: DataFrame, entry_fields: tuple[str, ...]) -> DataFrame:
    """Entries of landed daily documents (``location_id, run_date, body``), with ``pos``.

    Landed documents are already one per location and day, so no copy removal is needed.
    """
    schema = forecast_schema(entry_fields)
    parsed = json_objects(landed, "body", schema, ["location_id", "run_date"])
    exploded = parsed.select("location_id", "run_date", F.posexplode("doc.list").alias("pos", "entry"))
    return exploded.select(
        "location_id", "run_date", "pos", *_entry_values(F.col("entry"), entry_fields)
    )


def daily_forecast_extremes(landed: DataFrame) -> DataFrame:
    """Predicted daily low and high per location, run date and forecast day."""
    entries = landed_entries(landed, ("dt_txt", "temp_min", "temp_max"))
    dated = entries.select(
        "location_id",
        "run_date",
        F.to_date(iso_datetime("dt_txt")).alias("forecast_day"),
        (F.col("temp_min") - F.lit(273.15)).alias("low"),
        (F.col("temp_max") - F.lit(273.15)).alias("high"),
    ).where(F.col("forecast_day").isNotNull())
    return dated.groupBy("location_id", "run_date", "forecast_day").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.min("low").alias("min_celsius"),
        F.max("high").alias("max_celsius"),
    )


def coldest_forecast_day(landed: DataFrame) -> DataFrame:
    """For each landed document, the forecast day holding the lowest predicted minimum.

    Ties go to the earliest day. One row per document; computed inside each document's
    array, with no shuffle.
    """
    schema = forecast_schema(("dt_txt", "temp_min"))
    parsed = json_objects(landed, "body", schema, ["location_id", "run_date"])
    candidates = F.filter(
        F.transform(
            "doc.list",
            lambda e: F.struct(
                kelvin_to_celsius(e["main"]["temp_min"]).alias("celsius"),
                F.to_date(iso_datetime(e["dt_txt"])).alias("day"),
            ),
        ),
        lambda s: s["celsius"].isNotNull() & s["day"].isNotNull(),
    )
    best = parsed.select("location_id", "run_date", F.array_min(candidates).alias("c"))
    return best.where(F.col("c").isNotNull()).select(
        "location_id",
        "run_date",
        F.col("c.day").alias("forecast_day"),
        F.col("c.celsius").alias("min_celsius"),
    )


# Reference SQL (DuckDB) for the forecast flattening, over the raw ``responses`` table.
FORECAST_ENTRIES_SQL = """
WITH docs AS (
  SELECT DISTINCT response_id, location_id, body FROM responses
  WHERE kind = 'forecast' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), lists AS (
  SELECT response_id, location_id, json_extract(body, '$.list[*]') AS l FROM docs
  WHERE json_type(body, '$.list') = 'ARRAY'
), entries AS (
  SELECT response_id, location_id, unnest(l) AS e, unnest(range(len(l))) AS pos FROM lists
)
SELECT response_id, location_id, CAST(pos AS INTEGER) AS pos,
       json_extract_string(e, '$.dt_txt') AS dt_txt,
       TRY_CAST(json_extract_string(e, '$.main.temp_min') AS DOUBLE) AS temp_min,
       TRY_CAST(json_extract_string(e, '$.main.temp') AS DOUBLE) AS temp,
       TRY_CAST(json_extract_string(e, '$.main.temp_max') AS DOUBLE) AS temp_max
FROM entries
"""

FORECAST_COUNTRY_SQL = """
SELECT DISTINCT response_id, location_id, json_extract_string(body, '$.city.country') AS country
FROM responses
WHERE kind = 'forecast' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
"""

FORECAST_TIMES_SQL = f"SELECT response_id, location_id, pos, dt_txt FROM ({FORECAST_ENTRIES_SQL})"

FORECAST_MIN_KELVIN_SQL = f"SELECT response_id, location_id, pos, temp_min FROM ({FORECAST_ENTRIES_SQL})"

FORECAST_CELSIUS_SQL = f"""
SELECT response_id, location_id, pos, dt_txt, temp_min - 273.15 AS celsius
FROM ({FORECAST_ENTRIES_SQL})
"""

FORECAST_COLDEST_SQL = f"""
SELECT response_id, location_id, dt_txt, celsius FROM (
  SELECT *, row_number() OVER (PARTITION BY response_id
           ORDER BY celsius, dt_txt ASC NULLS LAST, pos) AS rn
  FROM ({FORECAST_CELSIUS_SQL}) WHERE celsius IS NOT NULL
) WHERE rn = 1
"""

ZIP_BY_POSITION_SQL = f"SELECT response_id, pos, dt_txt, temp_min FROM ({FORECAST_ENTRIES_SQL})"

FORECAST_SPREAD_SQL = f"""
SELECT location_id, dt_txt, count(DISTINCT response_id) AS n_runs,
       min(temp - 273.15) AS min_celsius, max(temp - 273.15) AS max_celsius,
       max(temp - 273.15) - min(temp - 273.15) AS spread
FROM ({FORECAST_ENTRIES_SQL})
WHERE dt_txt IS NOT NULL AND temp IS NOT NULL
GROUP BY location_id, dt_txt
HAVING count(DISTINCT response_id) >= 2
"""

_LANDED_SQL = """
SELECT location_id, run_date, body FROM (
  SELECT DISTINCT location_id, CAST(fetched_at AS DATE) AS run_date, response_id, fetched_at, body
  FROM responses WHERE kind = 'forecast' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
) QUALIFY row_number() OVER (PARTITION BY location_id, run_date ORDER BY fetched_at DESC, response_id DESC) = 1
"""

LANDED_ENTRIES_SQL = f"""
WITH lists AS (SELECT location_id, run_date, json_extract(body, '$.list[*]') AS l FROM ({_LANDED_SQL})
               WHERE json_type(body, '$.list') = 'ARRAY'),
e AS (SELECT location_id, run_date, unnest(l) AS e FROM lists)
SELECT location_id, run_date,
       CASE WHEN regexp_full_match(json_extract_string(e, '$.dt_txt'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN CAST(TRY_STRPTIME(json_extract_string(e, '$.dt_txt'), '%Y-%m-%d %H:%M:%S') AS DATE) END AS forecast_day,
       TRY_CAST(json_extract_string(e, '$.main.temp_min') AS DOUBLE) - 273.15 AS low,
       TRY_CAST(json_extract_string(e, '$.main.temp_max') AS DOUBLE) - 273.15 AS high
FROM e
"""

DAILY_FORECAST_EXTREMES_SQL = f"""
SELECT location_id, run_date, forecast_day, count(*) AS n_entries, min(low) AS min_celsius, max(high) AS max_celsius
FROM ({LANDED_ENTRIES_SQL}) WHERE forecast_day IS NOT NULL GROUP BY ALL
"""

COLDEST_FORECAST_DAY_SQL = f"""
SELECT location_id, run_date, forecast_day, low AS min_celsius FROM ({LANDED_ENTRIES_SQL})
WHERE forecast_day IS NOT NULL AND low IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, run_date ORDER BY low, forecast_day) = 1
"""
