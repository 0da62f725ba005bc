"""Declared schemas for every input, so no reader needs an inference pass.

JSON bodies and JSON cells are parsed with narrow schemas that name only the fields the
analyses read; Spark skips the rest while parsing. Numeric fields inside weather bodies are
declared as strings: the service sometimes quotes a number, and a string field accepts both
forms, which are then converted with a tolerant cast (see ``functions.numeric_text``).
"""

from __future__ import annotations

from pyspark.sql import types as T

RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("timezone", T.IntegerType()),
        T.StructField("population", T.LongType()),
    ]
)

MOVIES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("original_title", T.StringType()),
        T.StructField("original_language", T.StringType()),
        T.StructField("budget", T.LongType()),
        T.StructField("revenue", T.LongType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("runtime", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("genres", T.StringType()),
        T.StructField("keywords", T.StringType()),
        T.StructField("production_companies", T.StringType()),
        T.StructField("production_countries", T.StringType()),
        T.StructField("overview", T.StringType()),
        T.StructField("tagline", T.StringType()),
        T.StructField("homepage", T.StringType()),
    ]
)

CREDITS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("cast", T.StringType()),
        T.StructField("crew", T.StringType()),
    ]
)

COLOR_COUNTS = T.StructType(
    [
        T.StructField("state", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("count", T.IntegerType()),
    ]
)


def _array_of(*fields: tuple[str, T.DataType]) -> T.ArrayType:
    return T.ArrayType(T.StructType([T.StructField(n, t) for n, t in fields]))


# JSON-array cells of the film exports, limited to the fields the analyses read.
NAMED_ENTRIES = _array_of(("name", T.StringType()))
COUNTRY_ENTRIES = _array_of(("iso_3166_1", T.StringType()), ("name", T.StringType()))
COMPANY_ENTRIES = _array_of(("id", T.LongType()), ("name", T.StringType()))
CREW_ENTRIES = _array_of(("name", T.StringType()), ("job", T.StringType()))

_MAIN = T.StructType(
    [
        T.StructField("temp", T.StringType()),
        T.StructField("temp_min", T.StringType()),
        T.StructField("temp_max", T.StringType()),
        T.StructField("humidity", T.StringType()),
    ]
)
_WEATHER = T.ArrayType(
    T.StructType(
        [
            T.StructField("main", T.StringType()),
            T.StructField("description", T.StringType()),
        ]
    )
)

# A 5-day forecast body: the city and the list of 3-hourly entries.
FORECAST_BODY = T.StructType(
    [
        T.StructField("city", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField(
            "list",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("dt_txt", T.StringType()),
                        T.StructField("main", _MAIN),
                    ]
                )
            ),
        ),
    ]
)

# A current-weather body: one observation.
CURRENT_BODY = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("main", _MAIN),
        T.StructField("wind", T.StructType([T.StructField("speed", T.StringType())])),
        T.StructField("weather", _WEATHER),
        T.StructField("name", T.StringType()),
    ]
)

# The curated forecast series, as published by the daily curation job.
CURATED_SERIES = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("dt_txt", T.StringType()),
        T.StructField("celsius", T.DoubleType()),
    ]
)
