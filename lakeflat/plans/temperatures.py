"""Observed temperatures over time: gapless hourly series and spells of frost.

A location may hold a large share of all observations, so neighbouring observations are found
within each day, and days are linked through their first observation only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeflat.functions import run_stamp
from lakeflat.plans.observations import OBSERVATIONS_SQL, observed_celsius

HOUR_US = 3600 * 1_000_000


def hourly_temperature_series(responses: DataFrame) -> DataFrame:
    """Celsius at every full hour from a location's first to its last observation.

    Hours between two observations lie on the straight line between them, however far apart they are;
    ``gap_minutes`` says how far, and is 0 where an observation falls on the hour. Observations of a
    location at the same moment count as one with their mean.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    at = F.timestamp_diff("MICROSECOND", epoch, F.col("fetched_at"))
    moments = observed_celsius(responses).groupBy("location_id", at.alias("at")).agg(F.avg("celsius").alias("celsius"))
    moments = moments.withColumn("day", F.floor(F.col("at") / (24 * HOUR_US)))
    here = F.struct("at", "celsius")
    firsts = moments.groupBy("location_id", "day").agg(F.min(here).alias("first"))
    by_day = Window.partitionBy("location_id").orderBy("day")
    firsts = firsts.select("location_id", "day", F.lead("first").over(by_day).alias("next_day"))
    within = Window.partitionBy("location_id", "day").orderBy("at")
    steps = moments.withColumn("following", F.lead(here).over(within)).join(firsts, ["location_id", "day"])
    steps = steps.select("location_id", "at", "celsius", F.coalesce("following", "next_day").alias("next"))

    first = F.col("at") + F.pmod(-F.col("at"), F.lit(HOUR_US))
    last = F.coalesce(F.col("next.at"), F.col("at") + 1) - 1
    hours = steps.where(first <= last).select("*", F.explode(F.sequence(first, last, F.lit(HOUR_US))).alias("hour_at"))
    gap = F.col("next.at") - F.col("at")
    on_hour = F.col("hour_at") == F.col("at")
    between = F.col("celsius") + (F.col("next.celsius") - F.col("celsius")) * ((F.col("hour_at") - F.col("at")) / gap)
    return hours.select(
        "location_id",
        F.timestamp_add("MICROSECOND", F.col("hour_at"), epoch).alias("hour"),
        F.when(on_hour, F.col("celsius")).otherwise(between).alias("celsius"),
        F.when(on_hour, 0.0).otherwise(gap / 60e6).alias("gap_minutes"),
    )


def frost_spells(responses: DataFrame) -> DataFrame:
    """Longest runs of consecutive days with an observation below 0 degrees, per location.

    A day without frost or without observations ends a spell. Only one row per location and day
    reaches the window that numbers the days.
    """
    days = observed_celsius(responses).groupBy("location_id", run_stamp("fetched_at", "date").alias("day"))
    frost = days.agg(F.min("celsius").alias("low")).where("low < 0")
    # Days of one spell are as far from a fixed date as from their own number, so the difference stays.
    number = F.row_number().over(Window.partitionBy("location_id").orderBy("day"))
    return (
        frost.withColumn("spell", F.date_sub("day", number))
        .groupBy("location_id", "spell")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").cast("int").alias("n_days"), F.min("low").alias("min_celsius"))
        .drop("spell")
    )


HOURLY_TEMPERATURE_SERIES_SQL = f"""
WITH obs AS (
  SELECT location_id, fetched_at AS t, avg(celsius) AS c FROM ({OBSERVATIONS_SQL}) WHERE celsius IS NOT NULL GROUP BY ALL
), hours AS (
  SELECT location_id, unnest(generate_series(date_trunc('hour', min(t)), max(t), INTERVAL 1 HOUR)) AS hour, min(t) AS first
  FROM obs GROUP BY location_id
)
SELECT h.location_id, h.hour,
       CASE WHEN a.t = b.t THEN a.c ELSE a.c + (b.c - a.c) * epoch_us(h.hour - a.t) / epoch_us(b.t - a.t) END AS celsius,
       epoch_us(b.t - a.t) / 60e6 AS gap_minutes
FROM hours h ASOF JOIN obs a ON h.location_id = a.location_id AND h.hour >= a.t
ASOF JOIN obs b ON h.location_id = b.location_id AND h.hour <= b.t
WHERE h.hour >= h.first
"""

FROST_SPELLS_SQL = f"""
WITH frost AS (
  SELECT location_id, CAST(fetched_at AS DATE) AS day, min(celsius) AS low
  FROM ({OBSERVATIONS_SQL}) GROUP BY ALL HAVING min(celsius) < 0
), starts AS (
  SELECT *, CASE WHEN lag(day) OVER (PARTITION BY location_id ORDER BY day) = day - 1 THEN 0 ELSE 1 END AS fresh FROM frost
), spells AS (SELECT *, sum(fresh) OVER (PARTITION BY location_id ORDER BY day) AS spell FROM starts)
SELECT location_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS n_days, min(low) AS min_celsius
FROM spells GROUP BY location_id, spell
"""
