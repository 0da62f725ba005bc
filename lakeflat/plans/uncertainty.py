"""How far to trust a forecast: temperature bands learnt from past errors.

An error is the observed minus the forecast temperature. It grows with the days between fetching and the
forecast's time, so each number of days has quantiles of its own. The learnt table has one row for each
and is stored, so that later forecasts get their bands without going through the past again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflat.functions import KELVIN_OFFSET, iso_datetime
from lakeflat.plans.forecasts import forecast_entries
from lakeflat.plans.verification import forecast_observation_pairs

#: Kelvin on either side of a forecast as long as there is no past error to learn from.
FIRST_GUESS = 5.0
LEAST_WIDTH = 0.1


def _lead_days(target: str) -> Column:
    """Whole days from fetching to the forecast's time."""
    return F.floor(F.timestamp_diff("SECOND", F.col("fetched_at"), F.col(target)) / 86_400).cast("int")


def learn_error_bands(responses: DataFrame, coverage: float = 0.8, least_pairs: int = 100) -> DataFrame:
    """The range that holds the middle ``coverage`` of past errors, by whole days of lead.

    Returns lead_days, n_pairs, low_error and high_error in kelvin. The row with null lead_days covers
    all errors; it serves leads with fewer than ``least_pairs`` of them, which have no row. Quantiles come
    from mergeable summaries, so a lead with most of the pairs is no burden to a single task.
    """
    tail = (1 - coverage) / 2
    errors = forecast_observation_pairs(responses).select(
        _lead_days("target").alias("lead_days"), (F.col("observed") - F.col("temp")).alias("error")
    )
    by_lead = errors.rollup("lead_days").agg(
        F.grouping("lead_days").alias("overall"), F.count("*").alias("n_pairs"),
        F.percentile_approx("error", [tail, 1 - tail], 10_000).alias("range"),
    )
    return by_lead.where((F.col("overall") == 1) | (F.col("n_pairs") >= least_pairs)).select(
        "lead_days", "n_pairs", F.get("range", 0).alias("low_error"), F.get("range", 1).alias("high_error")
    )


def forecast_bands(responses: DataFrame, bands: DataFrame) -> DataFrame:
    """Each forecast entry that has a time and a temperature, with its band in Celsius.

    ``bands`` is the table of :func:`learn_error_bands`, a row for each day of lead. Without any past
    errors a band reaches ``FIRST_GUESS`` kelvin to both sides.
    """
    entries = forecast_entries(responses, ("dt_txt", "temp"), keep=("response_id", "location_id", "fetched_at"))
    timed = entries.withColumn("forecast_time", iso_datetime("dt_txt")).where("forecast_time IS NOT NULL AND temp IS NOT NULL")
    overall = bands.where("lead_days IS NULL").agg(F.first(F.struct("low_error", "high_error"))).scalar()
    by_lead = bands.where("lead_days IS NOT NULL").select(F.col("lead_days").alias("lead"), "low_error", "high_error")
    known = timed.withColumn("lead", _lead_days("forecast_time")).join(F.broadcast(by_lead), "lead", "left").withColumn("overall", overall)
    low = F.coalesce("low_error", F.col("overall.low_error"), F.lit(-FIRST_GUESS))
    high = F.coalesce("high_error", F.col("overall.high_error"), F.lit(FIRST_GUESS))
    celsius = F.col("temp") - KELVIN_OFFSET
    return known.select(
        "response_id", "pos", "location_id", "forecast_time",
        (celsius + low).alias("low_celsius"), (celsius + F.greatest(high, low + LEAST_WIDTH)).alias("high_celsius"),
    )
