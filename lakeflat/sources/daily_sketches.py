"""A small summary of each day's observations, from which any span of days can be described.

A day's summary has a quantile sketch of its temperatures and a sketch of its locations. Both have a bounded size
and can be merged, so a span is answered from the summaries alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size parameters of the sketches: ranks are off by some 0.4 %, distinct counts by about 1 %.
QUANTILE_SIZE, DISTINCT_SIZE = 800, 14
SCHEMA = "n_obs long, temperatures binary, locations binary, obs_date date"


def store_daily_sketches(observed: DataFrame, root: str) -> None:
    """Summarise ``observed`` (location_id, fetched_at, celsius) by day of fetching and store the summaries.

    Each day in ``observed`` replaces its own summary, so it must come whole; other days stay untouched.
    """
    daily = observed.groupBy(F.to_date("fetched_at").alias("obs_date")).agg(
        F.count("*").alias("n_obs"), F.kll_sketch_agg_double("celsius", QUANTILE_SIZE).alias("temperatures"),
        F.hll_sketch_agg("location_id", DISTINCT_SIZE).alias("locations"),
    )
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("obs_date").parquet(root)


def describe_spans(spark: SparkSession, root: str, spans: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """For every date and length in ``spans``, what the stored days up to that date hold together.

    Returns last_day, n_days, n_obs (exact), p10, p50, p90 and n_locations; spans without observations have no row.
    """
    days = spark.read.schema(SCHEMA).parquet(root)
    last = days.agg(F.max("obs_date").alias("last"))  # one row
    length = F.explode(F.array(*map(F.lit, spans))).alias("n_days")
    reached = days.join(F.broadcast(last)).select("*", length)
    last_day = F.explode(F.sequence("obs_date", F.least(F.date_add("obs_date", F.col("n_days") - 1), "last"))).alias("last_day")
    merged = reached.select("n_days", "n_obs", "temperatures", "locations", last_day).groupBy("last_day", "n_days").agg(
        F.sum("n_obs").alias("n_obs"), F.kll_merge_agg_double("temperatures", QUANTILE_SIZE).alias("temperatures"), F.hll_union_agg("locations").alias("locations")
    )
    quantiles = [F.kll_sketch_get_quantile_double("temperatures", F.lit(q / 100)).alias(f"p{q}") for q in (10, 50, 90)]
    return merged.select("last_day", "n_days", "n_obs", *quantiles, F.hll_sketch_estimate("locations").alias("n_locations"))
