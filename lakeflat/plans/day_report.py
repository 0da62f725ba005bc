"""One row for each location and day: the forecast of the day before beside what was observed, and failures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.plans.forecasts import DAILY_FORECAST_EXTREMES_SQL, daily_forecast_extremes
from lakeflat.plans.observations import CURRENT_DAILY_SUMMARY_SQL, current_daily_summary
from lakeflat.sources.lake import daily_forecasts


def location_day_report(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Every location on every date from the first to the last fetch, whether anything was fetched or not.

    ``n_failed`` counts responses with a status other than 200 or none. Where there is nothing, counts are 0 and
    temperatures null. All parts are small sums per location and day before they are joined.
    """
    day = F.to_date("fetched_at")
    span = responses.agg(F.min(day).alias("first"), F.max(day).alias("last"))  # one row
    dates = F.explode(F.sequence("first", "last")).alias("day")
    days = locations.select("location_id", "name", "country").join(F.broadcast(span)).select("location_id", "name", "country", dates)
    failed = ~F.col("status_code").eqNullSafe(200)
    fetched = responses.groupBy("location_id", day.alias("day")).agg(
        F.countDistinct("response_id").alias("n_responses"), F.countDistinct(F.when(failed, F.col("response_id"))).alias("n_failed")
    )
    observed = current_daily_summary(responses).select(
        "location_id", F.col("obs_date").alias("day"), F.col("min_celsius").alias("observed_min"), F.col("max_celsius").alias("observed_max")
    )
    forecast = daily_forecast_extremes(daily_forecasts(responses)).where(F.date_add("run_date", 1) == F.col("forecast_day")).select(
        "location_id", F.col("forecast_day").alias("day"), F.col("min_celsius").alias("forecast_min"), F.col("max_celsius").alias("forecast_max")
    )
    key = ["location_id", "day"]
    joined = days.join(fetched, key, "left").join(observed, key, "left").join(forecast, key, "left")
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_responses", "n_failed")]
    return joined.select(*key, "name", "country", *counts, "observed_min", "observed_max", "forecast_min", "forecast_max")


def write_day_report(report: DataFrame, root: str) -> None:
    """Publish the report as Parquet partitioned by day; a run replaces only the days it holds."""
    by_day = report.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    by_day.partitionBy("day").parquet(root)


LOCATION_DAY_REPORT_SQL = f"""
WITH days AS (
  SELECT location_id, name, country, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
  FROM locations, (SELECT min(CAST(fetched_at AS DATE)) AS first, max(CAST(fetched_at AS DATE)) AS last FROM responses)
), fetched AS (
  SELECT location_id, CAST(fetched_at AS DATE) AS day, count(DISTINCT response_id) AS n,
         count(DISTINCT response_id) FILTER (WHERE status_code IS DISTINCT FROM 200) AS failed
  FROM responses GROUP BY ALL
)
SELECT d.location_id, d.day, d.name, d.country, coalesce(r.n, 0) AS n_responses, coalesce(r.failed, 0) AS n_failed,
       o.min_celsius AS observed_min, o.max_celsius AS observed_max, f.min_celsius AS forecast_min, f.max_celsius AS forecast_max
FROM days d LEFT JOIN fetched r USING (location_id, day)
LEFT JOIN ({CURRENT_DAILY_SUMMARY_SQL}) o ON o.location_id = d.location_id AND o.obs_date = d.day
LEFT JOIN ({DAILY_FORECAST_EXTREMES_SQL}) f ON f.location_id = d.location_id AND f.forecast_day = d.day AND f.run_date + 1 = d.day
"""
