"""One continuous forecast series per location, kept up to date as responses arrive.

The series is stored as Parquet partitioned by the forecast's date. Merging a batch rewrites only the
dates that the batch has forecasts for. The newest forecast of a moment wins whatever the order of
merging, so a merge that was stopped is mended by running it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflat.functions import iso_datetime, run_stamp
from lakeflat.plans.forecasts import FORECAST_ENTRIES_SQL, forecast_entries
from lakeflat.session import scratch_path
from lakeflat.sources.lake import read_zone

SERIES = ["location_id", "forecast_time", "response_id", "fetched_at", "celsius"]
SERIES_SCHEMA = "location_id long, forecast_time timestamp_ntz, response_id long, fetched_at timestamp_ntz, celsius double, forecast_date date"


def newest_forecasts(responses: DataFrame) -> DataFrame:
    """For each location and forecast time, the entry of the document fetched last (ties to the larger
    response_id, then to the earlier entry), even if it has no temperature."""
    entries = forecast_entries(responses, keep=("response_id", "location_id", "fetched_at"), dedupe=False)
    timed = entries.withColumn("forecast_time", iso_datetime("dt_txt")).where("forecast_time IS NOT NULL")
    newest = F.max(F.struct("fetched_at", "response_id", (-F.col("pos")).alias("order"), (F.col("temp_min") - 273.15).alias("celsius")))
    return timed.groupBy("location_id", "forecast_time").agg(newest.alias("newest")).select("location_id", "forecast_time", "newest.*").select(*SERIES)


def read_series(spark: SparkSession, series_root: str) -> DataFrame:
    """The stored series; empty before the first merge."""
    stored = read_zone(spark, series_root, spark.createDataFrame([], SERIES_SCHEMA).schema)
    return (spark.createDataFrame([], SERIES_SCHEMA) if stored is None else stored).select(*SERIES)


def merge_forecasts(responses: DataFrame, series_root: str) -> None:
    """Merge a batch of responses into the stored series."""
    spark = responses.sparkSession
    path = scratch_path(spark, "new_forecasts")
    newest_forecasts(responses).withColumn("forecast_date", run_stamp("forecast_time")).write.parquet(path)
    batch = spark.read.parquet(path)
    # One value for each day that the batch has forecasts for; it prunes the stored partitions.
    days = [row[0] for row in batch.select("forecast_date").distinct().collect()]
    stored = read_zone(spark, series_root, batch.schema)
    rows = batch if stored is None else batch.unionByName(stored.where(F.col("forecast_date").isin(days)))
    newest = F.max(F.struct("fetched_at", "response_id", "celsius")).alias("newest")
    merged = rows.groupBy("location_id", "forecast_time", "forecast_date").agg(newest)
    (
        merged.select("location_id", "forecast_time", "newest.*", "forecast_date").hint("rebalance", "forecast_date")
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("forecast_date").parquet(series_root)
    )


MERGED_FORECAST_SERIES_SQL = f"""
SELECT location_id, forecast_time, response_id, fetched_at, temp_min - 273.15 AS celsius FROM (
  SELECT *, CASE WHEN regexp_full_match(dt_txt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_CAST(dt_txt AS TIMESTAMP) END AS forecast_time
  FROM ({FORECAST_ENTRIES_SQL}) JOIN (SELECT DISTINCT response_id, fetched_at FROM responses) USING (response_id)
) WHERE forecast_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id, forecast_time ORDER BY fetched_at DESC, response_id DESC, pos) = 1
"""
