"""The daily forecast curation job and its backfill.

For a run date D the job reads only D's partition of the raw daily-forecast zone, flattens
each landed document into its Celsius series and publishes three outputs under
``out_root``, each partitioned by ``day`` (the run date) so that a run replaces only its
own days:

* ``series``        - the series as Parquet,
* ``series_csv``    - the same rows as CSV without a header
                      (location_id, run_date, pos, dt_txt, celsius),
* ``coldest_first`` - the series ordered by location, coldest first, as Parquet.

The series is written once and the other two outputs are made from the written Parquet,
which cuts the lineage instead of recomputing the parse or caching on executors.

The backfill runs the same curation for every landed day, a batch of days at a time, and
records finished days in a ledger (``<out_root>/_ledger``); a restart skips them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeflat.plans.forecasts import landed_entries
from lakeflat.schemas import CURATED_SERIES
from lakeflat.sources import lake

SERIES_COLUMNS = ["location_id", "run_date", "pos", "dt_txt", "celsius"]
PUBLISHED_SCHEMA = T.StructType([*CURATED_SERIES.fields, T.StructField("day", T.DateType())])
LEDGER_SCHEMA = T.StructType([T.StructField("run_date", T.DateType())])


def curated_series(landed: DataFrame) -> DataFrame:
    """One row per list entry of landed documents: location, run date, position, time text
    and Celsius minimum (null when the temperature is not numeric)."""
    entries = landed_entries(landed, ("dt_txt", "temp_min"))
    return entries.select(
        "location_id", "run_date", "pos", "dt_txt", (F.col("temp_min") - F.lit(273.15)).alias("celsius")
    )


def _write_days(df: DataFrame, path: str, fmt: str, rebalance: bool = True) -> None:
    dated = df.withColumn("day", F.col("run_date"))
    if rebalance:
        # Few files per day, with an oversized day split across tasks by adaptive execution.
        dated = dated.hint("rebalance", "day")
    writer = (
        dated.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
    )
    if fmt == "csv":
        # Text stays exactly as it is, and empty text stays apart from null.
        writer.options(header="false", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)
    else:
        writer.parquet(path)


def _clear_days(spark: SparkSession, out_root: str, days: list[date]) -> None:
    """Replace published days by empty ones. Overwriting partitions leaves those alone for which
    there is no new row, and a day can lose all its entries."""
    published = lake.read_zone(spark, f"{out_root}/series", PUBLISHED_SCHEMA)
    if published is None:
        return
    nothing = spark.createDataFrame([], CURATED_SERIES)
    for day in (r[0] for r in published.where(F.col("day").isin(days)).select("day").distinct().collect()):
        nothing.write.mode("overwrite").parquet(f"{out_root}/series/day={day}")
        nothing.write.mode("overwrite").csv(f"{out_root}/series_csv/day={day}")
        nothing.write.mode("overwrite").parquet(f"{out_root}/coldest_first/day={day}")


def read_series(spark: SparkSession, out_root: str, run_dates: list[str] | None = None) -> DataFrame:
    """The published Parquet series, optionally only some run dates (partition-pruned)."""
    series = lake.read_zone(spark, f"{out_root}/series", PUBLISHED_SCHEMA)
    if series is None:
        return spark.createDataFrame([], CURATED_SERIES)
    if run_dates is not None:
        series = series.where(F.col("day").isin([date.fromisoformat(d) for d in run_dates]))
    return series.select(*SERIES_COLUMNS)


def curate_days(spark: SparkSession, raw_root: str, out_root: str, run_dates: list[str]) -> None:
    """Curate the given run dates in one pass; each day's outputs are replaced, others kept."""
    zone = lake.read_zone(spark, raw_root, lake.DAILY_SCHEMA)
    if zone is None:
        zone = spark.createDataFrame([], lake.DAILY_SCHEMA)
    days = [date.fromisoformat(d) for d in run_dates]
    landed = zone.where(F.col("run_date").isin(days))
    _clear_days(spark, out_root, days)
    _write_days(curated_series(landed), f"{out_root}/series", "parquet")
    published = read_series(spark, out_root, run_dates)
    _write_days(published, f"{out_root}/series_csv", "csv")
    coldest = published.orderBy(
        "run_date", "location_id", F.col("celsius").asc_nulls_first(), F.col("dt_txt").asc_nulls_first(), "pos"
    )
    # The sort's range partitioning already groups days into ordered files; a rebalance
    # here would undo the order.
    _write_days(coldest, f"{out_root}/coldest_first", "parquet", rebalance=False)


def curate_forecasts(spark: SparkSession, raw_root: str, out_root: str, run_date: str) -> None:
    """The daily job: curate one run date from the raw zone into ``out_root``."""
    curate_days(spark, raw_root, out_root, [run_date])


def landed_days(spark: SparkSession, raw_root: str) -> list[str]:
    """Run dates present in the raw daily zone (one value per day, ascending)."""
    zone = lake.read_zone(spark, raw_root, lake.DAILY_SCHEMA)
    if zone is None:
        return []
    return sorted(r[0].isoformat() for r in zone.select("run_date").distinct().collect())


def finished_days(spark: SparkSession, out_root: str) -> set[str]:
    """Days the ledger records as curated."""
    ledger = lake.read_zone(spark, f"{out_root}/_ledger", LEDGER_SCHEMA)
    if ledger is None:
        return set()
    return {r[0].isoformat() for r in ledger.distinct().collect()}


def backfill_curated_forecasts(
    spark: SparkSession, raw_root: str, out_root: str, batch_days: int = 31, max_batches: int | None = None
) -> list[str]:
    """Curate every landed day not yet in the ledger, ``batch_days`` days per pass.

    A batch is recorded in the ledger only after all three outputs committed, so a stop at
    any point redoes at most the unfinished batch, whose overwrite replaces its own days.
    ``max_batches`` stops early (as an interruption would). Returns the days curated now.
    """
    done = finished_days(spark, out_root)
    pending = [d for d in landed_days(spark, raw_root) if d not in done]
    curated: list[str] = []
    for i in range(0, len(pending), batch_days):
        if max_batches is not None and i // batch_days >= max_batches:
            break
        batch = pending[i : i + batch_days]
        curate_days(spark, raw_root, out_root, batch)
        spark.createDataFrame([(date.fromisoformat(d),) for d in batch], LEDGER_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(f"{out_root}/_ledger")
        curated += batch
    return curated


def _landed_sql(day_filter: str) -> str:
    return f"""
WITH landed AS (
  SELECT location_id, run_date, body FROM (
    SELECT DISTINCT location_id, CAST(fetched_at AS DATE) AS run_date, response_id, fetched_at, body
    FROM responses WHERE kind = 'forecast' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
  ) QUALIFY row_number() OVER (PARTITION BY location_id, run_date ORDER BY fetched_at DESC, response_id DESC) = 1
), lists AS (
  SELECT location_id, run_date, json_extract(body, '$.list[*]') AS l FROM landed
  WHERE json_type(body, '$.list') = 'ARRAY' AND {day_filter}
), e AS (SELECT location_id, run_date, unnest(l) AS e, unnest(range(len(l))) AS pos FROM lists)
SELECT location_id, run_date, CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.dt_txt') AS dt_txt,
       TRY_CAST(json_extract_string(e, '$.main.temp_min') AS DOUBLE) - 273.15 AS celsius
FROM e
"""


# Reference SQL (DuckDB): the series of every landed day, and of the last landed day.
BACKFILL_CURATED_FORECASTS_SQL = _landed_sql("true")

CURATE_LAST_DAY_SQL = _landed_sql(
    "run_date = (SELECT max(CAST(fetched_at AS DATE)) FROM responses WHERE kind = 'forecast' "
    "AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')"
)
