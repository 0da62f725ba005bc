"""Runnable weather jobs: each takes a session and the folder holding the input tables.

Jobs that publish data write under a fresh folder in the shared checkpoint root
(``spark.checkpoint.dir``) and return what they wrote, read back from storage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflat.plans import change_points, curation, day_report, forecasts, observations, responses as resp, station_checks, temperatures, uncertainty, verification
from lakeflat.plans import location_history as places
from lakeflat.schemas import CURATED_SERIES
from lakeflat.session import scratch_path
from lakeflat.sources import daily_sketches, forecast_series, lake, quarantine, search
from lakeflat.tables import read_table


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "responses")


def forecast_country(spark: SparkSession, root: str) -> DataFrame:
    """Country code of each accepted forecast document."""
    return forecasts.forecast_country(_responses(spark, root))


def forecast_times(spark: SparkSession, root: str) -> DataFrame:
    """Every forecast time of every accepted forecast document."""
    return forecasts.forecast_times(_responses(spark, root))


def forecast_min_kelvin(spark: SparkSession, root: str) -> DataFrame:
    """Per-entry minimum temperature in Kelvin."""
    return forecasts.forecast_min_kelvin(_responses(spark, root))


def forecast_celsius(spark: SparkSession, root: str) -> DataFrame:
    """Per-entry forecast time and Celsius minimum temperature."""
    return forecasts.forecast_celsius(_responses(spark, root))


def forecast_coldest_first(spark: SparkSession, root: str) -> DataFrame:
    """The Celsius series of each document, coldest first."""
    return forecasts.forecast_coldest_first(_responses(spark, root))


def forecast_coldest(spark: SparkSession, root: str) -> DataFrame:
    """The coldest entry of each accepted forecast document."""
    return forecasts.forecast_coldest(_responses(spark, root))


def zip_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Times and temperatures of each document paired by position."""
    return forecasts.zip_by_position(_responses(spark, root))


def forecast_spread(spark: SparkSession, root: str) -> DataFrame:
    """Disagreement between successive forecasts of one place and time."""
    return forecasts.forecast_spread(_responses(spark, root))


def daily_forecast_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Predicted daily low and high per location, run date and forecast day."""
    return forecasts.daily_forecast_extremes(lake.daily_forecasts(_responses(spark, root)))


def coldest_forecast_day(spark: SparkSession, root: str) -> DataFrame:
    """The coldest predicted day of each landed daily forecast."""
    return forecasts.coldest_forecast_day(lake.daily_forecasts(_responses(spark, root)))


def gate_responses(spark: SparkSession, root: str, report_root: str | None = None) -> DataFrame:
    """Every response flagged accepted or rejected by its status code; the rejections, counted by kind
    and status, are published as Parquet in ``report_root``."""
    gated = resp.gate_responses(_responses(spark, root))
    resp.rejection_report(gated).write.mode("overwrite").parquet(report_root or scratch_path(spark, "rejections"))
    return gated


def distinct_responses(spark: SparkSession, root: str) -> DataFrame:
    """The landed responses without whole-row copies."""
    return resp.distinct_responses(_responses(spark, root))


def with_row_id(spark: SparkSession, root: str) -> DataFrame:
    """Every landed response row with a unique 64-bit row id."""
    from lakeflat.operators.pairing import with_row_id as add_row_id

    return add_row_id(_responses(spark, root).select(*resp.RESPONSE_COLUMNS))


def response_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily responses by kind and status."""
    return resp.response_quality_daily(_responses(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Late arrivals and the worst delay per fetch day."""
    return resp.late_arrival_report(_responses(spark, root))


def missing_forecast_days(spark: SparkSession, root: str) -> DataFrame:
    """Location days without a usable forecast."""
    return resp.missing_forecast_days(_responses(spark, root), read_table(spark, root, "locations"))


def location_observation_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Location hours without an accepted current observation."""
    return resp.location_observation_gaps(_responses(spark, root), read_table(spark, root, "locations"))


def location_country_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Forecast documents per location whose country differs from the locations table."""
    countries = forecasts.forecast_country(_responses(spark, root))
    return resp.location_country_mismatches(countries, read_table(spark, root, "locations"))


def current_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Observed daily temperature statistics per location."""
    return observations.current_daily_summary(_responses(spark, root))


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate temperature percentiles per location."""
    return observations.approx_temperature_quantiles(_responses(spark, root))


def curate_current_observations(spark: SparkSession, root: str) -> DataFrame:
    """Publish the typed observation table (Parquet by fetch date) and return it as stored."""
    out = scratch_path(spark, "current_observations")
    observations.write_observations(observations.curate_current_observations(_responses(spark, root)), out)
    return spark.read.parquet(out).drop("obs_date")


def land_daily_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Land the daily forecast zone from all responses, then return the zone as stored."""
    zone = scratch_path(spark, "raw_daily")
    lake.land_daily_forecasts(_responses(spark, root), zone)
    return lake.read_zone(spark, zone, lake.DAILY_SCHEMA).select(*lake.DAILY_COLUMNS)


def land_current_history(spark: SparkSession, root: str) -> DataFrame:
    """Append all current observations to a history zone, then return the zone as stored."""
    zone = scratch_path(spark, "raw_current")
    lake.land_current_history(spark, _responses(spark, root), zone)
    return lake.read_history(spark, zone)


def land_by_kind(spark: SparkSession, root: str) -> DataFrame:
    """Land both kinds in the date-first layout, then return the zone as stored."""
    zone = scratch_path(spark, "raw_by_kind")
    lake.land_by_kind(_responses(spark, root), zone)
    return lake.read_zone(spark, zone, lake.BY_KIND_SCHEMA).select(*lake.BY_KIND_COLUMNS)


def latest_conditions_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merge observations into the latest-conditions table month by month of arrival."""
    from lakeflat.sources.upsert import upsert_in_arrival_order

    return upsert_in_arrival_order(spark, _responses(spark, root), scratch_path(spark, "latest_conditions"))


def _landed_zone(spark: SparkSession, root: str) -> str:
    zone = scratch_path(spark, "raw_daily")
    lake.land_daily_forecasts(_responses(spark, root), zone)
    return zone


def _fetched_on(responses: DataFrame, run_date: str) -> DataFrame:
    """One day's responses, by a range of times that reaches the scan."""
    start = F.lit(run_date).cast("date").cast("timestamp_ntz")
    return responses.where((F.col("fetched_at") >= start) & (F.col("fetched_at") < F.timestamp_add("DAY", F.lit(1), start)))


def _land_day(spark: SparkSession, root: str, run_date: str | None, raw_root: str | None) -> tuple[str, str | None]:
    """Land one day's forecasts (default: the last day with one) and return the zone and the day."""
    responses = _responses(spark, root)
    if run_date is None:
        last = lake.landable(responses, ("forecast",)).agg(F.to_date(F.max("fetched_at"))).first()[0]
        run_date = last and last.isoformat()
    zone = raw_root or scratch_path(spark, "raw_daily")
    if run_date is not None:
        lake.land_daily_forecasts(_fetched_on(responses, run_date), zone)
    return zone, run_date


def curate_forecasts(
    spark: SparkSession, root: str, run_date: str | None = None, raw_root: str | None = None, out_root: str | None = None
) -> DataFrame:
    """Land and curate the forecasts of ``run_date`` (default: the last day with one) and return the
    published series as stored. ``raw_root`` and ``out_root`` name the raw zone and the place to publish."""
    zone, day = _land_day(spark, root, run_date, raw_root)
    out = out_root or scratch_path(spark, "curated")
    if day is None:
        return spark.createDataFrame([], CURATED_SERIES)
    curation.curate_forecasts(spark, zone, out, day)
    return curation.read_series(spark, out, [day])


def backfill_curated_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Land all responses, curate every landed day (resuming from the ledger) and return the
    published series of all days."""
    zone = _landed_zone(spark, root)
    out = scratch_path(spark, "curated")
    curation.backfill_curated_forecasts(spark, zone, out)
    return curation.read_series(spark, out)


def index_forecasts(spark: SparkSession, root: str, run_date: str | None = None) -> DataFrame:
    """Land, curate and index one day (default: the last landed day) as bulk files for index
    'meteo'; return the documents read back from the bulk files."""
    zone, day = _land_day(spark, root, run_date, None)
    if day is None:
        return spark.createDataFrame([], search.DOCUMENT_SCHEMA)
    out = scratch_path(spark, "curated")
    curation.curate_forecasts(spark, zone, out, day)
    bulk = scratch_path(spark, "bulk")
    search.index_forecasts(spark, out, day, "meteo", bulk_root=bulk)
    return search.read_bulk_documents(spark, bulk, search.DOCUMENT_SCHEMA)


def forecast_error_by_lead(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error against later observations, by lead time."""
    return verification.forecast_error_by_lead(_responses(spark, root))


def forecast_skill_by_location_month(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error against observations per location and month."""
    return verification.forecast_skill_by_location_month(_responses(spark, root))


def forecast_bias_correction(spark: SparkSession, root: str) -> DataFrame:
    """Per-location linear correction from forecast to observed temperature."""
    return verification.forecast_bias_correction(_responses(spark, root))


def daily_lake_run(
    spark: SparkSession, root: str, run_date: str | None = None, raw_root: str | None = None, out_root: str | None = None
) -> DataFrame:
    """Everything for what was fetched on ``run_date`` (default: the last day of fetching).

    Lands the day's forecasts (``raw_root/daily``) and observations (``raw_root/history``), and under
    ``out_root`` publishes the curated series, its index documents (``bulk``) and the failed fetches by
    kind and status (``rejections``). Returns how many items each of the five outputs holds for the
    day. A run replaces only the outputs of its own day, and a day without responses gives zeros.
    """
    responses = _responses(spark, root)
    if run_date is None:
        last = responses.agg(F.to_date(F.max("fetched_at"))).first()[0]
        if last is None:
            return spark.createDataFrame([], DAILY_RUN_SCHEMA)
        run_date = last.isoformat()
    raw, out = raw_root or scratch_path(spark, "raw"), out_root or scratch_path(spark, "daily_run")
    fetched = _fetched_on(responses, run_date)

    lake.land_daily_forecasts(fetched, f"{raw}/daily")
    lake.land_current_history(spark, fetched, f"{raw}/history")
    curation.curate_forecasts(spark, f"{raw}/daily", out, run_date)
    series, bulk = curation.read_series(spark, out, [run_date]), f"{out}/bulk/run_date={run_date}"
    if series.isEmpty():
        search.write_bulk_files(spark.createDataFrame([], search.DOCUMENT_SCHEMA), "meteo", bulk)
        n_documents = 0
    else:
        n_documents = search.index_forecasts(spark, out, run_date, "meteo", bulk_root=bulk).count()
    rejections = f"{out}/rejections/run_date={run_date}"
    resp.rejection_report(resp.gate_responses(fetched)).write.mode("overwrite").parquet(rejections)

    history = lake.read_history(spark, f"{raw}/history")
    counts = {
        "raw_forecasts": lake.read_snapshot(spark, f"{raw}/daily", run_date).count(),
        "history": 0 if history is None else history.where(F.col("run_date") == F.lit(run_date).cast("date")).count(),
        "series": series.count(),
        "index": n_documents,
        "rejections": spark.read.parquet(rejections).agg(F.sum("n_rejected")).first()[0] or 0,
    }
    return spark.createDataFrame([(name, date.fromisoformat(run_date), n) for name, n in counts.items()], DAILY_RUN_SCHEMA)


DAILY_RUN_SCHEMA = "output string, run_date date, n_items long"

DAILY_LAKE_RUN_SQL = f"""
WITH day AS (SELECT max(CAST(fetched_at AS DATE)) AS run_date FROM responses),
items AS (
  SELECT 'raw_forecasts' AS output, run_date FROM ({lake.LAND_DAILY_FORECASTS_SQL})
  UNION ALL SELECT 'history', run_date FROM ({lake.LAND_CURRENT_HISTORY_SQL})
  UNION ALL SELECT unnest(['series', 'index']), run_date FROM ({curation.BACKFILL_CURATED_FORECASTS_SQL})
  UNION ALL SELECT 'rejections', run_date FROM (
    SELECT DISTINCT response_id, CAST(fetched_at AS DATE) AS run_date FROM responses WHERE status_code IS DISTINCT FROM 200)
)
SELECT o.output, day.run_date, count(items.output) AS n_items
FROM day CROSS JOIN (SELECT unnest(['raw_forecasts', 'history', 'series', 'index', 'rejections']) AS output) o
LEFT JOIN items ON items.output = o.output AND items.run_date = day.run_date
GROUP BY ALL
"""


def hourly_temperature_series(spark: SparkSession, root: str) -> DataFrame:
    """Temperature at every full hour of each location, interpolated between observations."""
    return temperatures.hourly_temperature_series(_responses(spark, root))


def frost_spells(spark: SparkSession, root: str) -> DataFrame:
    """Spells of consecutive frost days per location."""
    return temperatures.frost_spells(_responses(spark, root))


def merged_forecast_series(spark: SparkSession, root: str, series_root: str | None = None) -> DataFrame:
    """Merge the forecasts into the stored series of each location, and return the series."""
    series_root = series_root or scratch_path(spark, "forecast_series")
    forecast_series.merge_forecasts(_responses(spark, root), series_root)
    return forecast_series.read_series(spark, series_root)


def nearby_station_check(spark: SparkSession, root: str, radius_km: float = 500.0) -> DataFrame:
    """Each observation beside the mean of those at near places in the same hour."""
    return station_checks.nearby_station_check(_responses(spark, root), read_table(spark, root, "locations"), radius_km)


def forecast_known_at_observation(spark: SparkSession, root: str) -> DataFrame:
    """Each observation beside the newest forecast that had arrived by then."""
    return station_checks.forecast_known_at_observation(_responses(spark, root))


def location_history(spark: SparkSession, root: str) -> DataFrame:
    """Names and countries reported for each location, and when each was valid."""
    return places.location_history(_responses(spark, root))


def temperature_change_points(spark: SparkSession, root: str, penalty: float = 50.0) -> DataFrame:
    """Stretches of days with one temperature level per location, and the change between them."""
    return change_points.temperature_change_points(_responses(spark, root), penalty=penalty)


def stored_daily_sketches(spark: SparkSession, root: str, sketch_root: str | None = None) -> DataFrame:
    """Store a summary of each day's observations and describe spans of 1, 7 and 30 days from them."""
    sketch_root = sketch_root or scratch_path(spark, "daily_sketches")
    daily_sketches.store_daily_sketches(observations.observed_celsius(_responses(spark, root)), sketch_root)
    return daily_sketches.describe_spans(spark, sketch_root)


def location_day_report(spark: SparkSession, root: str, report_root: str | None = None) -> DataFrame:
    """Publish one row per location and day: yesterday's forecast, the observed temperatures and failures."""
    report_root = report_root or scratch_path(spark, "day_report")
    report = day_report.location_day_report(_responses(spark, root), read_table(spark, root, "locations"))
    day_report.write_day_report(report, report_root)
    return spark.read.schema(report.schema).parquet(report_root).select(*report.columns)


def quarantine_responses(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Set unusable responses and forecast entries aside, and return them with their reasons."""
    return quarantine.quarantine_responses(spark, _responses(spark, root), out_root or scratch_path(spark, "checked_responses"))


def forecast_uncertainty_bands(spark: SparkSession, root: str, days: int = 14, model_root: str | None = None) -> DataFrame:
    """Temperature bands for the forecasts of the last ``days`` days, learnt from what came in before."""
    responses, model_root = _responses(spark, root), model_root or scratch_path(spark, "error_bands")
    start = F.date_sub(responses.select(F.to_date(F.max("fetched_at"))).scalar(), int(days) - 1).cast("timestamp_ntz")
    bands = uncertainty.learn_error_bands(responses.where(F.col("received_at") < start))
    bands.coalesce(1).write.mode("overwrite").parquet(model_root)
    return uncertainty.forecast_bands(responses.where(F.col("fetched_at") >= start), spark.read.schema(bands.schema).parquet(model_root))
