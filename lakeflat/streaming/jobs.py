"""Structured Streaming jobs over the stream of landed API responses.

Each function takes a streaming DataFrame with the ``responses`` columns (for example
``spark.readStream.schema(RESPONSES).parquet(folder)``), an output location and a
checkpoint location, and starts the query. Progress lives in the checkpoint, so a stopped
query restarted with the same checkpoint resumes where it left off; sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writers that are idempotent per batch.

Event time is ``fetched_at``; rows arrive in ``received_at`` order, up to a few days late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeflat.functions import json_objects, kelvin_to_celsius
from lakeflat.plans.forecasts import forecast_entries
from lakeflat.plans.observations import current_schema
from lakeflat.sources import lake


def _epoch() -> F.Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _instant(wall_clock: F.Column) -> F.Column:
    """A UTC wall-clock time (``timestamp_ntz``) as an instant, the type watermarks need;
    computed from epoch microseconds, so the session time zone plays no part."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch(), wall_clock))


def _wall_clock(instant: F.Column) -> F.Column:
    """The inverse of ``_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def _start(writer, trigger: str, checkpoint: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def land_current_stream(
    spark: SparkSession, stream: DataFrame, zone: str, checkpoint: str, trigger: str = "available_now"
) -> StreamingQuery:
    """Continuously land current observations into the history zone.

    Each micro-batch goes through the batch landing writer, which skips slots already
    landed with an id at least as large, so a batch replayed after a failure adds nothing.
    """

    def land(batch: DataFrame, _batch_id: int) -> None:
        lake.land_current_history(spark, batch, zone)

    return _start(stream.writeStream.foreachBatch(land), trigger, checkpoint)


def _append_new(spark: SparkSession, rows: DataFrame, out: str) -> None:
    """Append the rows of responses that ``out`` does not hold yet, under the date of their fetch.

    Copies of a response share that date, so only the batch's own dates are read to find them,
    however late a copy or a first arrival comes. A batch that is replayed adds nothing.
    """
    dated = rows.withColumn("fetch_date", F.to_date("fetched_at")).drop("fetched_at")
    stored = lake.read_zone(spark, out, dated.schema)
    if stored is not None:
        dates = [r[0] for r in rows.select(F.to_date("fetched_at")).distinct().collect()]
        known = stored.where(F.col("fetch_date").isin(dates)).select("response_id").distinct()
        dated = dated.join(known, "response_id", "left_anti")
    dated.write.mode("append").partitionBy("fetch_date").parquet(out)


def curate_forecasts_stream(
    stream: DataFrame, out: str, checkpoint: str, trigger: str = "available_now"
) -> StreamingQuery:
    """Flatten every accepted forecast into the Celsius series as it arrives (Parquet append).

    Each response is added once, at any delay; see ``_append_new``.
    """

    def add(batch: DataFrame, _batch_id: int) -> None:
        entries = forecast_entries(batch, ("dt_txt", "temp_min"), keep=("response_id", "location_id", "fetched_at"))
        series = entries.withColumn("celsius", F.col("temp_min") - F.lit(273.15)).drop("temp_min")
        _append_new(batch.sparkSession, series, out)

    return _start(stream.writeStream.foreachBatch(add), trigger, checkpoint)


def hourly_observed_stream(
    stream: DataFrame, out: str, checkpoint: str, close_after_hours: int = 6, trigger: str = "available_now"
) -> StreamingQuery:
    """Hourly observed temperature per location, each hour closing ``close_after_hours``
    after it ends.

    An observation counts only if it reached the lake before its hour's end plus
    ``close_after_hours``; that test is made per row, so results do not depend on batch
    boundaries. Each hour is written once, when an observation from after its closing time has
    arrived. The watermark runs one hour behind that time, since rows that still count may arrive
    together with such an observation. Copies of a response are removed within the same watermark.

    Hours that are still open when a finite input ends stay open; one later observation closes them.
    """
    schema = current_schema(("main",))
    hour = F.timestamp_micros(
        F.floor(F.timestamp_diff("MICROSECOND", _epoch(), F.col("fetched_at")) / 3_600_000_000) * 3_600_000_000
    )
    counted = (
        stream.where((F.col("kind") == "current") & (F.col("status_code") == 200) & F.col("body").isNotNull())
        .withColumn("window_start", hour)
        .where(
            _instant(F.col("received_at"))
            < F.col("window_start") + F.expr(f"INTERVAL {close_after_hours + 1} HOURS")
        )
    )
    keep = ["response_id", "location_id", "window_start"]
    obs = (
        json_objects(counted, "body", schema, keep, alias="obs")
        .select(*keep, kelvin_to_celsius(F.col("obs.main.temp")).alias("celsius"))
        .where(F.col("celsius").isNotNull())
    )
    unique = obs.withWatermark("window_start", f"{close_after_hours + 1} hours").dropDuplicates(
        ["response_id", "window_start"]
    )
    hourly = unique.groupBy("location_id", "window_start").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("celsius").alias("min_celsius"),
        F.avg("celsius").alias("avg_celsius"),
        F.max("celsius").alias("max_celsius"),
    ).withColumn("window_start", _wall_clock(F.col("window_start")))
    return _start(hourly.writeStream.format("parquet").option("path", out).outputMode("append"), trigger, checkpoint)


def response_health_stream(stream: DataFrame, out: str, checkpoint: str, trigger: str = "available_now") -> StreamingQuery:
    """Keep what ``read_response_health`` needs of every response: a few bytes each, added once.

    No time limit applies, so a response counts however late it arrives.
    """

    def add(batch: DataFrame, _batch_id: int) -> None:
        accepted = F.coalesce(F.col("status_code") == 200, F.lit(False)).alias("accepted")
        _append_new(batch.sparkSession, batch.select("response_id", "kind", "fetched_at", _quarter_hour(), accepted).distinct(), out)

    return _start(stream.writeStream.foreachBatch(add), trigger, checkpoint)


def _quarter_hour() -> F.Column:
    """The start of the 15-minute window that the fetch falls into."""
    minutes = F.timestamp_diff("MINUTE", _epoch(), F.col("fetched_at"))
    return F.timestamp_add("MINUTE", F.floor(minutes / 15) * 15, _epoch()).alias("window_start")


def read_response_health(spark: SparkSession, out: str) -> DataFrame:
    """Responses, accepted and failed, by kind in 15-minute windows of ``fetched_at``, as of now."""
    n_accepted = F.count(F.when(F.col("accepted"), 1))
    return spark.read.parquet(out).groupBy("window_start", "kind").agg(
        F.count(F.lit(1)).alias("n_total"), n_accepted.alias("n_accepted"), (F.count(F.lit(1)) - n_accepted).alias("n_failed")
    )


HOURLY_OBSERVED_SQL = """
WITH o AS (
  SELECT DISTINCT response_id, location_id, date_trunc('hour', fetched_at) AS window_start,
         TRY_CAST(json_extract_string(body, '$.main.temp') AS DOUBLE) - 273.15 AS celsius
  FROM responses
  WHERE kind = 'current' AND status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND received_at < date_trunc('hour', fetched_at) + INTERVAL 7 HOUR
)
SELECT location_id, window_start, count(*) AS n_obs, min(celsius) AS min_celsius, avg(celsius) AS avg_celsius,
       max(celsius) AS max_celsius
FROM o WHERE celsius IS NOT NULL GROUP BY ALL
"""

RESPONSE_HEALTH_SQL = """
WITH r AS (SELECT DISTINCT response_id, kind, status_code,
                  time_bucket(INTERVAL 15 MINUTE, fetched_at) AS window_start FROM responses)
SELECT window_start, kind, count(*) AS n_total, count(*) FILTER (WHERE status_code = 200) AS n_accepted,
       count(*) FILTER (WHERE status_code IS DISTINCT FROM 200) AS n_failed
FROM r GROUP BY ALL
"""


_REPORTS_SCHEMA = "location_id long, received_at timestamp_ntz, batch long"
_ALERTS_SCHEMA = "location_id long, last_received_at timestamp_ntz, alert_at timestamp_ntz, batch long"


def silent_locations_stream(
    stream: DataFrame, out: str, checkpoint: str, hours: int = 24, trigger: str = "available_now"
) -> StreamingQuery:
    """Raise an alert for each location that has not reported successfully for ``hours`` hours.

    Time is that of the latest arrival from any location, so an alert is raised while the location is still
    silent. Each batch stores the last report of every location and that time (``out/reports``), and compares
    its own rows with what the batch before it stored. Its alerts go to ``out/alerts``. A batch that is replayed
    after a stop replaces its own files, so no alert is repeated.
    """

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stored = lake.read_zone(spark, f"{out}/reports", spark.createDataFrame([], _REPORTS_SCHEMA).schema)
        before = spark.createDataFrame([], _REPORTS_SCHEMA) if stored is None else stored.where(F.col("batch") < batch_id)
        previous = before.agg(F.max("batch").alias("batch"))  # one row
        before = before.join(F.broadcast(previous), "batch").drop("batch")

        # The row without a location keeps the time up to which everything has arrived.
        arrivals = batch.select(F.lit(None).cast("long").alias("location_id"), "received_at")
        reports = batch.where("status_code = 200").select("location_id", "received_at")
        known = before.withColumn("known", F.lit(True))
        times = known.unionByName(reports.unionByName(arrivals.agg(F.max("received_at").alias("received_at"), F.lit(None).cast("long").alias("location_id"))).withColumn("known", F.lit(False)))
        times = times.where("received_at IS NOT NULL").groupBy("location_id", "received_at").agg(F.max("known").alias("known"))
        clock = times.where("location_id IS NULL").agg(
            F.max("received_at").alias("now"), F.max(F.when(F.col("known"), F.col("received_at"))).alias("then")
        )  # one row
        following = F.lead("received_at").over(Window.partitionBy("location_id").orderBy("received_at"))
        alert_at = F.timestamp_add("HOUR", F.lit(hours), F.col("received_at"))
        checked = times.where("location_id IS NOT NULL").select("*", following.alias("next"), alert_at.alias("alert_at")).join(F.broadcast(clock))
        silent = (F.col("alert_at") < F.col("now")) & F.coalesce(F.col("next") > F.col("alert_at"), F.lit(True))
        raised = F.col("known") & F.coalesce(F.col("alert_at") < F.col("then"), F.lit(False))
        alerts = checked.where(silent & ~raised).select("location_id", F.col("received_at").alias("last_received_at"), "alert_at")
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch={batch_id}")
        times.groupBy("location_id").agg(F.max("received_at").alias("received_at")).write.mode("overwrite").parquet(f"{out}/reports/batch={batch_id}")

    return _start(stream.writeStream.foreachBatch(raise_alerts), trigger, checkpoint)


def read_silence_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts raised so far: location_id, last_received_at and alert_at."""
    return spark.read.schema(_ALERTS_SCHEMA).parquet(f"{out}/alerts").drop("batch")


SILENT_LOCATIONS_SQL = """
WITH reports AS (SELECT DISTINCT location_id, received_at FROM responses WHERE status_code = 200),
gaps AS (SELECT *, lead(received_at) OVER (PARTITION BY location_id ORDER BY received_at) AS following FROM reports)
SELECT location_id, received_at AS last_received_at, received_at + INTERVAL 24 HOUR AS alert_at FROM gaps
WHERE (following IS NULL OR following > received_at + INTERVAL 24 HOUR)
  AND received_at + INTERVAL 24 HOUR < (SELECT max(received_at) FROM responses)
"""
