"""The weather lake's raw zones: landing API responses and reading them back.

Three layouts, all Hive-style partitioned so that a day is one folder and readers prune
by partition:

* daily forecasts  - ``<root>/run_date=D/`` one forecast per location and day; a later
  fetch of the same day replaces the earlier one.
* current history  - ``<root>/run_date=D/`` every current observation once, keyed by
  location, day and second of the fetch; the zone only grows.
* by kind          - ``<root>/run_date=D/kind=K/`` one slot per day, kind and location.

Writers that replace data use dynamic partition overwrite, so a run replaces exactly the
days (or day and kind pairs) present in its input and leaves every other day alone.
Reruns on the same input rewrite the same rows, so they change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from lakeflat.functions import is_json_object, run_stamp
from lakeflat.operators.latest import latest_per_key

DAILY_COLUMNS = ["location_id", "run_date", "response_id", "fetched_at", "body"]
HISTORY_COLUMNS = ["location_id", "run_date", "fetch_time", "response_id", "fetched_at", "body"]
BY_KIND_COLUMNS = ["run_date", "kind", "location_id", "response_id", "fetched_at", "body"]


def landable(responses: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Responses that may land: one of ``kinds``, status exactly 200, body a JSON object."""
    cond = F.col("kind").isin(*kinds) & (F.col("status_code") == 200) & F.col("body").isNotNull()
    return responses.where(cond).where(is_json_object("body"))


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    # Copies of one response_id are identical rows, so the tie-break on response_id picks
    # one of them when they tie on everything else.
    return latest_per_key(df, keys, [F.col("fetched_at").desc(), F.col("response_id").desc()])


def daily_forecasts(responses: DataFrame) -> DataFrame:
    """The forecast to land per location and day: latest fetch, ties to the larger id."""
    rows = landable(responses, ("forecast",)).withColumn("run_date", run_stamp("fetched_at", "date"))
    return _latest(rows, ["location_id", "run_date"]).select(*DAILY_COLUMNS)


def current_history(responses: DataFrame) -> DataFrame:
    """Current observations to land, one per location, day and second of the fetch."""
    rows = landable(responses, ("current",)).select(
        "location_id",
        run_stamp("fetched_at", "date").alias("run_date"),
        run_stamp("fetched_at", "time").alias("fetch_time"),
        "response_id",
        "fetched_at",
        "body",
    )
    w_keys = ["location_id", "run_date", "fetch_time"]
    return latest_per_key(rows, w_keys, [F.col("response_id").desc()]).select(*HISTORY_COLUMNS)


def by_kind(responses: DataFrame) -> DataFrame:
    """Both kinds, one slot per day, kind and location: latest fetch, ties to the larger id."""
    rows = landable(responses, ("forecast", "current")).withColumn(
        "run_date", run_stamp("fetched_at", "date")
    )
    return _latest(rows, ["run_date", "kind", "location_id"]).select(*BY_KIND_COLUMNS)


def _write_partitions(df: DataFrame, root: str, partition_cols: list[str], mode: str) -> None:
    # Rebalance on the partition columns: adaptive execution gathers each day into few
    # tasks (few files per day) yet splits a day that is larger than the advisory size, so
    # neither small files nor one oversized task result.
    (
        df.hint("rebalance", *partition_cols)
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(root)
    )


def land_daily_forecasts(responses: DataFrame, root: str) -> None:
    """Land one forecast per location and day under ``root``, partitioned by ``run_date``.

    Every day present in the input is replaced as a whole, so the input must hold all of a
    day's fetches (for example all responses fetched that day); other days are kept.
    """
    _write_partitions(daily_forecasts(responses), root, ["run_date"], "overwrite")


def land_by_kind(responses: DataFrame, root: str) -> None:
    """Land both kinds under ``root``, partitioned by ``run_date`` then ``kind``.

    Each (day, kind) present in the input is replaced; others keep their content.
    """
    _write_partitions(by_kind(responses), root, ["run_date", "kind"], "overwrite")


_SLOT = ["location_id", "run_date", "fetch_time"]


def land_current_history(spark: SparkSession, responses: DataFrame, root: str) -> None:
    """Append current observations under ``root`` (by ``run_date``); the zone only grows.

    A candidate is skipped when its slot already holds a response with an id at least as
    large, so landing the same or overlapping input again adds nothing. Only the days the
    batch can touch are read for that check: their list (bounded by the calendar, taken
    from ``fetched_at`` alone without parsing bodies) becomes a partition filter. If a
    larger response for a landed slot arrives later, it is appended beside the landed row,
    which is never rewritten; ``read_history`` resolves each slot to its largest response.
    """
    batch = current_history(responses)
    existing = read_zone(spark, root, HISTORY_SCHEMA)
    if existing is not None:
        candidates = responses.where((F.col("kind") == "current") & (F.col("status_code") == 200))
        days = [r[0] for r in candidates.select(run_stamp("fetched_at", "date")).distinct().collect()]
        landed = (
            existing.where(F.col("run_date").isin(days))
            .groupBy(*_SLOT)
            .agg(F.max("response_id").alias("_landed_id"))
        )
        batch = (
            batch.join(landed, _SLOT, "left")
            .where(F.col("_landed_id").isNull() | (F.col("response_id") > F.col("_landed_id")))
            .select(*HISTORY_COLUMNS)
        )
    _write_partitions(batch, root, ["run_date"], "append")


def newest_of_slots(history: DataFrame) -> DataFrame:
    """One row for each slot of the history, its largest response."""
    return latest_per_key(history, _SLOT, [F.col("response_id").desc()]).select(*HISTORY_COLUMNS)


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    """The current-observation history: one row per slot, its largest response."""
    zone = read_zone(spark, root, HISTORY_SCHEMA)
    if zone is None:
        return None
    return newest_of_slots(zone)


DAILY_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
        T.StructField("run_date", T.DateType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("fetch_time", T.StringType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
        T.StructField("run_date", T.DateType()),
    ]
)

BY_KIND_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
        T.StructField("run_date", T.DateType()),
        T.StructField("kind", T.StringType()),
    ]
)


def read_zone(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """Read a partitioned zone with its declared schema; None when nothing was landed yet."""
    try:
        return spark.read.schema(schema).option("basePath", root).parquet(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def read_snapshot(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """One day of the daily forecast zone; only that day's partition is listed and read.

    The filter on the partition column is resolved at planning time, so Spark lists and
    reads the one folder (``PartitionFilters`` in the plan). A day with nothing landed
    gives an empty result.
    """
    zone = read_zone(spark, root, DAILY_SCHEMA)
    if zone is None:
        return spark.createDataFrame([], DAILY_SCHEMA).select(*DAILY_COLUMNS)
    day = F.lit(run_date).cast("date")
    return zone.where(F.col("run_date") == day).select(*DAILY_COLUMNS)


# Reference SQL (DuckDB) for what each zone holds after landing all of ``responses``.
_LANDABLE_SQL = "status_code = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'"

LAND_DAILY_FORECASTS_SQL = f"""
SELECT location_id, run_date, response_id, fetched_at, body FROM (
  SELECT DISTINCT location_id, CAST(fetched_at AS DATE) AS run_date, response_id, fetched_at, body
  FROM responses WHERE kind = 'forecast' AND {_LANDABLE_SQL}
) QUALIFY row_number() OVER (PARTITION BY location_id, run_date ORDER BY fetched_at DESC, response_id DESC) = 1
"""

LAND_CURRENT_HISTORY_SQL = f"""
SELECT location_id, run_date, fetch_time, response_id, fetched_at, body FROM (
  SELECT DISTINCT location_id, CAST(fetched_at AS DATE) AS run_date, strftime(fetched_at, '%H_%M_%S') AS fetch_time,
         response_id, fetched_at, body
  FROM responses WHERE kind = 'current' AND {_LANDABLE_SQL}
) QUALIFY row_number() OVER (PARTITION BY location_id, run_date, fetch_time ORDER BY response_id DESC) = 1
"""

LAND_BY_KIND_SQL = f"""
SELECT run_date, kind, location_id, response_id, fetched_at, body FROM (
  SELECT DISTINCT CAST(fetched_at AS DATE) AS run_date, kind, location_id, response_id, fetched_at, body
  FROM responses WHERE kind IN ('forecast', 'current') AND {_LANDABLE_SQL}
) QUALIFY row_number() OVER (PARTITION BY run_date, kind, location_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""
