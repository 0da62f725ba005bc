"""A latest-conditions table kept up to date by merging batches of observations.

The table is stored as Parquet partitioned by ``version``; each merge reads the newest
version, merges one batch into it and writes the result as the next version. A version is
only visible once its write has committed, so a stop mid-merge leaves the previous state
intact. Merging is idempotent and order-independent (see ``observations.merge_latest``), so a
restart simply merges its batches again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeflat.plans.observations import LATEST_COLUMNS, latest_conditions, merge_latest
from lakeflat.sources.lake import read_zone

STATE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("response_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("celsius", T.DoubleType()),
        T.StructField("description", T.StringType()),
        T.StructField("version", T.StringType()),
    ]
)


def _versions(spark: SparkSession, table_root: str) -> tuple[DataFrame | None, list[str]]:
    table = read_zone(spark, table_root, STATE_SCHEMA)
    if table is None:
        return None, []
    # One row per location and version: small enough to list the versions.
    versions = sorted(r[0] for r in table.select("version").distinct().collect())
    return table, versions


def current_state(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The newest committed version of the table, or None before the first merge."""
    table, versions = _versions(spark, table_root)
    if not versions:
        return None
    return table.where(F.col("version") == versions[-1]).select(*LATEST_COLUMNS)


def merge_batch(spark: SparkSession, batch: DataFrame, table_root: str) -> None:
    """Merge one batch of responses into the table as its next version.

    Every batch is merged, whatever was merged before it; a batch that comes again changes nothing.
    """
    table, versions = _versions(spark, table_root)
    state = table.where(F.col("version") == versions[-1]).select(*LATEST_COLUMNS) if versions else None
    merged = merge_latest(state, latest_conditions(batch))
    number = int(versions[-1].removeprefix("v")) + 1 if versions else 1
    (
        merged.withColumn("version", F.lit(f"v{number:09d}"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version")
        .parquet(table_root)
    )


def upsert_in_arrival_order(
    spark: SparkSession, responses: DataFrame, table_root: str, unit: str = "month"
) -> DataFrame:
    """Merge ``responses`` into the table batch by batch in ``received_at`` order.

    Batches are the ``unit`` periods of ``received_at``: only their starts reach the driver, and each
    batch reads just its own range of times. A later call merges whatever it is given, also for
    periods that earlier calls have seen.
    """
    start = F.date_trunc(unit, "received_at").cast("timestamp_ntz").cast("string")
    keys = sorted(r[0] for r in responses.select(start).distinct().collect() if r[0] is not None)
    for key in keys:
        first = F.lit(key).cast("timestamp_ntz")
        after = F.timestamp_add(unit.upper(), F.lit(1), first)
        merge_batch(spark, responses.where((F.col("received_at") >= first) & (F.col("received_at") < after)), table_root)
    state = current_state(spark, table_root)
    if state is None:
        return spark.createDataFrame([], STATE_SCHEMA).select(*LATEST_COLUMNS)
    return state
