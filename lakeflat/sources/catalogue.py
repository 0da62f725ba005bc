"""The published film catalogue, brought up to date export by export.

Every refresh writes a whole new catalogue into a folder of its own, ``films/run=R``, and the films that
differ into ``changes/run=R``. It takes effect with one row in ``published``, which names the run. Readers
thus see the old catalogue or the new one, and a refresh that was stopped leaves nothing but files that
nobody reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeflat.plans.film_profiles import curate_film_catalogue
from lakeflat.sources.lake import read_zone

PUBLISHED = T.StructType([T.StructField("version", T.LongType()), T.StructField("run", T.StringType())])


def _newest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Number and run of the published catalogue; 0 and None before the first."""
    published = read_zone(spark, f"{root}/published", PUBLISHED)
    row = None if published is None else published.orderBy(F.col("version").desc(), "run").first()
    return (0, None) if row is None else (row["version"], row["run"])


def read_catalogue(spark: SparkSession, root: str) -> DataFrame | None:
    """The published catalogue, or None before the first refresh."""
    run = _newest(spark, root)[1]
    return None if run is None else spark.read.parquet(f"{root}/films/run={run}")


def catalogue_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Films that differ between two catalogues with the same columns and one row per id.

    ``change`` is 'added', 'removed' or 'changed'; ``changed_columns`` names the columns that differ in a
    changed film, in the catalogue's order. Null equals null.
    """
    columns = [c for c in new.columns if c != "id"]
    before = old.select(F.col("id").alias("old_id"), F.struct(*columns).alias("before"))
    after = new.select(F.col("id").alias("new_id"), F.struct(*columns).alias("after"))
    both = before.join(after, F.col("old_id").eqNullSafe(F.col("new_id")), "full")

    def differing(column: str) -> Column:
        return F.when(~F.col(f"before.{column}").eqNullSafe(F.col(f"after.{column}")), column)

    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    names = F.when(change == "changed", F.array_compact(F.array(*map(differing, columns)))).otherwise(F.array().cast("array<string>"))
    found = both.select(F.coalesce("old_id", "new_id").alias("id"), change.alias("change"), names.alias("changed_columns"))
    return found.where("change <> 'changed' OR size(changed_columns) > 0")


def refresh_film_catalogue(spark: SparkSession, movies: DataFrame, credits: DataFrame, root: str) -> DataFrame:
    """Publish the catalogue of a new export under ``root`` and return how it differs from the one before.

    All films of the first export are 'added'. An export that changes nothing publishes nothing.
    """
    version, last = _newest(spark, root)
    run = uuid.uuid4().hex
    films, changes = f"{root}/films/run={run}", f"{root}/changes/run={run}"
    curate_film_catalogue(movies, credits).write.parquet(films)
    new = spark.read.parquet(films)
    old = new.limit(0) if last is None else spark.read.parquet(f"{root}/films/run={last}")
    catalogue_changes(old, new).write.parquet(changes)
    report = spark.read.parquet(changes)
    if last is None or not report.isEmpty():
        spark.createDataFrame([(version + 1, run)], PUBLISHED).coalesce(1).write.mode("append").parquet(f"{root}/published")
    return report
