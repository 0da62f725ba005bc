"""Intermediate tables in the shared folder, and small helpers that several operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflat.session import scratch_path

#: Has Spark delete shuffle files as soon as the query that wrote them is over.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from replicated storage: a lost executor costs them nothing, and
    the work before this point is not repeated for each use. Its shuffle files go at once, which
    keeps the disk that a job of several steps needs to that of its largest step.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Have joins deal out ``df`` by key, for tables that grow with the corpus.

    Spark judges a table by the size of its compressed files. Columns of ids shrink so much in them that it
    would take millions of rows for a small table and copy them to every executor through the driver.
    """
    return df.hint("merge")


def text_or_empty(column: str | Column = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(column: Column) -> Column:
    """Lower-case A-Z only, leaving every other character alone."""
    return F.translate(column, UPPER, LOWER)
