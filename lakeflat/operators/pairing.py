"""Pairing rows: unique row ids and positional zips of two projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row_id(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique, non-null 64-bit id to every row.

    The id is unique but neither consecutive nor stable across runs: it encodes the
    partition and the row's place in it, so it needs no shuffle or driver round trip.
    """
    return df.withColumn(name, F.monotonically_increasing_id())


def zip_by_position(left: DataFrame, right: DataFrame, keys: list[str], pos: str = "pos") -> DataFrame:
    """Pair the n-th element of ``left`` with the n-th of ``right`` within each key.

    Both sides carry an explicit position (from ``posexplode``), so the pairing is an
    equi-join on ``keys + [pos]`` and cannot mix documents or depend on partitioning,
    unlike pairing by generated row ids.
    """
    return left.join(right, [*keys, pos], "inner")
