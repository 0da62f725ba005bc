"""Candy colour tallies: totals per state and colour, and each colour's share of its state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.functions import safe_ratio


def color_totals(color_counts: DataFrame, state: str | None = None) -> DataFrame:
    """Total candies per state and colour, optionally for one state, largest first."""
    df = color_counts if state is None else color_counts.where(F.col("state") == state)
    totals = df.groupBy("state", "color").agg(F.sum("count").cast("long").alias("total"))
    return totals.orderBy(F.col("total").desc_nulls_last(), F.col("state").asc(), F.col("color").asc())


def color_share_by_state(color_counts: DataFrame) -> DataFrame:
    """Each colour's share of the candies counted in its state.

    State totals come from a second aggregate of the (state, colour) totals and are joined
    back, so no window holds a whole state in one task.
    """
    totals = color_counts.groupBy("state", "color").agg(F.sum("count").cast("long").alias("total"))
    states = totals.groupBy("state").agg(F.sum("total").alias("_state_total"))
    return totals.join(states, "state").select(
        "state", "color", "total", safe_ratio("total", "_state_total").alias("share")
    )


COLOR_TOTALS_SQL = """
SELECT state, color, CAST(sum(count) AS BIGINT) AS total FROM color_counts GROUP BY state, color
"""

COLOR_SHARE_BY_STATE_SQL = """
WITH t AS (SELECT state, color, CAST(sum(count) AS BIGINT) AS total FROM color_counts GROUP BY state, color)
SELECT state, color, total, CAST(total AS DOUBLE) / NULLIF(sum(total) OVER (PARTITION BY state), 0) AS share FROM t
"""
