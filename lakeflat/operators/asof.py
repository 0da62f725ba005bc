"""As-of joins: the latest of earlier rows for each row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def greatest_before(rows: DataFrame, facts: DataFrame, keys: Sequence[str], time: str, value: Column, out: str) -> DataFrame:
    """Add to each of ``rows`` the greatest ``value`` of ``facts`` with the same keys and a time no later.

    Both tables have the columns ``keys`` and ``time``; ``value`` is an expression over ``facts``, and null
    where no fact is early enough. Each row meets only the facts of its own key and day, and the
    greatest value of all days before, so no pairs are formed and a hot key spreads over its days.
    """
    day, fact = F.to_date(time).alias("_day"), value.alias("_fact")
    known = facts.select(*keys, F.col(time), fact, day)
    days = known.groupBy(*keys, "_day").agg(F.max("_fact").alias("_of_day"))
    columns = [F.col(c) for c in rows.columns]
    kind = known.schema["_fact"].dataType
    both = rows.select(*keys, F.col(time), F.lit(None).cast(kind).alias("_fact"), day, F.struct(*columns).alias("_row")).unionByName(
        known.withColumn("_row", F.lit(None)), allowMissingColumns=True
    )
    so_far = Window.partitionBy(*keys, "_day").orderBy(time)  # rows of one time are peers, so they see each other
    within = both.select(*keys, "_day", "_row", F.max("_fact").over(so_far).alias("_within")).where(F.col("_row").isNotNull())

    # One row for each key and day, whatever the number of rows.
    dates = within.select(*keys, "_day").distinct().unionByName(days.select(*keys, "_day")).distinct().join(days, [*keys, "_day"], "left")
    earlier = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = dates.select(*keys, "_day", F.max("_of_day").over(earlier).alias("_before"))
    return within.join(before, [*keys, "_day"], "left").select("_row.*", F.greatest("_within", "_before").alias(out))
