"""Estimated revenue of films for which the export has none."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflat.functions import year_of

#: Where a film lacks one of these, the usual value stands in.
USUAL = {"runtime": 100.0, "vote_average": 6.0, "year": 2000.0}
#: Amounts and counts, which act by their order of magnitude; 0 and less mean unknown.
MAGNITUDES = ("budget", "vote_count", "popularity")
#: Natural logarithms of the smallest and largest estimate.
RANGE = (0.0, 30.0)


def _films(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """One row per film id: its known revenue (else null) and numbers that may explain it."""
    finite = lambda c: F.when(F.abs(F.col(c).cast("double")) < 1e15, F.col(c).cast("double"))
    usable = {c: finite(c) for c in (*MAGNITUDES, "runtime", "vote_average")}
    largest = [F.max(value).alias(c) for c, value in usable.items()]
    films = movies.groupBy("id").agg(
        F.max(F.when(F.col("revenue") > 0, F.col("revenue"))).alias("revenue"), *largest, F.max(year_of("release_date")).alias("year"),
        F.max(F.when(F.lower("original_language") == "en", 1.0).otherwise(0.0)).alias("english"),
    )
    cast = credits.groupBy("movie_id").agg(F.max(F.char_length("cast")).alias("cast_size"))
    return films.join(cast, F.col("id") == F.col("movie_id"), "left").drop("movie_id")


def _features() -> dict[str, Column]:
    known = lambda c: F.coalesce(F.col(c) > 0, F.lit(False))
    columns = {f"{c}_size": F.when(known(c), F.log1p(c)).otherwise(0.0) for c in (*MAGNITUDES, "cast_size")}
    columns |= {f"{c}_known": known(c).cast("double") for c in MAGNITUDES}
    return columns | {f"{c}_used": F.coalesce(F.col(c).cast("double"), F.lit(usual)) for c, usual in USUAL.items()}


def estimate_missing_revenue(movies: DataFrame, credits: DataFrame, fold: int = 5) -> DataFrame:
    """Revenue of every film without one, and of held-out films to measure the estimate on.

    Films whose id is a multiple of ``fold`` are held out: their revenue is not learnt from. The
    logarithm of revenue is fitted as a linear function of what else is known of a film, in one pass
    over the films that gathers sums only. Without any film to learn from the estimate is 1.
    """
    films = _films(movies, credits).withColumns(_features()).withColumn("held_out", F.col("revenue").isNotNull() & (F.col("id") % fold == 0))
    films = VectorAssembler(inputCols=[*_features(), "english"], outputCol="features").transform(films)
    train = films.where(F.col("revenue").isNotNull() & ~F.col("held_out")).select("features", F.log("revenue").alias("label"))
    wanted = films.where(F.col("revenue").isNull() | F.col("held_out"))
    if train.isEmpty():
        return wanted.select("id", "held_out", F.lit(1.0).alias("predicted_revenue"))
    model = LinearRegression(solver="normal", regParam=0.01).fit(train)
    low, high = map(F.lit, RANGE)
    return model.transform(wanted).select("id", "held_out", F.exp(F.greatest(low, F.least(high, "prediction"))).alias("predicted_revenue"))
