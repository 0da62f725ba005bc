"""Revenue by year, language and genre, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.plans.film_profiles import CURATE_FILM_CATALOGUE_SQL, curate_film_catalogue


def revenue_cube(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Film counts and revenue for each combination of release year, language and genre, and all subtotals.

    ``by_year``, ``by_language`` and ``by_genre`` say which dimensions a row is split by, which tells a subtotal
    from films without a year, language or genre. A film counts once in each of its genres, so rows that are not
    split by genre are counted from the films themselves.
    """
    films = curate_film_catalogue(movies, credits.limit(0)).select(
        F.year("release_date").alias("year"), F.col("original_language").alias("language"), "revenue", "genres"
    )
    sums = [F.count("*").alias("n_films"), F.sum("revenue").alias("tot_revenue")]
    split = lambda name: (F.grouping(name) == 0).alias(f"by_{name}")
    in_all = films.cube("year", "language").agg(split("year"), split("language"), *sums).withColumns({"by_genre": F.lit(False), "genre": F.lit(None).cast("string")})
    year, language, genre = map(F.col, ("year", "language", "genre"))
    by_genre = films.withColumn("genre", F.explode_outer("genres")).groupingSets(
        [(year, language, genre), (year, genre), (language, genre), (genre,)], year, language, genre
    ).agg(split("year"), split("language"), split("genre"), *sums)
    return in_all.unionByName(by_genre).select("by_year", "by_language", "by_genre", "year", "language", "genre", "n_films", "tot_revenue")


REVENUE_CUBE_SQL = f"""
WITH films AS (SELECT year(release_date) AS year, original_language AS language, revenue, genres FROM ({CURATE_FILM_CATALOGUE_SQL})),
genres AS (SELECT year, language, revenue, unnest(CASE WHEN len(genres) = 0 THEN [NULL] ELSE genres END) AS genre FROM films)
SELECT grouping(year) = 0 AS by_year, grouping(language) = 0 AS by_language, false AS by_genre, year, language, NULL AS genre,
       count(*) AS n_films, CAST(sum(revenue) AS BIGINT) AS tot_revenue
FROM films GROUP BY CUBE (year, language)
UNION ALL
SELECT grouping(year) = 0, grouping(language) = 0, true, year, language, genre, count(*), CAST(sum(revenue) AS BIGINT)
FROM genres GROUP BY GROUPING SETS ((year, language, genre), (year, genre), (language, genre), (genre))
"""
