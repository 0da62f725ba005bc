"""Validation reports over the film exports: id conflicts, credit coverage, JSON cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.functions import json_array_size
from lakeflat.plans.films import MOVIE_COLUMNS

AUDITED = {
    "movies": ["genres", "keywords", "production_companies", "production_countries"],
    "credits": ["cast", "crew"],
}


def movie_id_conflicts(movies: DataFrame) -> DataFrame:
    """Film ids occurring in more than one row, with their row count and distinct versions.

    One aggregate over whole rows (nulls equal to nulls) gives each version's count; a
    second, per id, adds them up. Both combine map-side before shuffling.
    """
    versions = movies.groupBy(*MOVIE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = versions.groupBy("id").agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
    return per_id.where(F.col("n_rows") > 1)


def credits_coverage(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """One row: film ids with and without credits, orphan credit ids and repeated credit rows.

    Distinct ids from both sides meet in one full outer join; every count is then a single
    aggregate over the joined ids.
    """
    films = movies.select(F.col("id").alias("key")).distinct().withColumn("_film", F.lit(True))
    rows = credits.groupBy(F.col("movie_id").alias("key")).agg(F.count(F.lit(1)).alias("_rows"))
    both = films.join(rows, "key", "full_outer")
    return both.agg(
        F.count("_film").alias("n_film_ids"),
        F.count(F.when(F.col("_film") & F.col("_rows").isNotNull(), 1)).alias("n_with_credits"),
        F.count(F.when(F.col("_film") & F.col("_rows").isNull(), 1)).alias("n_without_credits"),
        F.count(F.when(F.col("_film").isNull() & F.col("key").isNotNull(), 1)).alias("n_orphan_ids"),
        (F.coalesce(F.sum("_rows"), F.lit(0)) - F.count(F.when(F.col("key").isNotNull(), F.col("_rows")))).alias(
            "n_repeated_credit_rows"
        ),
    )


def _audit_table(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    aggs = []
    for c in columns:
        n = json_array_size(c)
        aggs += [
            F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__null"),
            F.count(F.when(F.col(c).isNotNull() & n.isNull(), 1)).alias(f"{c}__malformed"),
            F.count(F.when(n == 0, 1)).alias(f"{c}__empty"),
            F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(f"{c}__elements"),
        ]
    wide = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"{c}__null").alias("n_null"),
                    F.col(f"{c}__malformed").alias("n_malformed"),
                    F.col(f"{c}__empty").alias("n_empty"),
                    F.col(f"{c}__elements").alias("n_elements"),
                )
                for c in columns
            ]
        )
    )
    return wide.select(F.lit(table).alias("table_name"), "n_rows", stacked.alias("a")).select(
        "table_name", "a.column_name", "n_rows", "a.n_null", "a.n_malformed", "a.n_empty", "a.n_elements"
    )


def json_cell_audit(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Null, malformed and empty JSON-array cells and element totals, per audited column.

    Each table is scanned once: all its audited columns are measured in one aggregate.
    """
    parts = [_audit_table(movies, "movies", AUDITED["movies"]), _audit_table(credits, "credits", AUDITED["credits"])]
    return reduce(DataFrame.unionByName, parts)


MOVIE_ID_CONFLICTS_SQL = """
SELECT id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions FROM (
  SELECT id, count(*) AS n FROM movies
  GROUP BY id, title, original_title, original_language, budget, revenue, release_date, runtime, status,
           popularity, vote_average, vote_count, genres, keywords, production_companies,
           production_countries, overview, tagline, homepage
) GROUP BY id HAVING sum(n) > 1
"""

CREDITS_COVERAGE_SQL = """
SELECT (SELECT count(DISTINCT id) FROM movies) AS n_film_ids,
       (SELECT count(DISTINCT id) FROM movies WHERE id IN (SELECT movie_id FROM credits)) AS n_with_credits,
       (SELECT count(DISTINCT id) FROM movies WHERE id NOT IN (SELECT movie_id FROM credits WHERE movie_id IS NOT NULL))
         AS n_without_credits,
       (SELECT count(DISTINCT movie_id) FROM credits WHERE movie_id NOT IN (SELECT id FROM movies WHERE id IS NOT NULL))
         AS n_orphan_ids,
       (SELECT count(*) - count(DISTINCT movie_id) FROM credits) AS n_repeated_credit_rows
"""


def _audit_sql(table: str, column: str) -> str:
    q = f'"{column}"'
    n = f"CASE WHEN json_valid({q}) AND json_type({q}) = 'ARRAY' THEN try(json_array_length({q})) END"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {q} IS NULL) AS n_null,
       count(*) FILTER (WHERE {q} IS NOT NULL AND ({n}) IS NULL) AS n_malformed,
       count(*) FILTER (WHERE ({n}) = 0) AS n_empty,
       CAST(coalesce(sum({n}), 0) AS BIGINT) AS n_elements
FROM {table}"""


JSON_CELL_AUDIT_SQL = " UNION ALL ".join(_audit_sql(t, c) for t, cols in AUDITED.items() for c in cols)
