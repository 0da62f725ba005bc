"""Runnable film catalogue jobs: each takes a session and the folder holding the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflat.operators.graph import shortest_hops
from lakeflat.operators.influence import shared_group_influence
from lakeflat.operators import teams
from lakeflat.operators.pairs import shared_group_pairs
from lakeflat.plans import candy, catalog_audit, film_profiles, films, revenue_estimates, title_matches
from lakeflat.plans import revenue_cube as cube
from lakeflat.plans import similar_films as similarity
from lakeflat.session import scratch_path
from lakeflat.tables import read_table


def _movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "movies")


def _credits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "credits")


def most_credited_actor(credits: DataFrame) -> str | None:
    """The name with the most cast entries (ties to the smallest name); one value to the driver."""
    names = films.cast_names(credits, ["movie_id"]).where(F.col("name").isNotNull())
    top = names.groupBy("name").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "name").limit(1)
    row = top.first()
    return None if row is None else row["name"]


def films_by_budget(spark: SparkSession, root: str) -> DataFrame:
    """All films from largest to smallest budget."""
    return films.films_by_budget(_movies(spark, root))


def films_by_budget_until(spark: SparkSession, root: str, cutoff: str = "2012-12-31") -> DataFrame:
    """Films released on or before ``cutoff``, largest budget first."""
    return films.films_by_budget_until(_movies(spark, root), cutoff)


def top_languages(spark: SparkSession, root: str) -> DataFrame:
    """Top languages by total revenue among high-grossing films."""
    return films.top_languages(_movies(spark, root))


def budget_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Total budget per production country, budgets split among a film's countries."""
    return films.budget_by_country(_movies(spark, root))


def yearly_roi(spark: SparkSession, root: str) -> DataFrame:
    """Per release year: films, revenue, budget and their ratio."""
    return films.yearly_roi(_movies(spark, root))


def films_with_credits(spark: SparkSession, root: str) -> DataFrame:
    """Every film joined to its credits rows."""
    return films.films_with_credits(_movies(spark, root), _credits(spark, root))


def monthly_release_average(spark: SparkSession, root: str) -> DataFrame:
    """Average releases per calendar month."""
    return films.monthly_release_average(_movies(spark, root))


def popular_since(spark: SparkSession, root: str) -> DataFrame:
    """Films released from 2013 on, most popular first."""
    return films.popular_since(_movies(spark, root))


def popular_per_year(spark: SparkSession, root: str) -> DataFrame:
    """The five most popular films of each year from 2013 on."""
    return films.popular_per_year(_movies(spark, root))


def genre_roi_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per genre and year: films, revenue, budget and their ratio."""
    return films.genre_roi_by_year(_movies(spark, root))


def company_revenue_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per production company: films, budget and revenue."""
    return films.company_revenue_totals(_movies(spark, root))


def production_companies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct production company names."""
    return films.production_companies(_movies(spark, root))


def person_career_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per actor: distinct films and first and last release year."""
    return films.person_career_stats(_movies(spark, root), _credits(spark, root))


def actor_averages(spark: SparkSession, root: str, actor: str | None = None) -> DataFrame:
    """Mean popularity and vote of films whose cast mentions ``actor`` (default: the most
    credited actor)."""
    credits = _credits(spark, root)
    name = actor if actor is not None else most_credited_actor(credits)
    return films.actor_averages(_movies(spark, root), credits, name or "")


def prolific_actors(spark: SparkSession, root: str) -> DataFrame:
    """Cast entries per actor, most credited first."""
    return films.prolific_actors(_movies(spark, root), _credits(spark, root))


def top_genres_per_month(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent genres of each release month."""
    return films.top_genres_per_month(_movies(spark, root))


def top_directors(spark: SparkSession, root: str) -> DataFrame:
    """Directors in the top five by mean revenue or mean popularity."""
    return films.top_directors(_movies(spark, root), _credits(spark, root))


def director_career_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per director: distinct films, first and last release year, mean revenue."""
    return films.director_career_stats(_movies(spark, root), _credits(spark, root))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of genres that share films."""
    return films.genre_cooccurrence(_movies(spark, root))


def top_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keywords by the number of distinct titles carrying them."""
    return films.top_keywords(_movies(spark, root))


def approx_top_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The hundred keywords carried by the most distinct titles."""
    return films.approx_top_keywords(_movies(spark, root))


def keyword_trends_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Distinct films per keyword and release year."""
    return films.keyword_trends_by_year(_movies(spark, root))


def top_films_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-grossing films of each genre."""
    return films.top_films_per_genre(_movies(spark, root))


def crew_job_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per crew job: entries, people and films."""
    return films.crew_job_counts(_credits(spark, root))


def approx_distinct_actors_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct actors per release year."""
    return films.approx_distinct_actors_per_year(_movies(spark, root), _credits(spark, root))


def director_actor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Director and actor pairs sharing at least two films."""
    return films.director_actor_pairs(_movies(spark, root), _credits(spark, root))


def actor_costar_pairs(spark: SparkSession, root: str, min_shared: int = 3) -> DataFrame:
    """Pairs of actors credited together in at least ``min_shared`` films."""
    members = films.cast_names(_credits(spark, root), ["movie_id"])
    pairs = shared_group_pairs(members, min_shared, node="name", group="movie_id")
    return pairs.select(
        F.col("a").alias("actor_a"), F.col("b").alias("actor_b"), F.col("n_shared").alias("n_films")
    )


def actor_separation(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Degrees of separation from ``source`` (default: the most credited actor) in the graph
    of actors who shared a cast row."""
    credits = _credits(spark, root).withColumn("_row", F.monotonically_increasing_id())
    name = source if source is not None else most_credited_actor(credits)
    members = films.cast_names(credits, ["_row"])
    hops = shortest_hops(members, name or "", node="name", group="_row")
    return hops.select(F.col("name").alias("actor"), "hops")


def movie_id_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Film ids that occur more than once, and how many versions they have."""
    return catalog_audit.movie_id_conflicts(_movies(spark, root))


def credits_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many films have credits, how many lack them, and orphan credit rows."""
    return catalog_audit.credits_coverage(_movies(spark, root), _credits(spark, root))


def json_cell_audit(spark: SparkSession, root: str) -> DataFrame:
    """Null, malformed and empty JSON-array cells and element counts per column."""
    return catalog_audit.json_cell_audit(_movies(spark, root), _credits(spark, root))


def color_totals(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Total candies per state and colour, largest first."""
    return candy.color_totals(read_table(spark, root, "color_counts"), state)


def color_share_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Each colour's share of its state's candies."""
    return candy.color_share_by_state(read_table(spark, root, "color_counts"))


def curate_film_catalogue(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Publish one clean row per film as Parquet, and return what was written."""
    out_root = out_root or scratch_path(spark, "film_catalogue")
    film_profiles.curate_film_catalogue(_movies(spark, root), _credits(spark, root)).write.mode("overwrite").parquet(out_root)
    return spark.read.parquet(out_root)


def keyword_genre_affinity(spark: SparkSession, root: str) -> DataFrame:
    """Keywords over-represented in each genre."""
    return film_profiles.keyword_genre_affinity(_movies(spark, root))


def similar_films(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` films most like each film by their keywords."""
    return similarity.similar_films(_movies(spark, root), int(n))


def estimate_missing_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Estimated revenue of the films for which the export has none."""
    return revenue_estimates.estimate_missing_revenue(_movies(spark, root), _credits(spark, root))


def revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Film counts and revenue by year, language and genre, with all subtotals."""
    return cube.revenue_cube(_movies(spark, root), _credits(spark, root))


def film_title_matches(spark: SparkSession, root: str) -> DataFrame:
    """Films that probably stand in the catalogue twice, under equal or slightly different titles."""
    return title_matches.film_title_matches(_movies(spark, root))


def actor_influence(spark: SparkSession, root: str) -> DataFrame:
    """Standing of every actor in the network of shared casts."""
    casts = films.cast_names(_credits(spark, root), ["movie_id"]).withColumnRenamed("name", "actor")
    return shared_group_influence(casts, "actor", "movie_id")


def recurring_teams(spark: SparkSession, root: str, min_films: int = 2) -> DataFrame:
    """Groups of three or more people who made at least ``min_films`` films together, in any role."""
    credits = _credits(spark, root)
    people = films.cast_names(credits, ["movie_id"]).unionByName(films.crew_names(credits, ["movie_id"]))
    return teams.recurring_teams(people, "name", "movie_id", min_groups=min_films).withColumnRenamed("n_groups", "n_films")
