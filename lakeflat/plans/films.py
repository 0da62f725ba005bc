"""Film catalogue analyses over the movie and credit exports.

Both exports hold JSON arrays as text (genres, keywords, companies, countries, cast, crew).
Cells are parsed with narrow schemas; null, empty, malformed or cut-off cells give no
entries. Release dates count only as valid ``yyyy-MM-dd`` calendar dates.

Every input row counts, repeats included, unless a result says otherwise. Joins of movies
and credits are written so that the side being exploded is reduced first (only the ids and
names needed), and aggregates over hot names (actors in several percent of all films) are
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeflat.functions import contains_text, iso_date, month_of, parse_json_array, safe_ratio, year_of
from lakeflat.operators.ranking import top_k, top_n_per_group, value_ranks
from lakeflat.schemas import COMPANY_ENTRIES, COUNTRY_ENTRIES, CREW_ENTRIES, NAMED_ENTRIES
from lakeflat.session import checkpoint_root

MOVIE_COLUMNS = [
    "id", "title", "original_title", "original_language", "budget", "revenue", "release_date",
    "runtime", "status", "popularity", "vote_average", "vote_count", "genres", "keywords",
    "production_companies", "production_countries", "overview", "tagline", "homepage",
]


def _entries(df: DataFrame, column: str, schema: T.ArrayType, keep: list, alias: str = "e") -> DataFrame:
    """One row per element of a JSON-array cell, with ``keep`` columns."""
    return df.select(*keep, F.explode(parse_json_array(column, schema)).alias(alias))


def _budget_order() -> list:
    return [F.col("budget").desc_nulls_last(), F.col("id").asc()]


def films_by_budget(movies: DataFrame) -> DataFrame:
    """All films from the largest budget down (64-bit order, null budgets last, then id)."""
    return movies.select("id", "budget", "original_title").orderBy(*_budget_order())


def films_by_budget_until(movies: DataFrame, cutoff: str = "2012-12-31") -> DataFrame:
    """Films released on or before ``cutoff`` (inclusive), largest budget first.

    Rows without a valid release date are dropped. The text prefilter ``release_date <=
    'cutoff'`` is implied by the date test for valid dates and reaches the Parquet scan.
    """
    dated = movies.where(F.col("release_date") <= F.lit(cutoff)).select(
        "id", "budget", "original_title", iso_date("release_date").alias("release_date")
    )
    return dated.where(F.col("release_date") <= F.lit(cutoff).cast("date")).orderBy(*_budget_order())


def top_languages(movies: DataFrame, min_revenue: int = 100_000_000, k: int = 5) -> DataFrame:
    """The ``k`` original languages with the largest total revenue among films grossing over
    ``min_revenue`` (strictly). Languages are grouped as stored; null is its own group."""
    grouped = (
        movies.where(F.col("revenue") > min_revenue)
        .groupBy("original_language")
        .agg(
            F.count("original_title").alias("nb_movies"),
            F.sum("revenue").alias("tot_revenue"),
            F.avg("revenue").alias("avg_revenue"),
        )
    )
    order = [F.col("tot_revenue").desc_nulls_last(), F.col("original_language").asc_nulls_last()]
    return top_k(grouped, order, k)


def budget_by_country(movies: DataFrame) -> DataFrame:
    """Total budget per production country; each film's budget is split equally among its
    country entries (duplicates included). Shares are summed as decimals, so the totals do
    not depend on the order of summation."""
    parsed = movies.where(F.col("budget").isNotNull()).select(
        "budget", parse_json_array("production_countries", COUNTRY_ENTRIES).alias("c")
    )
    shares = parsed.where(F.array_size("c") >= 1).select(
        F.explode("c.iso_3166_1").alias("country"),
        (F.col("budget").cast("decimal(38,6)") / F.array_size("c")).cast("decimal(38,6)").alias("share"),
    )
    totals = shares.groupBy("country").agg(F.sum("share").cast("double").alias("total_budget"))
    return totals.orderBy(F.col("total_budget").desc(), F.col("country").asc())


def _roi_aggregates() -> list:
    return [
        F.count("original_title").alias("nb_movies"),
        F.sum("revenue").alias("tot_revenue"),
        F.sum("budget").alias("tot_budget"),
    ]


def yearly_roi(movies: DataFrame) -> DataFrame:
    """Per release year: films, total revenue, total budget and revenue over budget (a ratio
    of sums; null when the budget total is 0 or null). The null year is kept, last."""
    grouped = movies.groupBy(year_of("release_date").alias("year")).agg(*_roi_aggregates())
    return grouped.withColumn("roi", safe_ratio("tot_revenue", "tot_budget")).orderBy(
        F.col("year").desc_nulls_last()
    )


def films_with_credits(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Inner join of every film with its credits rows (repeats on either side multiply)."""
    c = credits.select("movie_id", F.col("title").alias("credits_title"), "cast", "crew")
    return movies.select(*MOVIE_COLUMNS).join(c, F.col("id") == F.col("movie_id"), "inner")


def monthly_release_average(movies: DataFrame) -> DataFrame:
    """Mean releases per calendar month over the years that have a release in that month.

    Counts per (month, year) only exist for combinations present in the data, so years
    without a release in a month do not pull its mean down. The null month is kept, first.
    """
    counted = movies.groupBy(
        month_of("release_date").alias("month_of_year"), year_of("release_date").alias("year")
    ).agg(F.count("original_title").alias("n"))
    return (
        counted.groupBy("month_of_year")
        .agg(F.avg("n").alias("avg_nb_movies"))
        .orderBy(F.col("month_of_year").asc_nulls_first())
    )


def _released_since(movies: DataFrame, min_year: int) -> DataFrame:
    # Valid dates of year >= min_year sort at or above the text of that year, so this
    # text test is implied by the year test and can be pushed to the scan.
    return movies.where(F.col("release_date") >= F.lit(f"{min_year:04d}")).withColumn(
        "year", year_of("release_date")
    ).where(F.col("year") >= min_year)


def popular_since(movies: DataFrame, min_year: int = 2013) -> DataFrame:
    """Films released from ``min_year`` on, most popular first (then by id)."""
    return _released_since(movies, min_year).select("id", "original_title", "popularity", "year").orderBy(
        F.col("popularity").desc_nulls_last(), F.col("id").asc()
    )


def popular_per_year(movies: DataFrame, min_year: int = 2013, n: int = 5) -> DataFrame:
    """The ``n`` most popular films of each release year from ``min_year`` on; ties are cut
    by id, then title."""
    rows = _released_since(movies, min_year).select("id", "original_title", "popularity", "year")
    order = [F.col("popularity").desc_nulls_last(), F.col("id").asc(), F.col("original_title").asc_nulls_last()]
    ranked = top_n_per_group(rows, ["year"], order, n, "popularity_rank")
    return ranked.orderBy(F.col("year").desc(), F.col("popularity_rank").asc())


def genre_roi_by_year(movies: DataFrame) -> DataFrame:
    """Per genre and release year: entries, total revenue, total budget and their ratio."""
    rows = _entries(movies, "genres", NAMED_ENTRIES, [year_of("release_date").alias("year"), "revenue", "budget"])
    grouped = rows.groupBy(F.col("e.name").alias("genre"), "year").agg(
        F.count(F.lit(1)).alias("nb_movies"),
        F.sum("revenue").alias("tot_revenue"),
        F.sum("budget").alias("tot_budget"),
    )
    return grouped.withColumn("roi", safe_ratio("tot_revenue", "tot_budget"))


def company_revenue_totals(movies: DataFrame) -> DataFrame:
    """Per production company name: entries and the full budget and revenue they credit."""
    rows = _entries(movies, "production_companies", COMPANY_ENTRIES, ["budget", "revenue"])
    return rows.groupBy(F.col("e.name").alias("production_company")).agg(
        F.count(F.lit(1)).alias("nb_movies"),
        F.sum("budget").alias("tot_budget"),
        F.sum("revenue").alias("tot_revenue"),
    )


def production_companies(movies: DataFrame) -> DataFrame:
    """Distinct production company names (exact text), ascending with null first."""
    rows = _entries(movies, "production_companies", COMPANY_ENTRIES, [])
    return rows.select(F.col("e.name").alias("production_company")).distinct().orderBy(
        F.col("production_company").asc_nulls_first()
    )


def cast_names(credits: DataFrame, keep: list) -> DataFrame:
    return _entries(credits, "cast", NAMED_ENTRIES, keep).select(*keep, F.col("e.name").alias("name"))


def crew_names(credits: DataFrame, keep: list) -> DataFrame:
    """The name in every crew entry, with the ``keep`` columns of its row."""
    return _entries(credits, "crew", CREW_ENTRIES, keep).select(*keep, F.col("e.name").alias("name"))


def person_career_stats(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Per actor: distinct films and the first and last release year.

    The joined rows are reduced before joining: distinct (film, actor) from the credits and
    distinct (film, year) from the movies give the same films and years as the full join.
    """
    cast = cast_names(credits, ["movie_id"]).where(F.col("name").isNotNull()).distinct()
    years = movies.select("id", year_of("release_date").alias("year")).distinct()
    joined = cast.join(years, F.col("movie_id") == F.col("id"))
    return joined.groupBy(F.col("name").alias("actor")).agg(
        F.countDistinct("id").alias("n_films"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


def director_career_stats(movies: DataFrame, credits: DataFrame, job: str = "Director") -> DataFrame:
    """Per director: distinct films, first and last release year, and mean revenue.

    A director is a crew entry whose job equals ``job`` exactly. Each film counts once per
    director (its largest revenue among repeated rows); the movies are reduced to one row
    per id before the join, so repeated ids do not multiply it.
    """
    crew = _entries(credits, "crew", CREW_ENTRIES, ["movie_id"]).where(
        (F.col("e.job") == job) & F.col("e.name").isNotNull()
    )
    people = crew.select("movie_id", F.col("e.name").alias("director")).distinct()
    per_film = movies.groupBy("id").agg(
        F.min(year_of("release_date")).alias("_first"),
        F.max(year_of("release_date")).alias("_last"),
        F.max("revenue").alias("_revenue"),
    )
    joined = people.join(per_film, F.col("movie_id") == F.col("id"))
    return joined.groupBy("director").agg(
        F.count(F.lit(1)).alias("n_films"),
        F.min("_first").alias("first_year"),
        F.max("_last").alias("last_year"),
        F.avg("_revenue").alias("avg_revenue"),
    )


def genre_cooccurrence(movies: DataFrame) -> DataFrame:
    """Pairs of genres that share films, with the number of distinct films carrying both.

    A film has a handful of genres, so the pairs are formed inside each film and then counted.
    """
    genres = _entries(movies, "genres", NAMED_ENTRIES, ["id"]).where("e.name IS NOT NULL")
    films = genres.groupBy("id").agg(F.collect_set("e.name").alias("names"))
    pairs = films.select(F.explode("names").alias("genre_a"), "names").select("genre_a", F.explode("names").alias("genre_b"))
    return pairs.where("genre_a < genre_b").groupBy("genre_a", "genre_b").agg(F.count(F.lit(1)).alias("n_films"))


def actor_averages(movies: DataFrame, credits: DataFrame, actor: str) -> DataFrame:
    """Mean popularity and vote of the joined rows whose raw cast text contains ``actor``.

    The test is a literal, case-sensitive substring match on the JSON text, so longer names
    and other fields that contain it match too. Always one row (nulls when nothing matches).
    """
    c = credits.where(contains_text("cast", actor)).select("movie_id")
    joined = _film_sums(movies, ["popularity", "vote_average"]).join(c, F.col("id") == F.col("movie_id"))
    return joined.agg(_mean_of_sums("popularity").alias("avg_popularity"), _mean_of_sums("vote_average").alias("avg_vote"))


def _film_sums(movies: DataFrame, cols: list[str]) -> DataFrame:
    """Per film id, the sum and the non-null count of each column.

    Averages over joined rows (every movie row of an id paired with every matching credit
    row) equal sums of these per-id sums over sums of per-id counts, so joining the per-id
    table keeps the join at one row per id even when an id repeats many times. Sums are decimal, so
    that their order does not matter and equal averages come out equal.
    """
    aggs = []
    for c in cols:
        aggs += [F.sum(F.col(c).cast("decimal(28,9)")).alias(f"_sum_{c}"), F.count(c).alias(f"_n_{c}")]
    return movies.groupBy("id").agg(*aggs)


def _mean_of_sums(col: str) -> Column:
    return F.try_divide(F.sum(f"_sum_{col}").cast("double"), F.sum(f"_n_{col}").cast("double"))


def prolific_actors(movies: DataFrame, credits: DataFrame) -> DataFrame:
    """Cast entries per actor name over the joined rows whose film has a title.

    Each joined row counts, so an id repeated in the movies multiplies its entries. The
    movies side is reduced to a count per id before the join.
    """
    titled = movies.where(F.col("original_title").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("m"))
    cast = cast_names(credits, ["movie_id"])
    joined = cast.join(titled, F.col("movie_id") == F.col("id"))
    return joined.groupBy(F.col("name").alias("actor")).agg(F.sum("m").alias("nb_movies")).orderBy(
        F.col("nb_movies").desc(), F.col("actor").asc()
    )


def top_genres_per_month(movies: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent genres of each release month, years pooled; ties by genre."""
    rows = _entries(
        movies.where(F.col("original_title").isNotNull()),
        "genres",
        NAMED_ENTRIES,
        [month_of("release_date").alias("month_of_year")],
    )
    counted = rows.groupBy("month_of_year", F.col("e.name").alias("genre")).agg(
        F.count(F.lit(1)).alias("nb_movies")
    )
    order = [F.col("nb_movies").desc(), F.col("genre").asc_nulls_last()]
    ranked = top_n_per_group(counted, ["month_of_year"], order, n, "genre_rank")
    return ranked.orderBy(F.col("month_of_year").asc_nulls_first(), "genre_rank")


def top_directors(movies: DataFrame, credits: DataFrame, job: str = "Director", n: int = 5) -> DataFrame:
    """People in the top ``n`` by mean revenue or by mean popularity of their films.

    Each crew entry with exactly ``job`` counts once per joined row. Ranks are competition
    ranks (ties share a rank and leave gaps; null averages rank last), computed without a
    single-task window (see ``competition_rank``).
    """
    crew = _entries(credits, "crew", CREW_ENTRIES, ["movie_id"]).where(F.col("e.job") == job)
    people = crew.select("movie_id", F.col("e.name").alias("director"))
    joined = people.join(_film_sums(movies, ["popularity", "revenue"]), F.col("movie_id") == F.col("id"))
    means = joined.groupBy("director").agg(
        _mean_of_sums("popularity").alias("avg_popularity"), _mean_of_sums("revenue").alias("avg_revenue")
    )
    # Both rankings read the means several times; a reliable checkpoint (one row per
    # person, in spark.checkpoint.dir) keeps the crew parsing and the join from rerunning.
    checkpoint_root(means.sparkSession)
    means = means.checkpoint()
    by_revenue = value_ranks(means, "avg_revenue", "revenue_rank")
    by_popularity = value_ranks(means, "avg_popularity", "popularity_rank")
    ranked = means.join(by_revenue, means["avg_revenue"].eqNullSafe(by_revenue["avg_revenue"]), "left").drop(
        by_revenue["avg_revenue"]
    )
    ranked = ranked.join(
        by_popularity, ranked["avg_popularity"].eqNullSafe(by_popularity["avg_popularity"]), "left"
    ).drop(by_popularity["avg_popularity"])
    return ranked.where((F.col("revenue_rank") <= n) | (F.col("popularity_rank") <= n)).select(
        "director", "avg_popularity", "avg_revenue", "revenue_rank", "popularity_rank"
    )


def _keyword_title_pairs(movies: DataFrame) -> DataFrame:
    rows = _entries(movies, "keywords", NAMED_ENTRIES, ["original_title"])
    return rows.select(F.col("e.name").alias("keyword"), "original_title").distinct()


def top_keywords(movies: DataFrame) -> DataFrame:
    """Keywords by the number of distinct titles carrying them (two films sharing a title
    count once; a null title is one value)."""
    counted = _keyword_title_pairs(movies).groupBy("keyword").agg(F.count(F.lit(1)).alias("nb_occurences"))
    return counted.orderBy(F.col("nb_occurences").desc(), F.col("keyword").asc())


def approx_top_keywords(movies: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` keywords carried by the most distinct titles.

    The distinct (keyword, title) pairs are formed with a map-side combined aggregate and
    counted exactly, and only the top ``k`` leave the final sort, so the reported counts
    meet any error bound.
    """
    counted = _keyword_title_pairs(movies).groupBy("keyword").agg(F.count(F.lit(1)).alias("nb_occurences"))
    return top_k(counted, [F.col("nb_occurences").desc(), F.col("keyword").asc()], k)


def keyword_trends_by_year(movies: DataFrame) -> DataFrame:
    """Distinct films carrying each keyword per release year (null year kept)."""
    rows = _entries(movies, "keywords", NAMED_ENTRIES, ["id", year_of("release_date").alias("year")])
    named = rows.where(F.col("e.name").isNotNull()).select(F.col("e.name").alias("keyword"), "year", "id")
    return named.groupBy("keyword", "year").agg(F.countDistinct("id").alias("n_films"))


def top_films_per_genre(movies: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-grossing films of each genre (ties by id, then popularity)."""
    rows = _entries(movies, "genres", NAMED_ENTRIES, ["id", "original_title", "revenue", "popularity"])
    rows = rows.select(F.col("e.name").alias("genre"), "id", "original_title", "revenue", "popularity")
    order = [F.col("revenue").desc_nulls_last(), F.col("id").asc(), F.col("popularity").desc_nulls_last()]
    ranked = top_n_per_group(rows, ["genre"], order, n, "genre_rank")
    return ranked.select("genre", "genre_rank", "id", "original_title", "revenue")


def crew_job_counts(credits: DataFrame) -> DataFrame:
    """Per crew job title: entries, distinct people and distinct films."""
    rows = _entries(credits, "crew", CREW_ENTRIES, ["movie_id"])
    return rows.groupBy(F.col("e.job").alias("job")).agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.countDistinct("e.name").alias("n_people"),
        F.countDistinct("movie_id").alias("n_films"),
    )


def approx_distinct_actors_per_year(movies: DataFrame, credits: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct actor names credited per release year.

    Each task summarises its names in a sketch of at most 2 ** ``log_size`` entries per year, and only
    sketches are shuffled. Small counts are exact; large ones are off by well under 1 percent.
    """
    years = movies.select("id", year_of("release_date").alias("year")).distinct()
    joined = cast_names(credits, ["movie_id"]).where(F.col("name").isNotNull()).join(years, F.col("movie_id") == F.col("id"))
    names = F.hll_sketch_agg("name", F.lit(log_size))
    return joined.groupBy("year").agg(F.hll_sketch_estimate(names).alias("n_actors"))


def director_actor_pairs(movies: DataFrame, credits: DataFrame, min_shared: int = 2) -> DataFrame:
    """Director and actor pairs who share at least ``min_shared`` films.

    Both names must occur in one credits row: the row's directors (at most a few) are
    exploded and then its cast, so each row yields directors x cast pairs and no join
    between rows is needed. ``avg_revenue`` averages each film once, using the largest
    revenue among its movie rows.
    """
    per_row = credits.select(
        "movie_id",
        F.filter(parse_json_array("crew", CREW_ENTRIES), lambda e: e["job"] == "Director")["name"].alias("d"),
        parse_json_array("cast", NAMED_ENTRIES)["name"].alias("a"),
    )
    pairs = (
        per_row.select("movie_id", F.explode("d").alias("director"), "a")
        .select("movie_id", "director", F.explode("a").alias("actor"))
        .where(F.col("director").isNotNull() & F.col("actor").isNotNull())
        .distinct()
    )
    films = movies.groupBy("id").agg(F.max("revenue").alias("revenue"))
    joined = pairs.join(films, F.col("movie_id") == F.col("id"))
    grouped = joined.groupBy("director", "actor").agg(
        F.count(F.lit(1)).alias("n_films"), F.avg("revenue").alias("avg_revenue")
    )
    return grouped.where(F.col("n_films") >= min_shared)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, for the analyses above.

SQL_DATE = (
    "CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_STRPTIME(release_date, '%Y-%m-%d')::DATE END"
)
SQL_YEAR = f"CAST(year({SQL_DATE}) AS INTEGER)"
SQL_MONTH = f"CAST(month({SQL_DATE}) AS INTEGER)"


def sql_cell(column: str, shape: str) -> str:
    """DuckDB expression parsing a JSON-array cell the way ``parse_json_array`` does."""
    return (
        f"CASE WHEN ltrim({column}, ' ') LIKE '[%' AND json_valid({column}) "
        f"AND json_type({column}) = 'ARRAY' THEN json_transform({column}, '{shape}') END"
    )


_NAMES = '[{"name":"VARCHAR"}]'
_CREW = '[{"name":"VARCHAR","job":"VARCHAR"}]'

FILMS_BY_BUDGET_SQL = "SELECT id, budget, original_title FROM movies"

FILMS_BY_BUDGET_UNTIL_SQL = f"""
SELECT id, budget, original_title, {SQL_DATE} AS release_date FROM movies
WHERE {SQL_DATE} <= DATE '2012-12-31'
"""

TOP_LANGUAGES_SQL = """
SELECT original_language, count(original_title) AS nb_movies, CAST(sum(revenue) AS BIGINT) AS tot_revenue,
       avg(revenue) AS avg_revenue
FROM movies WHERE revenue > 100000000 GROUP BY original_language
ORDER BY tot_revenue DESC, original_language ASC NULLS LAST LIMIT 5
"""

BUDGET_BY_COUNTRY_SQL = f"""
WITH c AS (SELECT budget, {sql_cell('production_countries', '[{"iso_3166_1":"VARCHAR"}]')} AS c FROM movies
           WHERE budget IS NOT NULL),
s AS (SELECT unnest(c).iso_3166_1 AS country,
             CAST(CAST(budget AS DECIMAL(38,6)) / len(c) AS DECIMAL(38,6)) AS share
      FROM c WHERE len(c) >= 1)
SELECT country, CAST(sum(share) AS DOUBLE) AS total_budget FROM s GROUP BY country
"""

YEARLY_ROI_SQL = f"""
SELECT {SQL_YEAR} AS year, count(original_title) AS nb_movies, CAST(sum(revenue) AS BIGINT) AS tot_revenue,
       CAST(sum(budget) AS BIGINT) AS tot_budget, CAST(sum(revenue) AS DOUBLE) / NULLIF(sum(budget), 0) AS roi
FROM movies GROUP BY 1
"""

FILMS_WITH_CREDITS_SQL = """
SELECT m.*, c.movie_id, c.title AS credits_title, c."cast", c.crew
FROM movies m JOIN credits c ON m.id = c.movie_id
"""

MONTHLY_RELEASE_AVERAGE_SQL = f"""
SELECT month_of_year, avg(n) AS avg_nb_movies FROM (
  SELECT {SQL_MONTH} AS month_of_year, {SQL_YEAR} AS year, count(original_title) AS n FROM movies GROUP BY 1, 2
) GROUP BY 1
"""

POPULAR_SINCE_SQL = f"""
SELECT id, original_title, popularity, {SQL_YEAR} AS year FROM movies WHERE {SQL_YEAR} >= 2013
"""

POPULAR_PER_YEAR_SQL = f"""
SELECT id, original_title, popularity, year, popularity_rank FROM (
  SELECT id, original_title, popularity, {SQL_YEAR} AS year,
         CAST(row_number() OVER (PARTITION BY {SQL_YEAR}
              ORDER BY popularity DESC NULLS LAST, id, original_title ASC NULLS LAST) AS INTEGER) AS popularity_rank
  FROM movies WHERE {SQL_YEAR} >= 2013
) WHERE popularity_rank <= 5
"""

GENRE_ROI_BY_YEAR_SQL = f"""
WITH g AS (SELECT {SQL_YEAR} AS year, revenue, budget, unnest({sql_cell('genres', _NAMES)}).name AS genre FROM movies)
SELECT genre, year, count(*) AS nb_movies, CAST(sum(revenue) AS BIGINT) AS tot_revenue,
       CAST(sum(budget) AS BIGINT) AS tot_budget, CAST(sum(revenue) AS DOUBLE) / NULLIF(sum(budget), 0) AS roi
FROM g GROUP BY genre, year
"""

COMPANY_REVENUE_TOTALS_SQL = f"""
WITH c AS (SELECT budget, revenue, unnest({sql_cell('production_companies', _NAMES)}).name AS production_company
           FROM movies)
SELECT production_company, count(*) AS nb_movies, CAST(sum(budget) AS BIGINT) AS tot_budget,
       CAST(sum(revenue) AS BIGINT) AS tot_revenue
FROM c GROUP BY production_company
"""

PRODUCTION_COMPANIES_SQL = f"""
SELECT DISTINCT unnest({sql_cell('production_companies', _NAMES)}).name AS production_company FROM movies
"""

CAST_ROWS_SQL = f'SELECT movie_id, unnest({sql_cell(chr(34) + "cast" + chr(34), _NAMES)}).name AS name FROM credits'

PERSON_CAREER_STATS_SQL = f"""
SELECT c.name AS actor, count(DISTINCT m.id) AS n_films, min({SQL_YEAR}) AS first_year, max({SQL_YEAR}) AS last_year
FROM movies m JOIN ({CAST_ROWS_SQL}) c ON m.id = c.movie_id
WHERE c.name IS NOT NULL GROUP BY c.name
"""

PROLIFIC_ACTORS_SQL = f"""
SELECT c.name AS actor, count(*) AS nb_movies
FROM movies m JOIN ({CAST_ROWS_SQL}) c ON m.id = c.movie_id
WHERE m.original_title IS NOT NULL GROUP BY c.name
"""

TOP_GENRES_PER_MONTH_SQL = f"""
SELECT month_of_year, genre, nb_movies, genre_rank FROM (
  SELECT month_of_year, genre, nb_movies,
         CAST(row_number() OVER (PARTITION BY month_of_year ORDER BY nb_movies DESC, genre ASC NULLS LAST) AS INTEGER)
           AS genre_rank
  FROM (SELECT month_of_year, genre, count(*) AS nb_movies FROM (
          SELECT {SQL_MONTH} AS month_of_year, unnest({sql_cell('genres', _NAMES)}).name AS genre
          FROM movies WHERE original_title IS NOT NULL) GROUP BY 1, 2)
) WHERE genre_rank <= 3
"""

TOP_DIRECTORS_SQL = f"""
WITH crew AS (SELECT movie_id, unnest({sql_cell('crew', _CREW)}) AS e FROM credits),
d AS (SELECT e.name AS director, avg(m.popularity) AS avg_popularity, avg(m.revenue) AS avg_revenue
      FROM crew JOIN movies m ON m.id = crew.movie_id WHERE e.job = 'Director' GROUP BY e.name),
r AS (SELECT *, CAST(rank() OVER (ORDER BY avg_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
             CAST(rank() OVER (ORDER BY avg_popularity DESC NULLS LAST) AS INTEGER) AS popularity_rank FROM d)
SELECT director, avg_popularity, avg_revenue, revenue_rank, popularity_rank FROM r
WHERE revenue_rank <= 5 OR popularity_rank <= 5
"""

TOP_KEYWORDS_SQL = f"""
SELECT keyword, count(*) AS nb_occurences FROM (
  SELECT DISTINCT unnest({sql_cell('keywords', _NAMES)}).name AS keyword, original_title FROM movies
) GROUP BY keyword
"""

KEYWORD_TRENDS_BY_YEAR_SQL = f"""
SELECT keyword, year, count(DISTINCT id) AS n_films FROM (
  SELECT id, {SQL_YEAR} AS year, unnest({sql_cell('keywords', _NAMES)}).name AS keyword FROM movies
) WHERE keyword IS NOT NULL GROUP BY keyword, year
"""

TOP_FILMS_PER_GENRE_SQL = f"""
SELECT genre, genre_rank, id, original_title, revenue FROM (
  SELECT genre, id, original_title, revenue,
         CAST(row_number() OVER (PARTITION BY genre ORDER BY revenue DESC NULLS LAST, id, popularity DESC NULLS LAST)
              AS INTEGER) AS genre_rank
  FROM (SELECT id, original_title, revenue, popularity, unnest({sql_cell('genres', _NAMES)}).name AS genre FROM movies)
) WHERE genre_rank <= 10
"""

CREW_JOB_COUNTS_SQL = f"""
WITH crew AS (SELECT movie_id, unnest({sql_cell('crew', _CREW)}) AS e FROM credits)
SELECT e.job AS job, count(*) AS n_entries, count(DISTINCT e.name) AS n_people, count(DISTINCT movie_id) AS n_films
FROM crew GROUP BY e.job
"""

DIRECTOR_ACTOR_PAIRS_SQL = f"""
WITH rows AS (SELECT movie_id, {sql_cell('crew', _CREW)} AS crew, {sql_cell(chr(34) + "cast" + chr(34), _NAMES)} AS c
              FROM credits),
d AS (SELECT movie_id, c, unnest(crew) AS e FROM rows),
p AS (SELECT DISTINCT movie_id, e.name AS director, unnest(c).name AS actor FROM d WHERE e.job = 'Director'),
f AS (SELECT id, max(revenue) AS revenue FROM movies GROUP BY id)
SELECT director, actor, count(*) AS n_films, avg(f.revenue) AS avg_revenue
FROM p JOIN f ON f.id = p.movie_id
WHERE director IS NOT NULL AND actor IS NOT NULL
GROUP BY director, actor HAVING count(*) >= 2
"""

MOST_CREDITED_ACTOR_SQL = f"""
SELECT name FROM ({CAST_ROWS_SQL}) WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name LIMIT 1
"""

ACTOR_AVERAGES_MOST_CREDITED_SQL = f"""
SELECT avg(m.popularity) AS avg_popularity, avg(m.vote_average) AS avg_vote
FROM movies m JOIN credits c ON m.id = c.movie_id
WHERE contains(c."cast", ({MOST_CREDITED_ACTOR_SQL}))
"""

ACTOR_COSTAR_PAIRS_SQL = f"""
WITH m AS (SELECT DISTINCT movie_id, name FROM ({CAST_ROWS_SQL}) WHERE name IS NOT NULL)
SELECT a.name AS actor_a, b.name AS actor_b, count(*) AS n_films
FROM m a JOIN m b ON a.movie_id = b.movie_id AND a.name < b.name
GROUP BY a.name, b.name HAVING count(*) >= 3
"""

DIRECTOR_CAREER_STATS_SQL = f"""
WITH d AS (
  SELECT DISTINCT movie_id, e.name AS director FROM (SELECT movie_id, unnest({sql_cell('crew', _CREW)}) AS e FROM credits)
  WHERE e.job = 'Director' AND e.name IS NOT NULL
), f AS (SELECT id, min({SQL_YEAR}) AS fy, max({SQL_YEAR}) AS ly, max(revenue) AS revenue FROM movies GROUP BY id)
SELECT director, count(*) AS n_films, min(fy) AS first_year, max(ly) AS last_year, avg(revenue) AS avg_revenue
FROM d JOIN f ON f.id = d.movie_id GROUP BY director
"""

GENRE_COOCCURRENCE_SQL = f"""
WITH g AS (SELECT DISTINCT id, unnest({sql_cell('genres', _NAMES)}).name AS genre FROM movies)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_films
FROM g a JOIN g b ON a.id = b.id AND a.genre < b.genre
WHERE a.genre IS NOT NULL AND b.genre IS NOT NULL
GROUP BY a.genre, b.genre
"""
