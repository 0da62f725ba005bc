"""Films that stand in the catalogue twice under titles that differ in few characters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflat.functions import year_of

#: One change is allowed for each of this many characters of the longer title.
CHARACTERS_PER_CHANGE = 5
#: Titles of this length or more are all cut in the same places, so that the few very long ones do not get keys for every length.
CUT_ALIKE = 40


def plain_title(title: Column) -> Column:
    """Lower case, with each run of white space as one space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(title), "[ \t\r\n]+", " "))


def _changes(length: str) -> Column:
    """How many characters may change where the longer title has ``length``."""
    return F.floor(F.col(length) / CHARACTERS_PER_CHANGE).cast("int")


def _cut(place: str) -> Column:
    """Where part ``place`` begins when parts are as long as those of ``cut_as`` characters cut into ``changes`` + 1 even ones.

    A longer title has room for as many such parts as it needs, one more than its own changes.
    """
    return F.floor(F.expr(place) * F.col("cut_as") / (_changes("cut_as") + 1)).cast("int")


def _parts(titles: DataFrame) -> DataFrame:
    """A key for each part of every title as the longer one of a pair."""
    longer = titles.withColumn("longer", F.char_length("title")).withColumn("cut_as", F.least("longer", F.lit(CUT_ALIKE)))
    parts = longer.withColumn("part", F.explode(F.sequence(F.lit(0), _changes("longer"))))
    text = F.substring("title", _cut("part") + 1, _cut("part + 1") - _cut("part"))
    return parts.select("year", F.col("title").alias("long_title"), F.xxhash64("cut_as", "part", text).alias("key"))


def _places(titles: DataFrame) -> DataFrame:
    """Keys of all places at which a title may hold an unchanged part of one that is as long or longer.

    A part can move by as many characters as there are changes on either side of it. If it moved further than
    the number of parts before it, a part behind it is unchanged too, and the other way round; so it is enough to
    look near the place it came from. Titles that are cut alike are looked for together, from the ``shortest`` that
    has the part to the ``longest``.
    """
    sized = titles.withColumn("size", F.char_length("title")).withColumn("longest", F.floor(F.col("size") * CHARACTERS_PER_CHANGE / (CHARACTERS_PER_CHANGE - 1)).cast("int"))
    paired = sized.withColumn("cut_as", F.explode(F.sequence(F.least("size", F.lit(CUT_ALIKE)), F.least("longest", F.lit(CUT_ALIKE)))))
    paired = paired.withColumn("longest", F.when(F.col("cut_as") < CUT_ALIKE, F.col("cut_as")).otherwise(F.col("longest")))
    parts = paired.withColumn("part", F.explode(F.sequence(F.lit(0), _changes("longest"))))
    parts = parts.withColumn("shortest", F.greatest("cut_as", "size", F.col("part") * CHARACTERS_PER_CHANGE))
    first = F.greatest(-F.col("part"), F.col("size") - F.col("longest") - _changes("longest") + F.col("part"))
    last = F.least(F.col("part"), F.col("size") - F.col("shortest") + _changes("shortest") - F.col("part"))
    moved = parts.withColumn("first", first).withColumn("last", last).where("first <= last").withColumn("moved", F.explode(F.sequence("first", "last")))
    start, length = _cut("part") + F.col("moved"), _cut("part + 1") - _cut("part")
    inside = moved.where((start >= 0) & (start + length <= F.col("size")))
    return inside.select("year", F.col("title").alias("short_title"), F.xxhash64("cut_as", "part", F.substring("title", start + 1, length)).alias("key"))


def film_title_matches(movies: DataFrame) -> DataFrame:
    """Pairs of film ids of one release year whose titles differ by at most one character in five.

    If a title is cut into one part more than there may be changes, one part is the same in the other title. Titles
    are compared only where they share such a part in the same place or near it, and no match is missed. Equal
    titles of a year are compared once, however many films have them. Returns id_a < id_b and the similarity,
    1 - distance / length of the longer title, of their most similar rows.
    """
    films = movies.select("id", year_of("release_date").alias("year"), plain_title(F.col("title")).alias("title")).where("year IS NOT NULL AND title <> ''").distinct()
    titles = films.select("year", "title").distinct()
    # Spark takes the keys for as small as their titles and would copy them all to every executor.
    met = _parts(titles).join(_places(titles).hint("merge"), ["year", "key"])
    size, shorter = F.char_length("long_title"), F.char_length("short_title")
    met = met.where((shorter <= size) & ((size - shorter) * CHARACTERS_PER_CHANGE <= size)).select("year", "long_title", "short_title").distinct()
    distance = F.levenshtein("long_title", "short_title", 1 << 20)
    close = met.withColumn("distance", distance).where(F.col("distance") * CHARACTERS_PER_CHANGE <= size)
    close = close.select("year", "long_title", "short_title", (1 - F.col("distance") / size).alias("similarity"))
    own = lambda name, title: films.select("year", F.col("id").alias(name), F.col("title").alias(title))
    pairs = close.join(own("long_id", "long_title"), ["year", "long_title"]).join(own("short_id", "short_title"), ["year", "short_title"])
    return pairs.where("long_id <> short_id").groupBy(F.least("long_id", "short_id").alias("id_a"), F.greatest("long_id", "short_id").alias("id_b")).agg(
        F.max("similarity").alias("similarity")
    )


FILM_TITLE_MATCHES_SQL = """
WITH films AS (
  SELECT DISTINCT id, year(CAST(TRY_STRPTIME(release_date, '%Y-%m-%d') AS DATE)) AS year,
         trim(regexp_replace(lower(title), '[ \\t\\r\\n]+', ' ', 'g')) AS title
  FROM movies WHERE regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_STRPTIME(release_date, '%Y-%m-%d') IS NOT NULL
)
SELECT a.id AS id_a, b.id AS id_b, max(1 - levenshtein(a.title, b.title) / greatest(length(a.title), length(b.title))) AS similarity
FROM films a JOIN films b ON a.year = b.year AND a.id < b.id
WHERE a.title <> '' AND b.title <> '' AND 5 * levenshtein(a.title, b.title) <= greatest(length(a.title), length(b.title))
GROUP BY ALL
"""
