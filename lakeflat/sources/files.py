"""File readers and writers: CSV exports with JSON cells, whole-file JSON documents, Parquet.

Readers take declared schemas, so no inference pass scans the data first. CSV exports that
hold JSON arrays in cells need ``escape='"'`` (quotes inside cells are doubled); without it
columns shift silently. Records that span lines need ``multiLine``, which makes each file
one split: such exports should arrive as many files, and are converted to Parquet once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeflat.functions import iso_date, json_objects
from lakeflat.schemas import CREDITS, MOVIES


def _csv(spark: SparkSession, schema: T.StructType | None, header: bool = True):
    reader = spark.read.option("header", str(header).lower()).option("escape", '"')
    if schema is not None:
        return reader.schema(schema)
    return reader.option("inferSchema", "true")


def read_csv_multiline(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header whose quoted cells may hold commas, doubled quotes and line breaks."""
    return _csv(spark, schema).option("multiLine", "true").csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV with a header and doubled quotes, one record per line (files can be split)."""
    return _csv(spark, schema).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header, every column as the text that the file has; empty cells are null.

    Nothing is interpreted, so values that typed loading would change or drop can be inspected.
    """
    return spark.read.options(header="true", escape='"', multiLine="true", inferSchema="false").csv(path)


def read_csv_headerless(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """CSV without a header: positional columns ``_c0, _c1, ...`` or the given schema.

    A cell without quotes and text is null; a quoted one is empty text.
    """
    # Spark takes any text equal to ``nullValue`` for null, so that must not be the empty text.
    reader = spark.read.options(header="false", escape='"', nullValue="\x00")
    return (reader.schema(schema) if schema is not None else reader).csv(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace the Parquet dataset at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Replace the CSV dataset at ``path`` (doubled quotes, text kept exactly)."""
    (
        df.write.mode("overwrite")
        .option("header", str(header).lower())
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


# A forecast document as far as the summary reads it: list entries are kept as raw text, so a
# quoted or null temperature inside an entry can never make the document malformed.
FORECAST_DOCUMENT = T.StructType(
    [
        T.StructField("city", T.StructType([T.StructField("country", T.StringType())])),
        T.StructField("list", T.ArrayType(T.StringType())),
    ]
)

DOCUMENT_SUMMARY = "source_file string, country string, entries int"
OPEN_COST = "spark.sql.files.openCostInBytes"


def read_json_documents(spark: SparkSession, path: str | list[str], schema: T.StructType = FORECAST_DOCUMENT) -> DataFrame:
    """Whole-file JSON documents (one per file, pretty-printed over many lines allowed).

    Files that hold anything but one JSON object are dropped without an error. Adds ``source_file``,
    the name of the file each document came from.
    """
    files = spark.read.text(path, wholetext=True).select("value", F.col("_metadata.file_path").alias("source_file"))
    return json_objects(files, "value", schema, ["source_file"]).select("doc.*", "source_file")


def forecast_document_summary(docs: DataFrame) -> DataFrame:
    """Per document: its file, its country (``city.country``) and number of list entries
    (null when the list is absent)."""
    return docs.select(
        "source_file", F.col("city.country").alias("country"), F.array_size("list").alias("entries")
    )


def store_document_summaries(spark: SparkSession, folders: list[str], out: str, at_once: int = 100) -> DataFrame:
    """The summaries of all forecast documents in ``folders``, stored as a new table at ``out``.

    For every file of a query Spark's driver keeps an entry, so each query reads the files of
    ``at_once`` folders only, however many there are. By default Spark also takes opening a file for as
    costly as reading 4 MB, which would give a task to every few small documents.
    """
    if not folders:
        return spark.createDataFrame([], DOCUMENT_SUMMARY)
    before = spark.conf.get(OPEN_COST)
    spark.conf.set(OPEN_COST, "128KB")
    try:
        for first in range(0, len(folders), at_once):
            docs = read_json_documents(spark, folders[first : first + at_once])
            forecast_document_summary(docs).write.mode("append").parquet(out)
    finally:
        spark.conf.set(OPEN_COST, before)
    return spark.read.schema(DOCUMENT_SUMMARY).parquet(out)


def load_film_catalogue(spark: SparkSession, movies_csv: str, credits_csv: str, out_root: str) -> None:
    """Load the movie and credit CSV exports with declared types and publish them as Parquet.

    Movies are read as records that may span lines, credits one record per line. The
    release date becomes a date: a valid ``yyyy-MM-dd`` calendar date, otherwise null.
    Writes ``<out_root>/movies`` and ``<out_root>/credits``.
    """
    movies = read_csv_multiline(spark, movies_csv, MOVIES)
    movies = movies.withColumn("release_date", iso_date("release_date"))
    credits = read_csv_typed(spark, credits_csv, CREDITS)
    write_parquet(movies, f"{out_root}/movies")
    write_parquet(credits, f"{out_root}/credits")


LOADED_MOVIES_SQL = """
SELECT id, title, original_title, original_language, budget, revenue,
       CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_STRPTIME(release_date, '%Y-%m-%d')::DATE END AS release_date,
       runtime, status, popularity, vote_average, vote_count, genres, keywords, production_companies,
       production_countries, overview, tagline, homepage
FROM movies
"""

FORECAST_DOCUMENTS_SQL = """
SELECT DISTINCT response_id, json_extract_string(body, '$.city.country') AS country,
       CAST(json_array_length(body, '$.list') AS INTEGER) AS entries
FROM responses
WHERE kind = 'forecast' AND status_code = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
"""
