"""Sending curated rows to a search index.

Two paths share one document model (a stable ``doc_id`` plus the row's fields):

* ``write_bulk_files`` writes the index's bulk format as text: per document an ``index``
  action naming the index and ``doc_id``, then the document. Action and document travel as
  one text row (with a line break inside), so no file split or task boundary can separate
  them. Any bulk loader can post these files; re-posting them overwrites the same ids.
* ``write_search_index`` appends through the Elasticsearch Spark connector when its JAR is on
  the classpath, using ``doc_id`` as the document id so reruns overwrite instead of
  duplicating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeflat.schemas import CURATED_SERIES
from lakeflat.sources.files import read_csv_headerless

CONNECTOR_FORMAT = "org.elasticsearch.spark.sql"
# Connector settings the export uses: node list and port, index auto-creation, and
# WAN-only mode (talk only to the listed nodes, as behind a proxy or in a container).
DEFAULT_CONNECTOR_OPTIONS = {
    "es.nodes": "127.0.0.1",
    "es.port": "9200",
    "es.index.auto.create": "true",
    "es.nodes.wan.only": "true",
}

DOCUMENT_COLUMNS = ["doc_id", "location_id", "run_date", "pos", "dt_txt", "celsius"]


def with_doc_id(df: DataFrame, id_cols: list[str], name: str = "doc_id") -> DataFrame:
    """Add a stable document id: the ``id_cols`` values as text joined by ``|`` (dates as
    ``yyyy-MM-dd``)."""
    parts = [
        F.date_format(F.col(c), "yyyy-MM-dd") if dict(df.dtypes)[c] == "date" else F.col(c).cast("string")
        for c in id_cols
    ]
    return df.withColumn(name, F.concat_ws("|", *parts))


def bulk_rows(docs: DataFrame, index: str, id_col: str = "doc_id") -> DataFrame:
    """One text row per document: the ``index`` action line, a line break, the document line.

    Null fields are written as JSON nulls, not dropped.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col(id_col).alias("_id")).alias("index")))
    document = F.to_json(F.struct(*[F.col(c) for c in docs.columns]), {"ignoreNullFields": "false"})
    return docs.select(F.concat_ws("\n", action, document).alias("value"))


def write_bulk_files(docs: DataFrame, index: str, path: str, id_col: str = "doc_id") -> None:
    """Write the bulk action and document lines for ``index`` as text files under ``path``."""
    bulk_rows(docs, index, id_col).write.mode("overwrite").text(path)


def read_bulk_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read the documents back from bulk files (every second line), parsed with ``schema``."""
    lines = spark.read.text(path)
    docs = lines.where(~F.col("value").startswith('{"index"'))
    return docs.select(F.from_json("value", schema).alias("d")).select("d.*")


def write_search_index(
    df: DataFrame, index: str, id_col: str | None = "doc_id", **options: str
) -> None:
    """Append ``df`` to ``index`` through the Elasticsearch Spark connector.

    With ``id_col`` the connector uses that column as the document id, so a rerun overwrites
    the same documents. Needs the connector JAR on the classpath and a reachable cluster.
    """
    writer = df.write.format(CONNECTOR_FORMAT).mode("append")
    for key, value in connector_options(index, id_col, **options).items():
        writer = writer.option(key, value)
    writer.save()


def connector_options(index: str, id_col: str | None = "doc_id", **options: str) -> dict[str, str]:
    """The connector settings for appending to ``index``: the defaults, then ``options``,
    then the target index and (with ``id_col``) the column used as document id."""
    conf = dict(DEFAULT_CONNECTOR_OPTIONS)
    conf.update(options)
    conf["es.resource"] = index
    if id_col:
        conf["es.mapping.id"] = id_col
    return conf


def read_curated_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless curated-series CSV with its declared names and types."""
    return read_csv_headerless(spark, path, CURATED_SERIES)


def index_forecasts(
    spark: SparkSession,
    curated_root: str,
    run_date: str,
    index: str = "meteo",
    bulk_root: str | None = None,
    use_connector: bool = False,
    **options: str,
) -> DataFrame:
    """Send one curated day to ``index`` with stable ids ``location_id|run_date|pos``.

    Reads the day's headerless CSV with a declared schema. Writes bulk files under
    ``bulk_root`` (when given) and, with ``use_connector``, appends through the connector.
    Returns the documents.
    """
    series = read_curated_csv(spark, f"{curated_root}/series_csv/day={run_date}")
    docs = with_doc_id(series, ["location_id", "run_date", "pos"]).select(*DOCUMENT_COLUMNS)
    if bulk_root is not None:
        write_bulk_files(docs, index, bulk_root)
    if use_connector:
        write_search_index(docs, index, "doc_id", **options)
    return docs


DOCUMENT_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType())] + list(CURATED_SERIES.fields))


def index_documents_sql(series_sql: str) -> str:
    """Reference SQL (DuckDB) for the documents indexed from a curated series query."""
    return f"""
SELECT concat_ws('|', CAST(location_id AS VARCHAR), strftime(run_date, '%Y-%m-%d'), CAST(pos AS VARCHAR)) AS doc_id,
       location_id, run_date, pos, dt_txt, celsius
FROM ({series_sql})
"""
