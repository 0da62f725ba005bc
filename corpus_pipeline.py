"""From raw documents to packed training sequences, in stages that each keep their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeflat.llm import exact_dedup, jobs, packing, quality, secret_scan, simhash
from lakeflat.llm.staging import staged
from lakeflat.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality.drop_low_quality(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, distance=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts by a mask."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the remaining texts into training sequences."""
    return packing.pack_documents(docs, jobs.ranks_path())


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``, writing each result for the next one."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline_{name.replace(' ', '_')}")
    return docs
