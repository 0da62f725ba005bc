"""Exact duplicates by normalised content, combined so that no group of copies meets in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.llm.staging import staged, text_or_empty

WHITESPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """Group documents whose texts are equal once all white space is deleted.

    Of each group the row with the longest original text stays, ties going to the smallest
    ``doc_id``. Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Copies are combined in three steps, each of which compares the whole text besides its
    digest: inside every task (Spark's partial aggregate), per digest and salt, and per digest
    over the salts' winners. The salt is the task that read the row, so a group that holds a
    third of all rows reaches the last step as at most ``salts`` rows.

    Null texts count as empty, and all empty texts form one group. Rows repeated under one
    ``doc_id`` get the same verdict. An empty table gives an empty result.
    """
    body = F.regexp_replace(text_or_empty(), WHITESPACE, "")
    rows = docs.select("doc_id", text_or_empty().alias("original"), body.alias("body")).select(
        "doc_id", F.char_length("original").alias("n_chars"), "body", F.sha2("body", 256).alias("text_sha256")
    )
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"))).alias("best")
    per_salt = (
        rows.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("text_sha256", "salt", "body")
        .agg(best, F.count("*").alias("n"))
    )
    groups = (
        per_salt.groupBy("text_sha256", "body")
        .agg(F.max("best").alias("best"), F.sum("n").alias("group_size"))
        .select("text_sha256", (-F.col("best.minus_id")).alias("keep_id"), "group_size")
    )
    return (
        rows.select("doc_id", "text_sha256")
        .join(groups, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """The documents that :func:`exact_duplicates` keeps, with all their columns.

    The ids to drop are written first, which frees the disk that comparing the texts took.
    """
    gone = exact_duplicates(docs, salts).where(~F.col("kept")).select(F.col("doc_id").alias("_gone_id"))
    return docs.join(staged(gone, "exact_copies"), F.col("doc_id") == F.col("_gone_id"), "left_anti")
