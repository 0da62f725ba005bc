"""Runnable jobs: each reads its tables from ``folder/<table>.parquet`` and returns the result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeflat.llm import alignment, byte_bpe, divergence, exact_dedup, jaccard, katz, packing, perspectives, quality, secret_scan, simhash, toxicity
from lakeflat.tables import read_table

RANKS_FILE, PIECES_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"


def ranks_path(folder: str | None = None) -> str:
    """The vocabulary's rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(read_table(spark, root, "documents"), ranks_path())


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models do not learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, root, "labels").where(~held_out(4, 2)))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted", "evidence")


def score_language(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of each document under a model of four fifths of them."""
    scored = katz.score_texts(read_table(spark, root, "documents"), ~held_out(5, 1))
    return scored.select("doc_id", held_out(5, 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts by kind, and all spans as kind:start:end."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    names = F.array(*map(F.lit, secret_scan.KINDS))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(secret_scan.KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"), listed("secret_spans").alias("spans"))


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of each document in hexadecimal, and the group of near duplicates it is in."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def render_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation rendered once for each of its participants."""
    return perspectives.rotate_perspectives(read_table(spark, root, "conversations"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether it is kept."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"]
    return quality.judge_quality(read_table(spark, root, "documents")).select(*columns)


def group_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays for each group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces in training sequences of 1024 ids, with a checksum of each piece."""
    pieces = packing.pack_documents(read_table(spark, root, "documents"), ranks_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def align_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """How two tokenisers cut each document, and how often the pairs of tokens in it meet in all of them."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)
    found = alignment.align_tokenizers(read_table(spark, root, "documents"), ranks_path(), pieces).documents
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def audit_sources(spark: SparkSession, root: str) -> DataFrame:
    """How the words of every source differ from those of other sources and of its whole language."""
    return divergence.audit_sources(read_table(spark, root, "documents")).select("lang", "source", "part", "item", "value", "rank")


def group_similar(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return jaccard.jaccard_groups(read_table(spark, root, "documents"), percent=85, width=4)
