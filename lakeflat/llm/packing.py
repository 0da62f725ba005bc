"""Packing documents into training sequences of one length: concatenate, then cut."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeflat.llm.byte_bpe import SPLIT_PATTERN, codec, parse_ranks, read_ranks, slices
from lakeflat.llm.staging import staged, text_or_empty

#: Bytes of one packed id.
ID_BYTES = 4


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The library encoder for a rank file's content, built once in each Python process."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(ranks), special_tokens={})


def encoded(text: str, ranks: bytes) -> bytes:
    """Ids of a text, packed little-endian.

    The library encoder is the faster one, but its split gives up on runs of about a million white-space
    characters. Such texts go through the other encoder, which gives the same ids.
    """
    try:
        return encoding(ranks).encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()
    except ValueError:
        return codec(ranks).encode(text)


def tokenised(docs: DataFrame, ranks_path: str, end_id: int = 0) -> DataFrame:
    """Token ids of every document with ``end_id`` after them, and where they stand in their task.

    Returns doc_id, ids (packed little-endian unsigned 32-bit), part and part_start: the task's number
    and the ids that it produced before this document. Write the result before using these two, since
    a task that runs again may meet its rows in another order.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in slices(batch):
                ids = [encoded(text.as_py(), ranks.value) + end for text in piece["text"]]
                ends = at + np.cumsum([len(x) // ID_BYTES for x in ids])
                starts = np.concatenate([[at], ends[:-1]]).astype(np.int64)
                at = int(ends[-1])
                yield pa.record_batch(
                    [piece["doc_id"], pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int64()), pa.array(starts)],
                    ["doc_id", "ids", "part", "part_start"],
                )

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(
        encode, "doc_id long, ids binary, part long, part_start long"
    )


def pack_documents(docs: DataFrame, ranks_path: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Lay all documents end to end and cut the line into sequences of ``length`` ids.

    The first pass tokenises and writes the ids; the second adds up the totals of the first pass's
    tasks, one number for each, which gives every document its place in the whole line. Documents
    that cross a border between sequences are cut there. Only the last sequence can be short.

    Returns one row per piece: doc_id, start (its document's ids before it), length, ids, doc_tokens,
    sequence_id and offset in that sequence. Null and empty texts consist of ``end_id`` alone. Repeated
    rows are packed each. An empty table gives no pieces.
    """
    tokens = staged(tokenised(docs, ranks_path, end_id), "packing_tokens").withColumn("doc_tokens", (F.octet_length("ids") / ID_BYTES).cast("long"))
    totals = tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    # ``before`` has one row for each task of the first pass, so it is small enough to broadcast.
    placed = tokens.join(F.broadcast(before), "part").select(
        "doc_id", "ids", "doc_tokens", (F.col("before") + F.col("part_start")).alias("at")
    )

    def piece(sequence):
        start = F.greatest(sequence * length - F.col("at"), F.lit(0))
        size = F.least((sequence + 1) * length - F.col("at"), F.col("doc_tokens")) - start
        ids = F.substring("ids", (start * ID_BYTES + 1).cast("int"), (size * ID_BYTES).cast("int"))
        return F.struct(
            start.alias("start"), size.alias("length"), ids.alias("ids"), sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * length).alias("offset"),
        )

    first, last = F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("doc_tokens") - 1) / length)
    return placed.select("doc_id", "doc_tokens", F.explode(F.transform(F.sequence(first, last), piece)).alias("piece")).select(
        "doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens", "piece.sequence_id", "piece.offset"
    )
