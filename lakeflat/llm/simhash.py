"""Near duplicates by SimHash fingerprints, linked through multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflat.llm.components import connected_components
from lakeflat.llm.staging import staged, text_or_empty

BITS = 64


def simhash(text: str, shingle: int = 4, seed: int = 42) -> int:
    """Fingerprint of a text: each bit is the majority among the hashes of its shingles.

    Shingles are runs of ``shingle`` words, repeats included, with A-Z in lower case; a shorter text
    is a single shingle, and one without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(run, seed) for run in runs), dtype=">u8")
    counts = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):  # in blocks, so that long texts need little memory
        counts += np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """doc_id and fingerprint (64 bits in a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.fromiter((simhash(text.as_py(), shingle, seed) for text in batch["text"]), dtype=np.uint64, count=batch.num_rows)
            yield pa.record_batch([batch["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(run, "doc_id long, fingerprint long")


def _segments(count: int, distance: int) -> list[tuple[int, int, int]]:
    """(lowest bit, number of bits, radius) of each segment.

    Two fingerprints within ``distance`` differ by at most the radius in at least one segment: if all
    segments exceeded their radius, the differences would add up to more than ``distance``.
    """
    radius, extra = divmod(distance, count)
    borders = [BITS * i // count for i in range(count + 1)]
    return [(low, high - low, radius if i <= extra else radius - 1) for i, (low, high) in enumerate(zip(borders, borders[1:]))]


def _entry(segment: int, value: Column) -> Column:
    return F.struct(F.lit(segment).alias("segment"), value.alias("value"))


def _ball(segment: int, value: Column, flips: list[int]) -> Column:
    """All entries that differ from ``value`` by one of ``flips``."""
    masks = F.array(*map(F.lit, flips)).cast("array<long>")
    return F.transform(masks, lambda mask: _entry(segment, value.bitwiseXOR(mask)))


def near_links(marks: DataFrame, distance: int = 4, segments: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of different fingerprints that differ in at most ``distance`` bits.

    A table holds every fingerprint under the value of each of its segments. Each fingerprint then
    looks up, segment by segment, all values within the segment's radius, and the whole distance of
    what it finds is checked. Fewer segments mean more look-ups but fewer chance hits, which suits
    larger corpora: with 3, chance hits stay under a hundred per fingerprint up to ten million of them.
    """
    table, balls = [], []
    for i, (low, size, radius) in enumerate(_segments(segments, distance)):
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << size) - 1))
        table.append(_entry(i, value))
        flips = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(size), r)]
        balls.append(_ball(i, value, flips))
    known = marks.select(F.col("fingerprint").alias("b"), F.inline(F.array(*table)))
    wanted = marks.select(F.col("fingerprint").alias("a"), F.inline(F.flatten(F.array(*balls))))
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    return wanted.join(known, ["segment", "value"]).where(close).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, segments: int = 3, seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints link up; returns doc_id, fingerprint and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links of at most ``distance``
    differing bits, itself included. Copies share a fingerprint, so links are sought between distinct
    fingerprints only. Null and empty texts have fingerprint 0, which links like any other. Rows
    repeated under one doc_id fall into the same component if they read alike. An empty table gives
    an empty result.
    """
    marked = staged(fingerprints(docs, shingle, seed), "fingerprints")
    distinct = staged(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    groups = connected_components(near_links(distinct, distance, segments))
    labelled = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    component_of = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(component_of, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group of :func:`near_duplicates`: the one with the smallest doc_id."""
    gone = near_duplicates(docs, shingle, distance).where("doc_id <> component_id").select(F.col("doc_id").alias("_gone_id"))
    return docs.join(gone, F.col("doc_id") == F.col("_gone_id"), "left_anti")
