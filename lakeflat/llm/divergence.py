"""How the words of each source differ from those of the other sources in the same language.

The words of a language that enough documents use are found by an exact count. Perfect hashes of these
words then go to all tasks, and a second pass over the texts adds up, for each source, a plain array
with one number for each word.
"""

from __future__ import annotations

import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflat.llm.perfect_hash import PerfectHash
from lakeflat.llm.staging import staged, text_or_empty
from lakeflat.operators.ranking import top_n_per_group

#: A-Z in lower case, all else in ASCII as a space; bytes of other characters stay.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Counts that a task holds before it passes them on: distinct words, or numbers in its arrays.
HELD_WORDS, HELD_SLOTS = 1 << 19, 1 << 23
#: Cells of the table of sources and words that are compared at once.
CELLS = 1 << 21
SCALE = 1_000_000_000


def words_of(text: str) -> list[bytes]:
    """Runs of letters A-Z, in lower case, and of characters beyond ASCII, in UTF-8."""
    return text.encode().translate(LETTERS).split()


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of a language each word occurs, task by task."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            terms = pa.array(list(found), pa.binary()).cast(pa.string())
            yield pa.record_batch([pa.array([lang] * len(found), pa.string()), terms, pa.array(list(found.values()), pa.int64())], ["lang", "term", "n"])
        counts.clear()

    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            counts[lang].update(set(words_of(text.as_py())))
            if len(counts[lang]) > HELD_WORDS:
                yield from passed_on()
        if sum(map(len, counts.values())) > HELD_WORDS:
            yield from passed_on()
    yield from passed_on()


def frequent_terms(rows: DataFrame, min_docs: int) -> DataFrame:
    """lang and term for each term in at least ``min_docs`` documents of a language."""
    counts = rows.select("lang", "text").mapInArrow(_document_counts, "lang string, term string, n long")
    return counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs).select("lang", "term")


def _perfect_hashes(terms: pa.Table) -> pa.Table:
    """The perfect hash of one shard, in its first row, and the number of every term in it."""
    built = PerfectHash.of(terms["term"].cast(pa.binary()).to_pylist())
    n = terms.num_rows
    return pa.table({
        "lang": terms["lang"], "shard": terms["shard"], "slot": pa.array(range(n), pa.int64()),
        "term": pa.array(built.words(), pa.binary()).cast(pa.string()), "hash": pa.array([pickle.dumps(built)] + [None] * (n - 1), pa.binary()),
    })


def _slot_counts(loaded):
    """Count the loaded terms for each language and source, in arrays with a slot for each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, list] = defaultdict(list)
        for lang, shard, built in loaded.value:
            shards[lang].append((shard, pickle.loads(built)))
        words: dict[tuple[str, str], Counter] = defaultdict(Counter)
        slots: dict[tuple[str, str, int], np.ndarray] = {}

        def look_up() -> None:
            for (lang, source), found in words.items():
                terms, times = list(found), np.fromiter(found.values(), np.int64, len(found))
                for shard, built in shards[lang]:
                    numbers = built.numbers(terms)
                    own = slots.setdefault((lang, source, shard), np.zeros(len(built.ends), np.int64))
                    own[numbers[numbers >= 0]] += times[numbers >= 0]
            words.clear()

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source, shard), counts in slots.items():
                held = np.flatnonzero(counts)
                same = lambda value, kind: pa.array([value] * len(held), kind)
                yield pa.record_batch(
                    [same(lang, pa.string()), same(source, pa.string()), same(shard, pa.int64()), pa.array(held), pa.array(counts[held])],
                    ["lang", "source", "shard", "slot", "n"],
                )
            slots.clear()

        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                if lang in shards:
                    words[lang, source].update(words_of(text.as_py()))
                    if len(words[lang, source]) > HELD_WORDS:
                        look_up()
            if sum(map(len, words.values())) > HELD_WORDS:
                look_up()
            if sum(map(len, slots.values())) > HELD_SLOTS:
                yield from passed_on()
        look_up()
        yield from passed_on()

    return run


def term_counts(rows: DataFrame, terms: DataFrame, shard_bytes: int = 8 << 20, load_bytes: int = 64 << 20) -> tuple[DataFrame, DataFrame]:
    """How often each source uses each of ``terms`` (lang, term): the counts by shard and slot, and the terms there.

    Terms are dealt into shards of about ``shard_bytes``. The texts are read once for each load of shards, which
    holds up to ``load_bytes``, so what is broadcast stays bounded while the vocabulary grows.
    """
    sizes = terms.groupBy("lang").agg(F.ceil(F.sum(F.octet_length("term") + 16) / shard_bytes).alias("shards"))
    dealt = terms.join(sizes, "lang").select("lang", "term", F.pmod(F.xxhash64("term"), F.col("shards")).alias("shard"))
    slots = staged(
        dealt.groupBy("lang", "shard").applyInArrow(_perfect_hashes, "lang string, shard long, slot long, term string, hash binary"), "term_slots"
    )
    hashes = slots.where("hash IS NOT NULL").select("lang", "shard", "hash")
    # One short row for each shard of several megabytes.
    volumes = sorted(hashes.select("lang", "shard", F.octet_length("hash")).collect())
    loads, size = [[]], 0
    for lang, shard, volume in volumes:
        if size + volume > load_bytes and loads[-1]:
            loads.append([])
            size = 0
        loads[-1].append((lang, shard))
        size += volume
    counts = []
    for load in loads:
        first, last = (F.struct(F.lit(lang), F.lit(shard).cast("long")) for lang, shard in (load[0], load[-1])) if load else (None, None)
        found = hashes.where(F.struct("lang", "shard").between(first, last)).collect() if load else []
        loaded = rows.sparkSession.sparkContext.broadcast([tuple(row) for row in found])
        part = rows.mapInArrow(_slot_counts(loaded), "lang string, source string, shard long, slot long, n long")
        counts.append(staged(part.groupBy("lang", "source", "shard", "slot").agg(F.sum("n").alias("n")), "term_counts"))
        loaded.destroy()
    total = counts[0]
    for part in counts[1:]:
        total = total.unionByName(part)
    return total, slots.select("lang", "shard", "slot", "term")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down and never zero, in whole numbers."""
    above = (count + 2).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return F.lit(1).cast("long") + F.call_function("div", above, (total + 2 * terms).cast("decimal(28,0)"))


def _compared(sources: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum up the differences between every two sources over one block of terms."""
    names = sources["source"].to_pylist()
    place = {name: i for i, name in enumerate(names)}
    terms, column = np.unique(counts["term_key"].to_numpy(), return_inverse=True)
    shares = np.repeat(sources["unused"].to_numpy()[:, None], len(terms), axis=1)
    shares[[place[name] for name in counts["source"].to_pylist()], column] = counts["share"].to_numpy()
    left, right, values = [], [], []
    for i in range(len(names) - 1):
        own, others = shares[i], shares[i + 1 :]
        values.append(((others - own) ** 2 // (others + own)).sum(axis=1))
        left.extend([names[i]] * len(others))
        right.extend(names[i + 1 :])
    return pa.table({
        "lang": pa.array([sources["lang"][0].as_py()] * len(left), pa.string()), "source": pa.array(left, pa.string()),
        "item": pa.array(right, pa.string()), "value": np.concatenate([np.zeros(0, np.int64), *values]),
    })


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the word use of every source with the other sources and with the whole of its language.

    Each language keeps the terms in at least ``min_docs`` of its documents. A term's share in a source is
    1 + floor(10^9 (count + 2) / (N + 2 V)), with V kept terms that occur N times there; two shares p and
    q differ by floor((p - q)^2 / (p + q)). Returns lang, source, part, item, value and rank. Part ``pair``
    has every other source of the language with the differences added up over all kept terms; part
    ``term`` has the ``top`` terms by which the source stands out from its language.

    Null texts, languages and sources count as empty ones. Repeated rows count as further documents.
    A source without terms is compared all the same, and where a language keeps no term all its sources
    differ by 0. An empty table gives an empty result.
    """
    rows = docs.select(*(text_or_empty(name).alias(name) for name in ("lang", "source", "text")))
    terms = staged(frequent_terms(rows, min_docs), "frequent_terms")
    counts, slots = term_counts(rows, terms)

    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = rows.groupBy("lang", "source").agg(F.count("*").alias("docs")).join(sizes, "lang", "left")
    groups = groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    groups = groups.select("lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("total", F.lit(0)).alias("total"))
    groups = staged(groups, "sources")
    shares = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))

    # Blocks of terms, so that a block's table of sources and terms has a bounded number of cells.
    blocks = groups.groupBy("lang").agg(F.ceil(F.count("*") * F.max("terms") / CELLS).alias("blocks"))
    term_key = F.xxhash64("shard", "slot")
    dealt = (
        shares.select("lang", "source", "shard", "slot", "share")
        .join(blocks, "lang")
        .select("lang", "source", "share", (F.col("shard") * (1 << 32) + F.col("slot")).alias("term_key"), F.pmod(term_key, F.col("blocks")).alias("block"))
    )
    compared = (
        groups.where("terms > 0").join(blocks, "lang")
        .select("lang", "source", _share(F.lit(0), F.col("total"), F.col("terms")).alias("unused"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
        .groupBy("lang", "block").cogroup(dealt.groupBy("lang", "block"))
        .applyInArrow(_compared, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    both = compared.unionByName(compared.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").join(both, ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    in_lang = counts.groupBy("lang", "shard", "slot").agg(F.sum("n").alias("n_lang"))
    lang_totals = groups.groupBy("lang").agg(F.sum("total").alias("total_lang"), F.max("terms").alias("terms_lang"))
    usual = in_lang.join(lang_totals, "lang").select("lang", "shard", "slot", _share(F.col("n_lang"), F.col("total_lang"), F.col("terms_lang")).alias("usual"))
    gap = F.col("share") - F.col("usual")
    standing_out = shares.join(usual, ["lang", "shard", "slot"]).where(gap > 0).join(slots, ["lang", "shard", "slot"])
    by_term = standing_out.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.call_function("div", gap * gap, F.col("share") + F.col("usual")).alias("value"))

    order = [F.col("value").desc(), F.col("item")]
    ranked_terms = top_n_per_group(by_term, ["lang", "source"], order, top)
    return ranked_terms.unionByName(top_n_per_group(pairs, ["lang", "source"], order, (1 << 31) - 1))
