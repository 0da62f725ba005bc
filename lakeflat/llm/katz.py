"""A Katz backoff language model over words, learnt and applied block by block of the corpus.

A table with a row for each token would be many times the size of the texts. So every block of
documents asks once for the count of each distinct n-gram in it, in packed form. The
questions are dealt by hash, which keeps even the most frequent word to one entry per block, and the
answers form the table of n-gram counts that the block's texts are then scored with. Short and long
n-grams take turns, so that the disk never holds the questions about all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflat.llm.staging import staged, text_or_empty

#: Counts above this one are taken at face value; smaller ones are discounted.
LARGEST_DISCOUNTED = 5
#: Stands for the end of a text, and precedes its start.
END = b""
CHAIN_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def packed(numbers: np.ndarray) -> bytes:
    """64-bit integers byte by byte, all lowest bytes first, so that small numbers compress well."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


@dataclass
class Grams:
    """The n-grams of one length in a block. ``keys`` are the distinct ones in ascending order; ``place``
    says for each token where the one that it ends stands there, or -1 if that would begin before its text."""

    keys: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, whole: np.ndarray) -> Grams:
        place = np.full(len(hashes), -1, np.int32)
        keys, place[whole] = np.unique(hashes[whole], return_inverse=True)
        return cls(keys, place)


@dataclass
class Block:
    """The tokens of some documents: where each text starts, how many it has, and the hash of each token.

    Words are hashed wherever they stand: a dictionary of a block's many words takes longer to look them up.
    """

    starts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.ChunkedArray) -> Block:
        words = [np.fromiter(map(xxhash.xxh64_intdigest, [*text.as_py().lower().split(), END]), np.uint64) for text in texts]
        lengths = np.array([len(x) for x in words])
        return cls(np.cumsum(lengths) - lengths, lengths, np.concatenate(words))

    def hashes(self, sizes: range) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each of these ``sizes``, the hash of the n-gram that each token ends, and whether it lies in the token's text."""
        place_in_text = np.arange(len(self.words)) - np.repeat(self.starts, self.lengths)
        chained = self.words
        for n in range(1, sizes.stop):
            if n > 1:  # every text ends with END, so END also comes before each first word
                chained = np.roll(chained, 1) * CHAIN_FACTOR + self.words + np.uint64(n)
            if n in sizes:
                yield chained, place_in_text >= n - 2


def _questions(n_buckets: int, sizes: range):
    """For a block: its n-grams of these ``sizes`` and how often its training texts hold each, split over buckets of keys.

    Each length of n-grams has ``n_buckets`` buckets of its own. The lowest bit of a count marks keys
    that other than training texts hold.
    """

    def ask(docs: pa.Table) -> pa.Table:
        block = Block.of(docs["text"])
        train = np.repeat(docs["train"].to_numpy(), block.lengths)
        buckets, keys, seen = [], [], []
        for n, (hashes, whole) in zip(sizes, block.hashes(sizes)):
            distinct, n_all = np.unique(hashes[whole], return_counts=True)
            if len(distinct):
                n_train = np.diff(np.searchsorted(np.sort(hashes[whole & train]), distinct, side="right"), prepend=0)
                marked = n_train * 2 + (n_all > n_train)
                own, first = np.unique(((distinct >> np.uint64(32)) * np.uint64(n_buckets)) >> np.uint64(32), return_index=True)
                buckets.extend(own.astype(np.int64) + (n - 1) * n_buckets)
                keys.extend(packed(np.diff(part, prepend=np.uint64(0))) for part in np.split(distinct, first[1:]))
                seen.extend(packed(part) for part in np.split(marked, first[1:]))
        return pa.table({
            "bucket": pa.array(buckets, pa.int64()), "block": pa.array([docs["block"][0].as_py()] * len(buckets), pa.int64()),
            "keys": pa.array(keys, pa.binary()), "seen": pa.array(seen, pa.binary()),
        })

    return ask


def _answers(asked: pa.Table) -> pa.Table:
    """Total counts of a bucket's keys, for each block in the order in which it asked.

    The lowest bit of an answer marks the one block that stands for the key where each distinct n-gram
    must count once, the next one keys that other than training texts hold. One more row, without a
    block, says how many n-grams and distinct ones there are, and how many occur once, twice, and so on.
    """
    keys = [np.cumsum(unpacked(x.as_py()), dtype=np.uint64) for x in asked["keys"]]
    seen = np.concatenate([unpacked(x.as_py()) for x in asked["seen"]]).astype(np.int64)
    distinct, places = np.unique(np.concatenate(keys), return_inverse=True)
    totals, elsewhere = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int64)
    np.add.at(totals, places, seen >> 1)
    elsewhere[places[seen & 1 == 1]] = 1
    holders = np.flatnonzero(seen >> 1)
    stands_for = np.full(len(distinct), -1)
    stands_for[places[holders]] = holders
    answers = (totals * 4 + elsewhere * 2)[places] + (stands_for[places] == np.arange(len(places)))
    often = np.bincount(totals[totals <= LARGEST_DISCOUNTED + 1], minlength=LARGEST_DISCOUNTED + 2)[1:]
    statistics = [int(totals.sum()), int((totals > 0).sum()), *map(int, often)]
    parts = [packed(part) for part in np.split(answers, np.cumsum([len(k) for k in keys])[:-1])]
    return pa.table({
        "bucket": pa.array([asked["bucket"][0].as_py()] * (len(parts) + 1), pa.int64()),
        "block": pa.array([*asked["block"].to_pylist(), None], pa.int64()),
        "counts": pa.array([*parts, None], pa.binary()),
        "statistics": pa.array([None] * len(parts) + [statistics], pa.list_(pa.int64())),
    })


def good_turing(often: list[int]) -> np.ndarray:
    """Share of a count that stays after Good-Turing discounting by Katz's formula, for counts 0, 1, ...

    ``often`` holds how many n-grams occur once, twice, and so on up to one more than the largest
    discounted count; the last share holds for all larger counts too. Where these numbers are too few
    or too uneven for the formula, half a count is taken off.
    """
    above = (LARGEST_DISCOUNTED + 1) * often[-1] / often[0] if often[0] else 1.0
    shares = np.ones(LARGEST_DISCOUNTED + 2)
    for r in range(1, LARGEST_DISCOUNTED + 1):
        share = 0.0
        if often[r - 1] and above < 1:
            share = ((r + 1) * often[r] / (r * often[r - 1]) - above) / (1 - above)
        shares[r] = share if 0 < share < 1 else 1 - 0.5 / r
    return shares


@dataclass
class KatzModel:
    """What the model knows besides the counts of n-grams.

    Every distribution has one count more than it has seen, so something is always left for what is
    new. For single words that is the class of all unknown words. After a context h it goes to the words
    not yet seen there, by their probability after h without its first word, times alpha(h), which makes
    the probabilities after h add up to exactly 1. ``shares`` has the discounts by length of n-gram.
    """

    n_tokens: int
    n_words: int
    shares: list[np.ndarray]
    p_unknown: float

    @classmethod
    def of(cls, statistics: list[list[int]]) -> KatzModel:
        n_tokens, n_words, *words = statistics[0]
        shares = [good_turing(often) for _, _, *often in statistics]
        taken = sum((1 - shares[0][r]) * r * words[r - 1] for r in range(1, LARGEST_DISCOUNTED + 1))
        return cls(n_tokens, n_words, shares, (1 + taken) / (n_tokens + 1))

    def score(self, docs: pa.Table, answers: pa.Table) -> pa.Table:
        """Score a block's texts, but for the weights alpha, which need all blocks.

        ``unseen`` lists the contexts h after which a text goes on in a way not seen in training.
        ``contexts``, in the first row, has for each h that such texts may need the probability of the
        n-grams that this block stands for (p) and that of their last words after the shorter context (q).
        """
        block = Block.of(docs["text"])
        grams_of = [Grams.of(*hashes) for hashes in block.hashes(range(1, len(self.shares) + 1))]
        starts, lengths = block.starts, block.lengths
        del block  # arrays with a number for each token go as soon as they can
        sums = lambda x: np.add.reduceat(x, starts)
        by_bucket = np.argsort(answers["bucket"].to_numpy()).tolist()
        found = np.concatenate([unpacked(answers["counts"][i].as_py()) for i in by_bucket]).view(np.int64)
        found = np.split(found, np.cumsum([len(grams.keys) for grams in grams_of])[:-1])
        kept = lambda counts, shares: counts * shares[np.minimum(counts, LARGEST_DISCOUNTED + 1)]
        count = (found[0] >> 2)[grams_of[0].place]
        p = np.where(count > 0, kept(count, self.shares[0]) / (self.n_tokens + 1), self.p_unknown)
        n_known = sums((count > 0).astype(np.int64))
        base = sums(np.log10((count + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))))

        new, new_h, h, p_own, p_shorter = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0)], [np.zeros(0)]
        for n in range(1, len(self.shares)):
            shorter, grams = grams_of[n - 1], grams_of[n]
            n_before = np.where(grams.place >= 0, np.roll(count, 1), 0)
            count = np.append(found[n] >> 2, 0)[grams.place]
            longer = kept(count, self.shares[n]) / (n_before + 1)
            new.append(np.flatnonzero((count == 0) & (n_before > 0)))
            new_h.append(shorter.keys[shorter.place[new[-1] - 1]])

            token_of = np.zeros(len(grams.keys) + 1, np.int32)
            token_of[grams.place] = np.arange(len(grams.place))
            own = token_of[:-1][found[n] & 1 == 1]
            context = shorter.place[own - 1]
            needed = found[n - 1][context] & 2 == 2
            own = own[needed]
            h.append(shorter.keys[context[needed]])
            p_own.append(longer[own])
            p_shorter.append(p[own])
            p = np.where(count > 0, longer, p)

        score = sums(np.log10(p))
        del found, grams_of, count, p
        text_of = np.repeat(np.arange(docs.num_rows), lengths)[np.concatenate(new)]
        unseen = np.concatenate(new_h)[np.argsort(text_of, kind="stable")]
        h, places = np.unique(np.concatenate(h), return_inverse=True)
        contexts = pa.StructArray.from_arrays(
            [pa.array(h.view(np.int64)), *(pa.array(np.bincount(places, np.concatenate(x), len(h)).astype(float)) for x in (p_own, p_shorter))], ["h", "p", "q"]
        )
        offsets = lambda sizes: pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        return pa.table({
            "doc_id": docs["doc_id"], "n_tokens": lengths, "n_known": n_known, "base_score": base, "score": score,
            "unseen": pa.ListArray.from_arrays(offsets(np.bincount(text_of, minlength=docs.num_rows)), pa.array(unseen.view(np.int64))),
            "contexts": pa.ListArray.from_arrays(offsets([len(h)] + [0] * (docs.num_rows - 1)), contexts),
        })


def score_texts(docs: DataFrame, train: Column, block_bytes: int = 8 << 20, order: int = 3) -> DataFrame:
    """Log10 probability of every text under a model of those for which ``train`` holds.

    Tokens are words with A-Z in lower case, and one end for each text. N-grams have up to
    ``order`` words. One that was seen in training has its own discounted probability; else the one
    without its first word counts, weighted by what the context leaves, and so on down to single words.
    At the start of a text contexts are shorter. ``base_score`` is that of single words with half a count added to each.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens (all of them), base_score
    and score. Null and empty texts consist of the end alone. Rows repeated under one doc_id add up. A
    null ``train`` counts as false. Without training texts all tokens are unknown; an empty table gives
    an empty result. Blocks hold about ``block_bytes`` of text, or a single longer document.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    n_blocks = 1 + (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))).groupBy("block")

    def count_grams(sizes: range) -> DataFrame:
        asked = blocks.applyInArrow(_questions(n_blocks, sizes), "bucket long, block long, keys binary, seen binary")
        answered = asked.groupBy("bucket").applyInArrow(_answers, "bucket long, block long, counts binary, statistics array<long>")
        return staged(answered, "ngram_counts")

    # Single words and pairs together need about as much disk as triples.
    turns = [range(1, min(order, 2) + 1), *(range(n, n + 1) for n in range(3, order + 1))]
    counts = reduce(DataFrame.unionByName, map(count_grams, turns))
    statistics = [[0] * (LARGEST_DISCOUNTED + 3) for _ in range(order)]
    by_length = counts.where("block IS NULL").select(F.floor(F.col("bucket") / n_blocks).alias("n"), F.posexplode("statistics").alias("at", "sum"))
    for n, at, total in by_length.groupBy("n", "at").agg(F.sum("sum")).collect():
        statistics[n][at] = total
    model = KatzModel.of(statistics)
    answers = counts.where("block IS NOT NULL").select("bucket", "block", "counts").groupBy("block")
    sums = "n_tokens long, n_known long, base_score double, score double"
    scored = staged(
        blocks.cogroup(answers).applyInArrow(
            lambda texts, found: model.score(texts, found),
            f"doc_id long, {sums}, unseen array<long>, contexts array<struct<h:long,p:double,q:double>>",
        ),
        "ngram_scores",
    )
    alpha = scored.select(F.inline("contexts")).groupBy("h").agg(F.log10((1 - F.sum("p")) / (1 - F.sum("q"))).alias("score"))
    alpha = staged(alpha, "context_weights")
    backed_off = scored.select("doc_id", F.explode("unseen").alias("h")).join(alpha, "h").select("doc_id", "score")
    return (
        scored.drop("unseen", "contexts").unionByName(backed_off, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(*(F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")))
        .select("doc_id", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
    )
