"""Groups of texts that share most of their word sequences, by an exact join in the metric space of Jaccard.

The distance of two texts is 1 minus the share of shingles that they have in common, and it obeys the
triangle inequality. Texts without a common shingle are all equally far apart, so pivots that are texts
can divide only what is near them. The first pivots are therefore single shingles: two texts that link
must both hold one of the first few shingles of either, in any fixed order. Texts that meet there
gather around a text of their own as pivot, and regions that are too large are split around several.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeflat.llm.byte_bpe import slices
from lakeflat.llm.components import connected_components
from lakeflat.llm.katz import CHAIN_FACTOR
from lakeflat.llm.staging import spread, staged, text_or_empty
from lakeflat.operators.ranking import top_n_per_group

#: Shingles in more than this share of documents come last in the order.
FREQUENT = 1 / 5000
#: Documents that are compared in one task, and pivots that split a larger region.
REGION, PIVOTS = 2000, 8
#: A text further than this from every pivot belongs to none of them.
REACH = 0.55
MEMBER = "region string, id long, core boolean, hub long"


class WordKeys(dict):
    """Maps words to 64-bit hashes, remembering those met before."""

    def __missing__(self, word: bytes) -> int:
        self[word] = key = xxhash.xxh64_intdigest(word)
        return key


@lru_cache(maxsize=1)
def _words() -> WordKeys:
    return WordKeys()


def word_keys(most: int = 1 << 19) -> WordKeys:
    """Hashes of the words that this Python process has met, started anew when they are many."""
    if len(_words()) > most:
        _words.cache_clear()
    return _words()


def shingle_set(text: str, known: WordKeys, width: int = 4) -> np.ndarray:
    """Hashes of the distinct runs of ``width`` words, A-Z in lower case, in ascending order.

    A shorter text is one run; one without words has none. Two different runs of one pair of
    texts have the same hash once in some 10^13 comparisons of texts with a thousand words.
    """
    words = np.fromiter(map(known.__getitem__, text.encode().lower().split()), np.uint64)
    if not len(words):
        return words
    n = min(width, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        runs = (runs ^ (runs >> np.uint64(31))) * CHAIN_FACTOR + words[i : len(words) - n + 1 + i]
    runs.sort()  # np.unique builds a hash table first, which takes longer on so few values
    return runs[np.append(True, runs[1:] != runs[:-1])]


def contained(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in ``ascending``, at a cost that hardly depends on the length of the latter."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    places = np.searchsorted(ascending, values)
    return ascending.take(places, mode="clip") == values


def _common(width: int):
    """Shingles that a batch holds more often than the frequent ones occur on average."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = word_keys()
            sets = [shingle_set(text.as_py(), known, width) for text in batch["text"]]
            shingles, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
            often = counts > max(1, FREQUENT * len(sets))
            yield pa.record_batch([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    return run


def frequent_shingles(texts: DataFrame, width: int = 4) -> np.ndarray:
    """Shingles in more than one of 5000 documents, in ascending order.

    A batch passes on the counts of those that are as frequent as that within it. The sum can miss part of a
    count, which half the limit allows for, so there are at most ten thousand times as many as a document has
    shingles on average. They only set the order of shingles: missing one costs time, never a link.
    """
    total = texts.count()
    counts = texts.mapInArrow(_common(width), "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    found = counts.where(F.col("n") > max(1.0, FREQUENT * total / 2)).select("shingle").toArrow()["shingle"].to_numpy()
    return np.sort(found.view(np.uint64))


def _signed(rows: DataFrame, percent: int, width: int, last: np.ndarray) -> DataFrame:
    """Number of shingles of every document, a digest of the set, and the first ones in the common order."""
    frequent = rows.sparkSession.sparkContext.broadcast(last)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = word_keys()
            for part in slices(batch):
                sizes, digests, firsts, needed = [], [], [], []
                for text in part["text"]:
                    found = shingle_set(text.as_py(), known, width)
                    sizes.append(len(found))
                    digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                    late = contained(found, frequent.value)
                    common = -(-percent * len(found) // 100)  # at least, with any text that links
                    needed.append(_spare(common) + 1)
                    first = len(found) - common + _spare(len(found)) + 1
                    firsts.append(np.concatenate([found[~late], found[late]])[:first].view(np.int64))
                yield pa.record_batch(
                    [part["doc_id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(firsts, pa.list_(pa.int64())), pa.array(needed, pa.int64())],
                    ["doc_id", "n_shingles", "digest", "firsts", "needed"],
                )

    return rows.mapInArrow(run, "doc_id long, n_shingles long, digest binary, firsts array<long>, needed long")


def _spare(n: int) -> int:
    """First shingles beyond the least number, so that two texts that link share more than this many of them."""
    return n // 20


def _gathered(entries: DataFrame) -> DataFrame:
    """Put documents that share first shingles around pivots. ``needed`` is the number that a link takes.

    The pivot of a shingle's documents is the one with the smallest id, and a document's own is the
    smallest that it meets. It is a core member of that region, and a guest in those whose core members
    share enough first shingles with it, so that any two that link come together in both.
    """
    shared = entries.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1").drop("n")
    shared = staged(shared, "shared_shingles")
    enough = shared.groupBy("id").agg(F.count("*").alias("n"), F.first("needed").alias("least")).where("n >= least")
    shared = staged(shared.join(spread(enough.select("id")), "id"), "shared_shingles")
    pivots = shared.groupBy("shingle").agg(F.min("id").alias("pivot"))
    own = staged(shared.join(spread(pivots), "shingle").groupBy("id").agg(F.min("pivot").alias("own")), "own_pivots")
    met = shared.select("shingle", "id").join(spread(own), "id").select("shingle", F.col("own").alias("region")).distinct()
    guests = shared.join(spread(met), "shingle").groupBy("id", "region", "needed").agg(F.count("*").alias("n")).where("n >= needed")
    return guests.join(spread(own), "id").select(
        F.col("region").cast("string").alias("region"), "id", (F.col("region") == F.col("own")).alias("core"), F.lit(None).cast("long").alias("hub")
    )


def overlaps(row: np.ndarray, starts: np.ndarray, holders: np.ndarray, n: int) -> np.ndarray:
    """Shingles that a document shares with each of ``n``; ``holders`` lists the documents by shingle."""
    sizes = starts[row + 1] - starts[row]
    places = np.repeat(starts[row] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return np.bincount(holders[places], minlength=n)


def _compared(percent: int, width: int):
    """Links within a region: enough of them to connect all documents that links connect."""

    def run(members: pa.Table) -> pa.Table:
        ids, core = members["id"].to_numpy(), members["core"].to_numpy()
        hubs = members["hub"].fill_null(-1).to_numpy()
        side = members["side"].to_numpy()
        known = word_keys()
        sets = [shingle_set(text.as_py(), known, width) for text in members["text"]]
        sizes = np.array([len(x) for x in sets])
        holder = np.repeat(np.arange(len(sets)), sizes)
        shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.append(0, np.cumsum(np.bincount(codes, minlength=len(shingles))))
        holders = holder[np.argsort(codes, kind="stable")]
        rows = np.split(codes, np.cumsum(sizes)[:-1])
        # Documents with one hub are connected already, so those of the largest group need no row of their own.
        group = np.unique(np.where(hubs >= 0, hubs, -1 - np.arange(len(ids))), return_inverse=True)[1]
        group_sizes = np.bincount(group)
        skipped = (group == group_sizes.argmax()) & (group_sizes.max() > 1)
        left, right = [], []
        # Of every two that may link one is a core member, so the others need a row only to meet those left out.
        for i in np.flatnonzero(~skipped & (core | (skipped & core).any())):
            shared = overlaps(rows[i], starts, holders, len(ids))
            near = (100 * shared >= percent * (sizes + sizes[i] - shared)) & (core | core[i]) & (group != group[i])
            near &= (side != side[i]) | (side < 0)
            for j in np.flatnonzero(near):
                if group[j] != group[i]:
                    left.append(ids[i])
                    right.append(ids[j])
                    group[group == group[j]] = group[i]
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return run


def _placed(percent: int, width: int):
    """Distances of a part of a region to its pivots, and the smaller regions that follow from them."""
    radius = 1 - percent / 100 + 1e-9

    def run(members: pa.Table, pivots: pa.Table) -> pa.Table:
        known = word_keys()
        around = [shingle_set(text.as_py(), known, width) for text in pivots["pivot_text"]]
        sizes, pivot_ids = np.array([len(other) for other in around]), pivots["pivot"].to_pylist()
        out = []
        for region, id_, core, hub, text in zip(*(members[name].to_pylist() for name in ("region", "id", "core", "hub")), members["text"]):
            own = shingle_set(text.as_py(), known, width)
            shared = np.array([len(np.intersect1d(own, other, assume_unique=True)) for other in around])
            far = 1 - shared / (sizes + len(own) - shared)
            nearest = int(far.argmin())
            if far[nearest] > REACH - radius:
                out.append((f"{region}/rest", id_, bool(core and far[nearest] > REACH), hub))
            limit = min(far[nearest] + 2 * radius, REACH + radius)
            links = 100 * shared >= percent * (sizes + len(own) - shared)
            for i in np.flatnonzero(far <= limit):
                home = i == nearest and far[i] <= REACH
                out.append((f"{region}/{pivot_ids[i]}", id_, bool(core and home), pivot_ids[i] if links[i] else hub))
        columns = zip(*out) if out else [[]] * 4
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.int64(), pa.bool_(), pa.int64()))], ["region", "id", "core", "hub"])

    return run


def _split(members: DataFrame, texts: DataFrame, percent: int, width: int) -> DataFrame:
    """Divide regions around some of their documents as pivots: each document goes to the nearest one, and as
    a guest wherever the triangle inequality leaves room for a link. A task sees a part of a region."""
    parts = members.groupBy("region").agg(F.ceil(F.count("*") / REGION).alias("parts"))
    pivots = top_n_per_group(members, ["region"], [F.xxhash64("id"), F.col("id")], PIVOTS).select("region", F.col("id").alias("pivot"))
    around = (
        pivots.join(texts, F.col("pivot") == F.col("doc_id")).join(parts, "region")
        .select(F.col("region").alias("around"), "pivot", F.col("text").alias("pivot_text"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("of_part"))
    )
    dealt = members.join(spread(texts), F.col("id") == F.col("doc_id")).join(parts, "region")
    dealt = dealt.select("region", "id", "core", "hub", "text", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"))
    return dealt.groupBy("region", "part").cogroup(around.groupBy("around", "of_part")).applyInArrow(_placed(percent, width), MEMBER)


def _sized(members: DataFrame) -> DataFrame:
    """Add the number of documents to every region's members; regions of one have no links."""
    return members.join(spread(members.groupBy("region").agg(F.count("*").alias("n")).where("n > 1")), "region")


def _in_blocks(members: DataFrame) -> DataFrame:
    """Cut every region into blocks of half a region and let each two of these meet in a task of their own."""
    cut = members.withColumn("blocks", F.ceil(F.col("n") * 2 / REGION)).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return cut.select("region", "id", "core", "hub", "own", other).select(
        F.concat_ws("/", "region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "id", "core", "hub",
        F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("side"),
    )


def jaccard_links(texts: DataFrame, members: DataFrame, percent: int, width: int = 4, splits: int = 2) -> DataFrame:
    """Links a, b between members of one region, enough to connect all that are connected.

    Regions with more documents than one task compares are split around pivots, up to ``splits`` times. A
    crowd of texts that are all alike cannot be split so, as most of them are guests around every pivot. Where the
    parts have over twice the documents together, the region is compared in blocks instead, without those pairs
    that a pivot already connects. So is what is too large after the last split.
    """
    # Comparing takes far longer than its input suggests, so the number of tasks is not left to Spark's estimate.
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole, links, sized = [], [], _sized(members)
    for _ in range(splits):
        large = sized.where(F.col("n") > REGION)
        if large.isEmpty():
            break
        whole.append(sized.where(F.col("n") <= REGION))
        pieces = staged(_split(large.drop("n"), texts, percent, width), "jaccard_regions").withColumn("parent", F.regexp_replace("region", "/[^/]*$", ""))
        links.append(pieces.where("hub <> id").select(F.col("id").alias("a"), F.col("hub").alias("b")))
        before = large.groupBy(F.col("region").alias("parent")).agg(F.first("n").alias("before"))
        crowds = pieces.groupBy("parent").agg(F.count("*").alias("after")).join(before, "parent").where("after > 2 * before").select("parent")
        hubs = pieces.join(crowds, "parent").groupBy(F.col("parent").alias("region"), "id").agg(F.min("hub").alias("hub"))
        whole.append(_in_blocks(large.drop("hub").join(hubs, ["region", "id"])))
        sized = _sized(pieces.join(crowds, "parent", "left_anti").drop("parent"))
    whole += [sized.where(F.col("n") <= REGION), _in_blocks(sized.where(F.col("n") > REGION))]
    for part in whole:
        side = F.col("side") if "side" in part.columns else F.lit(-1)
        rows = part.select("region", "id", "core", "hub", side.cast("long").alias("side")).join(spread(texts), F.col("id") == F.col("doc_id")).drop("doc_id")
        links.append(rows.repartition(tasks, "region").groupBy("region").applyInArrow(_compared(percent, width), "a long, b long"))
    found = links[0]
    for part in links[1:]:
        found = found.unionByName(part)
    return found


def jaccard_groups(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are similar: doc_id, n_shingles, component_id.

    Two documents link when their common shingles are at least ``percent`` hundredths of those in either.
    ``component_id`` is the smallest doc_id that can be reached over links, itself included. All links
    count, however many copies a text has; only documents with different sets are compared.

    Texts that are null, empty or without words have no shingles and link with nothing. Rows that repeat
    under one doc_id must read alike; each gets the same answer. An empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    signed = staged(_signed(rows, percent, width, frequent_shingles(rows.select("text"), width)), "shingle_sets")
    nodes = staged(signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("id")), "distinct_sets")
    entries = signed.join(spread(nodes.select("id")), F.col("doc_id") == F.col("id")).select("id", "needed", F.explode("firsts").alias("shingle"))
    members = staged(_gathered(entries), "jaccard_regions")
    # Most documents meet no other, so this leaves few texts to send around.
    texts = staged(rows.join(spread(members.select(F.col("id").alias("doc_id")).distinct()), "doc_id"), "jaccard_texts")
    groups = connected_components(jaccard_links(texts, members, percent, width))
    component_of = nodes.join(spread(groups), nodes["id"] == groups["node"], "left").select("digest", F.coalesce("component", "id").alias("component"))
    return signed.select("doc_id", "n_shingles", "digest").join(spread(component_of), "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
