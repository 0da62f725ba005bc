"""Toxicity by the nearest labelled examples, found through a block-max inverted index."""

from __future__ import annotations

import heapq
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.llm.staging import staged, text_or_empty

#: A word counts by its first letters, of both lengths, so that inflected forms count alike.
STARTS = (4, 5)
#: A word start that comes again and again says more: it makes a term of its own up to this often.
REPEATS = 4
Vector = dict[str, float]


def terms(text: str, known: frozenset[str] | None = None) -> set[str]:
    """Terms of a text: each word start with 1, and with 2, 3, ... if it occurs that often.

    With ``known``, only the terms in it; this is the quick way to look for a few in a long text.
    """
    words = re.findall(r"\w+", text.lower())
    if known is not None:
        heads = {term[1 : 1 + STARTS[0]] for term in known}
        words = [word for word in words if word[: STARTS[0]] in heads]
    counts = Counter(start for word in words for start in {word[:n] for n in STARTS})
    found = {f"{times}{start}" for start, n in counts.items() for times in range(1, min(n, REPEATS) + 1)}
    return found if known is None else found & known


@dataclass
class Example:
    """A labelled document as a unit vector of TF-IDF weights."""

    doc_id: int
    toxic: int
    vector: Vector


@dataclass
class BlockMaxIndex:
    """Exact search for the examples with the largest cosine to a query.

    Each term lists the blocks of examples that hold it, with its largest weight in the block. The sum
    of these bounds every cosine in a block, so blocks are read from the highest bound down until no
    other can change the result.
    """

    examples: list[Example]
    block_size: int = 32
    blocks: dict[str, dict[int, tuple[float, list[tuple[int, float]]]]] = field(default_factory=dict)

    def __post_init__(self):
        postings: dict[str, dict[int, list[tuple[int, float]]]] = defaultdict(lambda: defaultdict(list))
        for i, example in enumerate(self.examples):
            for term, weight in example.vector.items():
                postings[term][i // self.block_size].append((i, weight))
        self.blocks = {t: {b: (max(w for _, w in entries), entries) for b, entries in by.items()} for t, by in postings.items()}

    def nearest(self, query: Vector, k: int) -> list[tuple[float, Example]]:
        """The ``k`` examples with the largest positive cosine, ties in the examples' order."""
        bounds: Counter[int] = Counter()
        for term, weight in query.items():
            for block, (most, _) in self.blocks.get(term, {}).items():
                bounds[block] += weight * most
        best: list[tuple[float, int]] = []
        for block, bound in bounds.most_common():
            if len(best) == k and bound < best[0][0] - 1e-12:
                break
            cosines: Counter[int] = Counter()
            for term, weight in query.items():
                for i, other in self.blocks.get(term, {}).get(block, (0, ()))[1]:
                    cosines[i] += weight * other
            for i, cosine in cosines.items():
                entry = (round(cosine, 12), -i)
                if len(best) < k:
                    heapq.heappush(best, entry)
                elif entry > best[0]:
                    heapq.heapreplace(best, entry)
        return [(cosine, self.examples[-i]) for cosine, i in sorted(best, reverse=True)]


@dataclass
class ToxicityModel:
    """Examples that use telling words, the weights of these words, and what the others say."""

    index: BlockMaxIndex
    idf: Vector
    prior: float
    neighbours: int = 15
    known: frozenset[str] = frozenset()

    def vector(self, found: set[str]) -> Vector:
        norm = math.sqrt(sum(self.idf[term] ** 2 for term in found))
        return {term: self.idf[term] / norm for term in sorted(found)}

    def score(self, text: str) -> tuple[float, list[tuple[float, Example]]]:
        """Probability that a text is toxic, and the examples behind it.

        Neighbours vote with their cosine as weight. One further vote says how common toxic texts are
        among examples without any telling word; it stands alone for a text that has none either.
        """
        telling = terms(text, self.known)
        found = self.index.nearest(self.vector(telling), self.neighbours) if telling else []
        votes = sum(cosine * example.toxic for cosine, example in found)
        return (votes + self.prior) / (sum(cosine for cosine, _ in found) + 1), found


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 10_000, max_terms: int = 2_000, least_chi2: float = 20.0) -> ToxicityModel:
    """Learn from at most ``max_examples`` labelled documents, drawn by a hash of doc_id.

    Telling terms are those of which at least 7 in 10 documents are toxic and whose link with the label
    passes a chi-squared test at ``least_chi2``, high enough for a test of every word; the ``max_terms``
    strongest are used. Both bounds also bound what the driver and the broadcast hold.
    Labels that are null or belong to no document are left out. Without labels every text scores 0.
    """
    drawn = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, toxic, text in zip(*(batch[name] for name in ("doc_id", "toxic", "text"))):
                found = list(terms(text.as_py()))
                n = len(found)
                yield pa.record_batch(
                    [pa.array([doc_id.as_py()] * n, pa.int64()), pa.array([toxic.as_py()] * n, pa.int32()), pa.array(found, pa.string())],
                    ["doc_id", "toxic", "term"],
                )

    examples = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(drawn), "doc_id")
    size = examples.agg(F.count("*").alias("all"), F.sum("toxic").alias("toxic")).first()
    total, toxic = size["all"], size["toxic"] or 0
    rows = examples.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text")
    counts = staged(rows.mapInArrow(count, "doc_id long, toxic int, term string"), "toxicity_terms")
    seen = counts.groupBy("term").agg(F.count("*").alias("df"), F.sum("toxic").alias("hits"))
    rate = toxic / total if total else 0.0
    surplus = F.col("hits") - F.col("df") * rate
    chi2 = surplus * surplus * total / F.nullif(F.col("df") * (total - F.col("df")) * rate * (1 - rate), F.lit(0.0))
    telling = seen.where((F.col("hits") >= 0.7 * F.col("df")) & (chi2 >= least_chi2)).orderBy(chi2.desc(), "term").limit(max_terms).collect()
    idf = {row["term"]: 1 + math.log((total + 1) / (row["df"] + 1)) for row in telling}
    vectors: dict[tuple[int, int], set[str]] = defaultdict(set)
    for row in counts.where(F.col("term").isin(list(idf))).collect() if idf else []:
        vectors[row["doc_id"], row["toxic"]].add(row["term"])
    model = ToxicityModel(BlockMaxIndex([]), idf, 0.0, known=frozenset(idf))
    model.index = BlockMaxIndex([Example(doc_id, label, model.vector(v)) for (doc_id, label), v in sorted(vectors.items())])
    model.prior = (toxic - sum(label for _, label in vectors)) / max(1, total - len(vectors))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3, evidence: int = 3) -> DataFrame:
    """Score every whole text: doc_id, score, predicted and evidence (doc_id, cosine and label of the
    nearest examples). Null texts count as empty; repeated rows are scored one by one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = "array<struct<doc_id:long,cosine:double,toxic:int>>"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(text.as_py()) for text in batch["text"]]
            near = [[{"doc_id": e.doc_id, "cosine": c, "toxic": e.toxic} for c, e in examples[:evidence]] for _, examples in found]
            fields = pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("toxic", pa.int32())])
            yield pa.record_batch(
                [batch["doc_id"], pa.array([s for s, _ in found], pa.float64()), pa.array([int(s >= threshold) for s, _ in found], pa.int32()), pa.array(near, pa.list_(fields))],
                ["doc_id", "score", "predicted", "evidence"],
            )

    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return rows.mapInArrow(score, f"doc_id long, score double, predicted int, evidence {kind}")
