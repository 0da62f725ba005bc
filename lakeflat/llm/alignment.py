"""How two tokenisers cut the same texts, and which of their tokens stand for each other.

Every pair of tokens that covers a common byte is a link. An inverted index says where each pair occurs:
per block of documents it holds bitmaps of documents, one for each binary digit of the number of links
that the pair has in a document. Counting bits gives the corpus-wide counts, and walking the bitmaps
once more brings these back to the documents, so that no table has a row for each link.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.llm.byte_bpe import parse_ranks, read_ranks
from lakeflat.llm.katz import packed, unpacked
from lakeflat.llm.packing import encoded
from lakeflat.llm.staging import staged, text_or_empty

#: A key of the index: the pair, then the word of 64 documents in its block, then the binary digit.
WORD_BITS, DIGIT_BITS = 16, 6
#: Text that is tokenised at once, and text of one block, in bytes. Longer documents stand alone.
SLICE_BYTES, BLOCK_BYTES = 1 << 20, 12 << 20
DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
BLOCK = f"block long, docs array<struct<{DOCUMENT.replace(' ', ':').replace(',:', ',')}>>, pairs array<struct<pair:long,n_docs:long,n_links:long>>, keys binary, bits binary"


def _spelling(size: int, inner: str, last: str) -> np.ndarray:
    """Bytes of every id in decimal, followed by one of two marks; rows 2 id and 2 id + 1, filled up with zeros."""
    texts = np.array([f"{i}{mark}".encode() for i in range(size) for mark in (inner, last)])
    return texts.view(np.uint8).reshape(len(texts), -1)


class TokenPairs:
    """Both tokenisers, with the bytes of their tokens."""

    def __init__(self, ranks: bytes, model: bytes):
        self.ranks = ranks
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        tokens = {rank: token for token, rank in parse_ranks(ranks).items()}
        self.a_lengths = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)], np.int64)
        self.b_bytes = [self._piece(i) for i in range(self.pieces.get_piece_size())]
        self.b_lengths = np.array([len(piece) for piece in self.b_bytes], np.int64)
        self.a_spelling = _spelling(len(self.a_lengths), ",", "|")
        self.b_spelling = _spelling(len(self.b_lengths), ",", ";")

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:-1], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenisers, or none if one of them does not keep every byte."""
        if text:
            a = np.frombuffer(encoded(f" {text}", self.ranks), "<u4").astype(np.int64)
            b = self.pieces.encode(text)
            if b"".join(map(self.b_bytes.__getitem__, b)) == f" {text}".encode():
                return a, np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


@lru_cache(maxsize=1)
def token_pairs(ranks: bytes, model: bytes) -> TokenPairs:
    """The two tokenisers, loaded once in each Python process."""
    return TokenPairs(ranks, model)


@dataclass
class Aligned:
    """The texts of a slice aligned at once: a line of figures for each text, and all links as text and pair."""

    documents: list[tuple]
    text_of: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, texts: list[str], both: TokenPairs) -> Aligned:
        """Lay all texts end to end. Both tokenisers cut that line at the ends of their tokens; each
        stretch between two cuts lies in one token of either, which makes it a link."""
        ids = [both.encode(text) for text in texts]
        n_a, n_b = (np.array([len(x[side]) for x in ids], np.int64) for side in (0, 1))
        a, b = (np.concatenate([x[side] for x in ids]) for side in (0, 1))
        a_ends, b_ends = np.cumsum(both.a_lengths[a]), np.cumsum(both.b_lengths[b])
        size = int(a_ends[-1]) if len(a_ends) else 0
        a_cuts, b_cuts = np.zeros(size + 1, bool), np.zeros(size + 1, bool)
        a_cuts[a_ends], b_cuts[b_ends] = True, True
        cuts = np.flatnonzero(a_cuts | b_cuts)
        a_of, b_of = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        last_a, last_b = b_cuts[a_ends], a_cuts[b_ends]

        text_ends = np.cumsum(n_a)
        text_of = np.searchsorted(text_ends, a_of, side="right")
        groups = np.bincount(np.repeat(np.arange(len(texts)), n_a)[last_a], minlength=len(texts))
        links = np.bincount(text_of, minlength=len(texts))
        digests = cls._digests(both, a, b, last_a, last_b, n_a, n_b)
        documents = list(zip(n_a.tolist(), n_b.tolist(), groups.tolist(), links.tolist(), digests))
        return cls(documents, text_of, a[a_of] * len(both.b_lengths) + b[b_of])

    @staticmethod
    def _digests(both, a, b, last_a, last_b, n_a, n_b) -> list[str]:
        """Digest of every text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        first_a, first_b = (np.append(0, np.flatnonzero(last) + 1) for last in (last_a, last_b))
        a_group, b_group = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        width = max(both.a_spelling.shape[1], both.b_spelling.shape[1])
        written = np.zeros((len(a) + len(b), width), np.uint8)
        written[np.arange(len(a)) + first_b[a_group], : both.a_spelling.shape[1]] = both.a_spelling[2 * a + last_a]
        written[np.arange(len(b)) + first_a[b_group + 1], : both.b_spelling.shape[1]] = both.b_spelling[2 * b + last_b]
        ends = np.cumsum(np.append(0, np.count_nonzero(written, axis=1)))[np.append(0, np.cumsum(n_a + n_b))]
        line = written[written != 0].tobytes()
        return [hashlib.sha256(line[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(ends, ends[1:])]


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)


def _merged(keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One entry for each key: the union of its bitmaps."""
    order = np.argsort(keys, kind="stable")
    keys, bits = keys[order], bits[order]
    starts = _starts(keys)
    return keys[starts], np.bitwise_or.reduceat(bits, starts) if len(starts) else bits


def bitmaps(pairs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index entries for links given as pair and place of the document: non-zero words of all bitmaps."""
    found, times = np.unique((pairs << (WORD_BITS + 6)) | places, return_counts=True)
    words = (found >> 6) << DIGIT_BITS
    bits = np.uint64(1) << (found & 63).astype(np.uint64)
    digits = range(int(times.max()).bit_length() if len(times) else 0)
    held = [(times >> digit) & 1 == 1 for digit in digits]
    keys = [words[has] | digit for digit, has in zip(digits, held)]
    return _merged(np.concatenate([np.zeros(0, np.int64), *keys]), np.concatenate([np.zeros(0, np.uint64), *(bits[has] for has in held)]))


def counted(keys: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each pair of an index with the number of its documents and of its links."""
    pairs = keys >> (WORD_BITS + DIGIT_BITS)
    starts = _starts(pairs)
    if not len(starts):
        return pairs, pairs, pairs
    links = np.add.reduceat(np.bitwise_count(bits).astype(np.int64) << (keys & (1 << DIGIT_BITS) - 1), starts)
    words = _starts(keys >> DIGIT_BITS)
    anywhere = np.bitwise_count(np.bitwise_or.reduceat(bits, words)).astype(np.int64)
    return pairs[starts], np.add.reduceat(anywhere, np.searchsorted(words, starts)), links


class Block:
    """Documents of one task, gathered until their texts reach the size of a block."""

    def __init__(self):
        self.documents, self.keys, self.bits, self.size = [], [], [], 0

    def add(self, ids: list[int], texts: list[str], both: TokenPairs) -> None:
        aligned = Aligned.of(texts, both)
        keys, bits = bitmaps(aligned.pairs, aligned.text_of + len(self.documents))
        self.keys.append(keys)
        self.bits.append(bits)
        self.documents.extend((i, *figures) for i, figures in zip(ids, aligned.documents))
        self.size += sum(map(len, texts))

    @property
    def full(self) -> bool:
        return self.size >= BLOCK_BYTES or len(self.documents) >= 1 << (WORD_BITS + 5)

    def row(self, number: int) -> pa.RecordBatch:
        keys, bits = _merged(np.concatenate(self.keys), np.concatenate(self.bits))
        names = [column.split()[0] for column in DOCUMENT.split(", ")]
        documents = pa.StructArray.from_arrays([pa.array(x) for x in zip(*self.documents)], names)
        pairs = pa.StructArray.from_arrays([pa.array(x) for x in counted(keys, bits)], ["pair", "n_docs", "n_links"])
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
        steps = packed(np.diff(keys, prepend=0))
        return pa.record_batch(
            [pa.array([number], pa.int64()), one(documents), one(pairs), pa.array([steps]), pa.array([bits.tobytes()])],
            ["block", "docs", "pairs", "keys", "bits"],
        )


def _blocks(ranks, model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = token_pairs(ranks.value, model.value)
        number, block, ids, texts, size = TaskContext.get().partitionId() << 32, Block(), [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= SLICE_BYTES or len(texts) >= 1 << 12:
                    block.add(ids, texts, both)
                    ids, texts, size = [], [], 0
                    if block.full:
                        yield block.row(number)
                        number, block = number + 1, Block()
        if texts:
            block.add(ids, texts, both)
        if block.documents:
            yield block.row(number)

    return run


def _scored(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Bring the corpus-wide counts of a block's pairs back to its documents by walking the bitmaps."""
    documents = pa.Table.from_struct_array(blocks["docs"].combine_chunks().flatten())
    keys = np.cumsum(unpacked(blocks["keys"][0].as_py()).astype(np.int64))
    bits = np.frombuffer(blocks["bits"][0].as_py(), "<u8")
    answers = answers.sort_by("pair")
    at = np.searchsorted(answers["pair"].to_numpy(), keys >> (WORD_BITS + DIGIT_BITS))
    count, best = answers["count"].to_numpy()[at], answers["best"].to_numpy()[at].astype(np.int64)
    word, digit = (keys >> DIGIT_BITS) & (1 << WORD_BITS) - 1, keys & (1 << DIGIT_BITS) - 1
    n_best, count_sum = np.zeros(documents.num_rows, np.int64), np.zeros(documents.num_rows, np.int64)
    for start in range(0, len(bits), 1 << 16):
        part = slice(start, start + (1 << 16))
        entry, bit = np.nonzero(np.unpackbits(bits[part].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
        entry += start
        place = word[entry] * 64 + bit
        np.add.at(n_best, place, best[entry] << digit[entry])
        np.add.at(count_sum, place, count[entry] << digit[entry])
    return documents.append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))


@dataclass
class Alignment:
    """``pairs``: a, b, n_docs and n_links of every pair of ids. ``documents``: figures of every document."""

    pairs: DataFrame
    documents: DataFrame


def align_tokenizers(docs: DataFrame, ranks_path: str, model_path: str) -> Alignment:
    """Align the tokens of a byte-level BPE vocabulary (A) and of a piece model (B) in every whole text.

    Both encode the text behind one space, without special tokens. Byte offsets at which tokens of both
    end cut a text into groups; a link is a token of A and one of B that share a byte. For each document:
    n_a, n_b, n_groups, n_links, n_best (links whose pair has the most links of all pairs with that id
    of B), count_sum (corpus-wide links of its pairs, summed over its links) and groups_sha256.

    Texts that are null or empty, or that the piece model changes, have no tokens: all figures are zero and the
    digest is empty. Repeated rows count each. An empty table gives empty results. A task holds
    some 30 times the text of a slice or of its longest document.
    """
    context = docs.sparkSession.sparkContext
    ranks, model = context.broadcast(read_ranks(ranks_path)), context.broadcast(read_ranks(model_path))
    n_pieces = len(token_pairs(ranks.value, model.value).b_bytes)
    rows = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    blocks = staged(rows.mapInArrow(_blocks(ranks, model), BLOCK), "alignment_blocks")
    held = blocks.select(F.col("block").alias("asking"), F.inline("pairs"))
    counts = staged(held.groupBy("pair").agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links")), "token_pairs")
    # One row for each id of the piece vocabulary, so it is small enough to broadcast.
    most = counts.groupBy((F.col("pair") % n_pieces).alias("b")).agg(F.max("n_links").alias("most"))
    scores = counts.withColumn("b", F.col("pair") % n_pieces).join(F.broadcast(most), "b")
    scores = scores.select("pair", F.col("n_links").alias("count"), (F.col("n_links") == F.col("most")).alias("best"))
    answers = held.select("asking", "pair").join(scores, "pair")
    documents = (
        blocks.select("block", "docs", "keys", "bits").groupBy("block").cogroup(answers.groupBy("asking"))
        .applyInArrow(_scored, f"{DOCUMENT}, n_best long, count_sum long")
    )
    pairs = counts.select(F.expr(f"pair div {n_pieces}").alias("a"), (F.col("pair") % n_pieces).alias("b"), "n_docs", "n_links")
    return Alignment(pairs, documents)
