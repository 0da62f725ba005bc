"""Byte-level BPE: exact encoding in linear time, and decoding."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeflat.llm.staging import text_or_empty

#: How byte-level vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by a worker, and the longest one; beyond that they are encoded afresh.
CACHED_WORDS, CACHED_LENGTH = 500_000, 64


def parse_ranks(ranks: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, from lines that hold a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


class ByteBPE(dict):
    """Encoder for a table of ranks; as a dict it maps words met so far to their packed ids.

    Merging pairs by rank gives exactly one sequence of tokens in which every two neighbours are
    compatible: encoding their joined bytes would give the same two tokens again. So a word is
    covered from the left with the longest token at each place, stepping back to shorter ones where
    neighbours do not fit. Answers on neighbours are remembered.
    """

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__()
        self.ids = parse_ranks(ranks)
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.find_words = regex.compile(pattern).findall
        self.halves: dict[int, tuple[int, int]] = {}
        self.joined: dict[tuple[int, int], int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.matcher = ahocorasick.Automaton()
        for rank, token in sorted(self.tokens.items()):
            parts = self._merge(token, rank) if len(token) > 1 else [rank]
            if len(parts) > 2:
                continue  # no merge leads to this token, so it can only be a whole word
            if len(parts) == 2:
                self.halves[rank] = (parts[0], parts[1])
                self.joined[parts[0], parts[1]] = rank
            self.matcher.add_word(token.decode("latin-1"), rank)
        self.matcher.make_automaton()
        self.lengths = {rank: len(token) for rank, token in self.tokens.items()}
        #: The longest other token that each token starts with, or -1.
        self.shorter = {
            rank: next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if self.matcher.exists(token[:n].decode("latin-1"))), -1)
            for rank, token in self.tokens.items()
        }

    def _merge(self, token: bytes, below: int) -> list[int]:
        """Merge single bytes by rank, using only ranks under ``below``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, i = min((self.ids.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ids[p] for p in parts]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge ever crosses the border between two tokens.

        Undo the merges of both, latest first. A pair that meets at the border would have merged,
        had its rank come before the merge that was undone last on either side.
        """
        a, b, until, answer = left, right, len(self.ids) + 1, True
        while True:
            if self.joined.get((a, b), until) < until:
                answer = False
                break
            # Of equal merges the one further left comes first, so on the right side the border
            # pair wins a tie against the merge that was undone.
            if a > b and a in self.halves or b not in self.halves:
                if a not in self.halves:
                    break
                until, a = a, self.halves[a][1]
            else:
                until, b = b + 1, self.halves[b][0]
        self.fits[left, right] = answer
        return answer

    def encode_word(self, word: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if word in self.ids:
            return [self.ids[word]]
        size, lengths, fits, shorter = len(word), self.lengths, self.fits, self.shorter
        longest = [-1] * size  # the token that starts at each place; longer ones end, and come, later
        for end, rank in self.matcher.iter(word.decode("latin-1")):
            longest[end - lengths[rank] + 1] = rank
        ids: list[int] = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while at < size:
            while token >= 0:
                after = at + lengths[token]
                if after not in dead and (not ids or (fits[ids[-1], token] if (ids[-1], token) in fits else self._compatible(ids[-1], token))):
                    break
                token = shorter[token]
            if token >= 0:
                ids.append(token)
                at = after
                token = longest[at] if at < size else -1
            else:
                # Nothing fits from here: never come back, and try a shorter token before it.
                dead.add(at)
                last = ids.pop()
                at -= lengths[last]
                token = shorter[last]
        return ids

    def __missing__(self, word: str) -> bytes:
        packed = np.array(self.encode_word(word.encode()), dtype="<u4").tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.find_words(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> ByteBPE:
    """The encoder of a rank file's content, built once in each Python process."""
    return ByteBPE(ranks)


def read_ranks(path: str) -> bytes:
    """Content of a rank file, as :func:`parse_ranks` takes it."""
    with open(path, "rb") as file:
        return file.read()


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text; returns doc_id and ids (packed little-endian unsigned 32-bit).

    The rank file is read once by the driver and broadcast; its size is that of a vocabulary. Null and
    empty texts have no ids. Repeated rows are encoded one by one.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks.value)
        for batch in batches:
            for part in slices(batch):
                ids = [bpe.encode(text.as_py()) for text in part["text"]]
                yield pa.record_batch([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text")).mapInArrow(encode, "doc_id long, ids binary")


def slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Pieces of a batch, so that the results held at once stay small beside long texts."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every whole text: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks.value)
        for batch in batches:
            rows = []
            for ids in batch["ids"]:
                packed = ids.as_py()
                rows.append((len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(bpe.decode(packed)).hexdigest()))
            n, ids_digest, text_digest = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(ids_digest, pa.string()), pa.array(text_digest, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encode_documents(docs, ranks_path).mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
