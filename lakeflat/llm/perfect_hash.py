"""Minimal perfect hashes: each of n known words gets its own number below n, and other words are told apart."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

MIX = np.uint64(0xBF58476D1CE4E5B9)


def _hashes(words: list[bytes], seed: int) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in words), np.uint64, len(words))


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """A new place below ``size`` for every hash on each level."""
    mixed = (hashes ^ np.uint64(level * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)) * MIX
    mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX
    return ((mixed >> np.uint64(16)) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """Levels of bits: a word's number is that of its bit on the first level where it met no other word.

    The words are stored in the order of their numbers, so that a look-up can compare them.
    """

    seed: int
    levels: list[np.ndarray]
    stored: bytes
    ends: np.ndarray

    @classmethod
    def of(cls, words: list[bytes]) -> PerfectHash:
        seed = 0
        while len(np.unique(left := _hashes(words, seed))) < len(words):
            seed += 1
        levels = []
        hashes = left
        while len(left):
            size = -(-2 * len(left) // 64) * 64
            places = _places(left, len(levels), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[places]]
        found = cls(seed, levels, b"", np.zeros(0, np.int64))
        found._count()
        ordered = [b""] * len(words)
        for word, number in zip(words, found._numbers(hashes).tolist()):
            ordered[number] = word
        found.stored, found.ends = b"".join(ordered), np.cumsum([len(word) for word in ordered], dtype=np.int64)
        return found

    def _count(self) -> None:
        """Bits before each word of 64, over all levels."""
        before = np.cumsum(np.append(0, np.bitwise_count(np.concatenate([np.zeros(0, np.uint64), *self.levels])).astype(np.int64)))
        self.before = np.split(before, np.cumsum([len(level) for level in self.levels]))

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        numbers, left = np.full(len(hashes), -1), np.arange(len(hashes))
        for i, (level, before) in enumerate(zip(self.levels, self.before)):
            places = _places(hashes[left], i, 64 * len(level))
            words, bit = level[places >> 6], (places & 63).astype(np.uint64)
            hit = (words >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(words & ((np.uint64(1) << bit) - np.uint64(1)))
            numbers[left[hit]] = (before[places >> 6] + lower)[hit]
            left = left[~hit]
        return numbers

    def words(self) -> list[bytes]:
        return [self.stored[start:end] for start, end in zip([0, *self.ends.tolist()], self.ends.tolist())]

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, or -1 for words that are not stored."""
        numbers, ends = self._numbers(_hashes(words, self.seed)), self.ends
        for i, (word, number) in enumerate(zip(words, numbers.tolist())):
            if number >= 0:
                end = ends[number]
                if self.stored[end - len(word) : end] != word or (ends[number - 1] if number else 0) != end - len(word):
                    numbers[i] = -1
        return numbers
