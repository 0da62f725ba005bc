"""Groups of similar texts against comparing every two documents. The texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from lakeflat.llm import jaccard


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)} if words else set()


def expected(texts, percent, width):
    sets = [shingles(text, width) for text in texts]
    component = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    return {i: (len(a), component[i]) for i, a in enumerate(sets)}


def found(frame):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in frame.collect()}


def test_frequent_shingles_are_told_apart_by_search_in_their_order():
    rng = random.Random(5)
    for size in (0, 1, 50):
        frequent = np.array(sorted(rng.sample(range(100), size)), np.uint64) + np.uint64(2**63)
        values = np.array([0, *rng.choices(range(100), k=60), 2**62], np.uint64) + np.uint64(2**63)
        assert jaccard.contained(values, frequent).tolist() == [v in set(frequent.tolist()) for v in values.tolist()]
    assert jaccard.contained(values[:0], frequent).tolist() == []
