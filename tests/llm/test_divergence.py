"""Comparison of sources against a version that counts every term for itself. The texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from lakeflat.llm.divergence import audit_sources, term_counts, words_of
from lakeflat.llm.perfect_hash import PerfectHash

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, item string, value long"


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def expected(rows, min_docs, top):
    """Every share and difference in whole numbers, term by term."""
    rows = [(text, lang or "", source or "") for _, text, lang, source, *_ in rows]
    out = set()
    for lang in {lang for _, lang, _ in rows}:
        own = [(terms_of(text), source) for text, at, source in rows if at == lang]
        used = Counter(term for terms, _ in own for term in set(terms))
        kept = [term for term, n in used.items() if n >= min_docs]
        counts = {source: Counter() for _, source in own}
        for terms, source in own:
            counts[source].update(terms)
        whole = sum(counts.values(), Counter())

        def shares(count):
            below = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 2) // below for t in kept}

        p, q = {source: shares(count) for source, count in counts.items()}, shares(whole)
        differ = lambda a, b: (a - b) ** 2 // (a + b)
        for source in counts:
            pairs = [(-sum(differ(p[source][t], p[other][t]) for t in kept), other.encode()) for other in counts if other != source]
            terms = [(-differ(p[source][t], q[t]), t.encode()) for t in kept if counts[source][t] and p[source][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def table(spark, seed=1):
    rng = random.Random(seed)
    words = ["Alpha", "beta", "don't", "naïve", "İstanbul", "東京", "x_y", "GAMMA", "delta", "a-b", "Éa", "zz9", "same", "tie", "eit"]
    rows = [
        (i, " ".join(rng.choices(words, [1 + i % 3 * (w % 2) for w in range(len(words))], k=rng.randint(0, 40))), rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "c", "d é", None]), "x", 1)
        for i in range(300)
    ]
    odd = [(300, None, "en", "only null", "x", 1), (301, "rare words", "xx", "one", "x", 1), (302, "", "xx", "two", "x", 1), (303, "beta " * 50_000, "en", "long", "x", 1)]
    return rows + odd + rows[:20]


def test_divergence_equals_counting_every_term(spark):
    rows = table(spark)
    found = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(5)).select("lang", "source", "part", "item", "value", "rank")
    assert {tuple(r) for r in found.collect()} == expected(rows, 10, 10)


def test_an_empty_table_gives_an_empty_result(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_vocabulary_in_many_loads_counts_the_same(spark):
    rows = spark.createDataFrame([("en", "s", "one two two"), ("en", "t", "two three"), ("de", "s", "two")], "lang string, source string, text string")
    terms = spark.createDataFrame([("en", "one"), ("en", "two"), ("en", "three"), ("de", "two")], "lang string, term string")
    counts, slots = term_counts(rows, terms, shard_bytes=20, load_bytes=1)
    found = {tuple(r) for r in counts.join(slots, ["lang", "shard", "slot"]).select("lang", "source", "term", "n").collect()}
    assert found == {("en", "s", "one", 1), ("en", "s", "two", 2), ("en", "t", "two", 1), ("en", "t", "three", 1), ("de", "s", "two", 1)}


def test_perfect_hash_numbers_each_word_once_and_knows_no_other():
    words = [f"w{i}".encode() for i in range(20_000)]
    built = PerfectHash.of(words)
    assert sorted(built.numbers(words).tolist()) == list(range(20_000))
    assert [built.words()[i] for i in built.numbers(words[:50])] == words[:50]
    assert set(built.numbers([f"v{i}".encode() for i in range(20_000)]).tolist()) == {-1}
    assert PerfectHash.of([]).numbers([b"a"]).tolist() == [-1]


def test_words_are_runs_of_letters_and_of_characters_beyond_ascii():
    text = "Don't STOP [naïve]_İx 東京9a\x00b{c}\x7fd\x85e f"
    assert [w.decode() for w in words_of(text)] == terms_of(text)
