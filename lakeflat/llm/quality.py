"""Document quality by weak supervision: simple rules vote, and their accuracies are learnt."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflat.llm.staging import staged, text_or_empty

SYMBOLS = "[#*$%&|<>]"
MARKS = r"[^\p{L}\p{N}\s]"
GOOD, BAD = 1, -1
#: Distinct words are counted in stretches of so many words.
STRETCH = 1000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def _words_in_repeated_windows(words: Column) -> Column:
    """How many words lie in a run of three words that occurs at least twice."""

    def covered(ordered: Column) -> Column:
        # Equal windows are neighbours in ``ordered``; each repeated one covers three words,
        # less those that the next repeated window covers too.
        same = lambda a, b: F.coalesce(F.get(ordered, a)["window"] == F.get(ordered, b)["window"], F.lit(False))
        repeated = F.filter(ordered, lambda w, i: same(i, i - 1) | same(i, i + 1))
        return _let(
            F.sort_array(F.transform(repeated, lambda w: w["place"])),
            lambda places: F.aggregate(
                F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))),
                F.lit(0), lambda total, n: total + n,
            ),
        )

    def count(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("window"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_let(ordered, covered))

    starts = F.slice(words, F.lit(1), F.size(words) - 2)
    windows = F.transform(starts, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(_let(windows, count))


def _distinct_words_by_stretch(words: Column) -> Column:
    """Distinct words of each stretch of ``STRETCH`` words, added up over the whole text.

    A text uses up its vocabulary as it grows, so its distinct words as a whole would tell its length.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(STRETCH))
    return F.aggregate(starts, F.lit(0), lambda total, start: total + F.size(F.array_distinct(F.slice(words, start, F.lit(STRETCH)))))


def text_statistics(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Counts that the rules look at, one row per document, beside doc_id and the columns ``keep``.

    n_words, n_distinct_words (those of each 1,000 words, added up), word_chars (characters in words),
    n_symbols (of ``#*$%&|<>``), n_marks (neither letters, digits nor white space), n_capitals (A-Z),
    n_lines (lines with a word), n_dup_lines (those equal to an earlier one) and n_repeat_words
    (words in a three-word window found twice or more). A null text has no words.
    """
    text = text_or_empty()
    words = docs.select("doc_id", *keep, text.alias("text"), F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return words.select(
        "doc_id", *keep,
        F.size("words").cast("long").alias("n_words"),
        _distinct_words_by_stretch(F.col("words")).cast("long").alias("n_distinct_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(MARKS)).cast("long").alias("n_marks"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("lines"),
        _words_in_repeated_windows(F.col("words")).cast("long").alias("n_repeat_words"),
    ).select("*", F.col("lines.n").alias("n_lines"), F.col("lines.dup").alias("n_dup_lines")).drop("lines")


def rule_votes() -> dict[str, Column]:
    """The rules over the columns of :func:`text_statistics`: 1 good, -1 bad, 0 abstains.

    The first four only recognise one kind of junk each, and abstain on everything else.
    """
    words, lines = F.nullif("n_words", F.lit(0)), F.nullif("n_lines", F.lit(0))
    bad_from = lambda value, bound: F.when(value >= bound, BAD).otherwise(0)
    marks, variety = F.col("n_marks") / words, F.col("n_distinct_words") / words
    return {
        "symbols": bad_from(F.col("n_symbols") / words, 0.2),
        "capitals": bad_from(F.col("n_capitals") / F.nullif("word_chars", F.lit(0)), 0.4),
        "repeated_words": bad_from(F.col("n_repeat_words") / words, 0.3),
        "repeated_lines": F.when(lines < 3, 0).otherwise(bad_from(F.col("n_dup_lines") / lines, 0.3)),
        "punctuation": F.when(marks <= 0.35, GOOD).when(marks >= 0.6, BAD).otherwise(0),
        "variety": F.when(variety >= 0.35, GOOD).when(variety <= 0.25, BAD).otherwise(0),
    }


#: For each rule and vote, its share among good and among bad documents.
Model = dict[str, dict[int, tuple[float, float]]]
VOTES = (GOOD, 0, BAD)


def _log_odds(model: Model, prior: float, votes: Sequence[int] = VOTES) -> Column:
    """Log odds that a document is good, given those of its votes that are among ``votes``."""
    total = F.lit(math.log(prior / (1 - prior)))
    for rule, shares in model.items():
        weight = {vote: math.log(shares[vote][0] / shares[vote][1]) for vote in votes}
        total = total + F.when(F.col(rule) == GOOD, weight[GOOD]).when(F.col(rule) == BAD, weight[BAD]).otherwise(weight.get(0, 0.0))
    return total


def fit_rule_accuracies(votes: DataFrame, rules: list[str], rounds: int = 30) -> tuple[Model, float]:
    """Learn without labels how each rule votes on good and on bad documents, by
    expectation-maximisation; returns these shares and the share of good documents.

    ``votes`` has a column per rule. Documents that voted alike are counted together first, so a
    round aggregates at most 3 ** len(rules) rows, whatever the size of the corpus. Shares are
    smoothed by one document per vote. The fit starts from rules that are mostly right, which tells
    the two groups apart, and ends when the share of good documents moves by less than 0.0001. With
    no documents the starting values remain.
    """
    patterns = staged(votes.groupBy(*rules).count(), "vote_patterns").coalesce(1)
    model: Model = {rule: {GOOD: (0.7, 0.3), 0: (0.25, 0.3), BAD: (0.05, 0.4)} for rule in rules}
    prior = 0.8
    for _ in range(rounds):
        good = F.col("count") / (1 + F.exp(-_log_odds(model, prior)))
        sums = [F.sum("good").alias("good"), F.sum("count").alias("all")]
        for i, rule in enumerate(rules):
            for vote in VOTES:
                voted = F.col(rule) == vote
                sums.append(F.struct(F.sum(F.when(voted, F.col("good"))), F.sum(F.when(voted, F.col("count")))).alias(f"{i},{vote}"))
        seen = patterns.withColumn("good", good).agg(*sums).first()
        if not seen["all"]:
            break
        all_good, all_bad = seen["good"] + len(VOTES), seen["all"] - seen["good"] + len(VOTES)
        for i, rule in enumerate(rules):
            for vote in VOTES:
                on_good, both = (x or 0 for x in seen[f"{i},{vote}"])
                model[rule][vote] = ((on_good + 1) / all_good, (both - on_good + 1) / all_bad)
        before, prior = prior, all_good / (all_good + all_bad)
        if abs(prior - before) < 1e-4:
            break
    return model, prior


def judge_quality(
    docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5, keep_from: float = 0.5, keep: Sequence[str] = ()
) -> DataFrame:
    """Judge every document; returns its statistics, p_good, base_failed and kept, and the columns ``keep``.

    A document fails outright (base_failed) with fewer than ``min_words`` words, or when more than
    the share ``max_repeated`` of them lies in repeated three-word windows. The others are kept if
    the posterior probability that they are good is at least ``keep_from``. Only votes for good or bad
    count towards it: where a rule hardly ever abstains, an abstention would weigh as much as a vote.

    Empty and null texts fail. Rows repeated under one doc_id are judged one by one, alike. An
    empty table gives an empty result.
    """
    seen = staged(text_statistics(docs, keep).withColumns(rule_votes()), "text_statistics")
    rules = list(rule_votes())
    model, prior = fit_rule_accuracies(seen, rules)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        seen.withColumn("p_good", 1 / (1 + F.exp(-_log_odds(model, prior, votes=(GOOD, BAD)))))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= keep_from))
    )


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that :func:`judge_quality` keeps, with all their columns.

    Documents pass through whole, in one column that clashes with no statistic, so that none has to be
    shuffled to meet its verdict.
    """
    whole = docs.select("doc_id", "text", F.struct("*").alias("_document"))
    return judge_quality(whole, keep=["_document"]).where("kept").select("_document.*")
