"""Credentials in texts: known formats, and other strings that pass for random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflat.llm.staging import text_or_empty

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A greedy run passes a minimum length exactly when the pattern with that minimum matches it.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
#: Unbroken runs of 20 or more characters with a letter among them.
RANDOM = r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}+"
#: The hundred most common pairs of neighbouring letters in English words; other European languages share most.
COMMON_PAIRS = (
    "th he in er an re on at en nd ti es or te of ed is it al ar st to nt ng se ha as ou io le ve co me de hi ri ro ic ne ea "
    "ra ce li ch ll be ma si om ur ca el ta la ns di fo ho pe ec pr no ct us ac ot il tr ly nc et ut ss so rs un lo wa ge ie "
    "wh ee wi em ad ol rt po we na ul ni ts mo ow pa im mi ai sh ir su"
).split()
#: Neighbours that tell something: not two digits, nor a small letter and a capital, where a new word may begin.
NEIGHBOURS = "(?=[A-Za-z0-9]{2})(?![0-9]{2}|[a-z][A-Z])"
FAMILIAR = f"{NEIGHBOURS}(?i:(?={'|'.join(COMMON_PAIRS)}))"
#: Up to this share of an ordinary string's neighbours are no common pair of letters.
UNFAMILIAR_SHARE = 0.3
KINDS = ("assign", "access", "hex", "random")
#: Alphabets of the encodings told apart, narrowest first; the last one fits every candidate.
ENCODINGS = (
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    ("^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[A-Z0-9]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"),
    ("^[a-z0-9]+$", "abcdefghijklmnopqrstuvwxyz0123456789"),
    ("^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("^", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _found(text: Column, pattern: str, kind: int, value: Column | None = None) -> Column:
    """Spans of the pattern's matches, from the lengths of what stands between and in them.

    ``value`` may hold, match by match, strings of which those under 6 characters disqualify theirs.
    """
    between, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), 0)
    steps = F.arrays_zip(
        F.transform(between, lambda x: F.char_length(x)).alias("gap"),
        F.transform(matches, lambda x: F.char_length(x)).alias("size"),
        (F.transform(value, lambda x: F.char_length(x)) if value is not None else F.transform(matches, lambda x: F.lit(6))).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(done: Column, step: Column) -> Column:
        begin = done["at"] + step["gap"]
        span = F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), (begin + step["size"]).alias("end")))
        return F.struct(
            (begin + F.coalesce(step["size"], F.lit(0))).alias("at"),
            F.when(step["value"] >= 6, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return F.when(text.rlike(pattern), F.aggregate(steps, start, add)["spans"]).otherwise(F.array().cast(SPANS))


def _tail(z: Column) -> Column:
    """Upper tail of the normal distribution, by its logistic approximation."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070566 * z * z * z))


def randomness_p_value(value: Column) -> Column:
    """How likely a random string of the same encoding and length looks as uneven as ``value``.

    The encoding is the narrowest alphabet that holds all characters. Three tests run on it: a
    chi-squared test of uniform use of the alphabet, a runs test on the alphabet's halves, and the
    correlation of neighbouring characters. The result is the smallest p-value times three.
    """
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(value.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    plain = F.translate(value, "-_", "+/")

    def tests(x: Column) -> Column:
        k, n = F.char_length(x["alphabet"]), F.char_length(x["plain"])
        places = F.transform(F.split(x["plain"], ""), lambda c: F.instr(x["alphabet"], c).cast("double") - 1)
        return F.get(F.transform(F.array(F.struct(k.alias("k"), n.alias("n"), places.alias("places"), x["alphabet"].alias("alphabet"), x["plain"].alias("plain"))), _smallest), 0)

    return F.get(F.transform(F.array(F.struct(alphabet.alias("alphabet"), plain.alias("plain"))), tests), 0)


def _smallest(x: Column) -> Column:
    k, n, places = x["k"], x["n"], x["places"]
    total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, b: a + b)
    counts = F.transform(F.split(x["alphabet"], ""), lambda c: (n - F.char_length(F.replace(x["plain"], c, F.lit("")))).cast("double"))
    chi, free = total(F.transform(counts, lambda c: c * c)) * k / n - n, (k - 1).cast("double")
    uneven = (F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
    high = F.transform(places, lambda p: F.when(p * 2 >= k, 1.0).otherwise(0.0))
    ones = total(high)
    zeros = n - ones
    changes = total(F.transform(high, lambda h, i: F.when(h != F.get(high, i - 1), 1.0).otherwise(0.0)))
    expected = 2 * ones * zeros / n
    runs = F.when(expected > 0, F.abs(changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.25)))).otherwise(F.sqrt(n.cast("double")))
    mean = total(places) / n
    spread = total(F.transform(places, lambda p: (p - mean) * (p - mean)))
    serial = total(F.transform(places, lambda p, i: F.coalesce((p - mean) * (F.get(places, i + 1) - mean), F.lit(0.0))))
    correlation = F.when(spread > 0, F.abs(serial / spread) * F.sqrt(n.cast("double"))).otherwise(F.sqrt(n.cast("double")))
    return F.least(F.lit(1.0), 3 * F.least(_tail(uneven), 2 * _tail(runs), 2 * _tail(correlation)))


def ordinary_p_value(value: Column) -> Column:
    """How likely an ordinary string, such as an identifier or a path, has neighbours as unfamiliar.

    Words make neighbouring characters depend on each other, chance does not. The result is Chernoff's
    bound on the binomial tail, so longer strings need less of an excess.
    """
    n, q = F.regexp_count(value, F.lit(NEIGHBOURS)), UNFAMILIAR_SHARE
    x = 1 - F.try_divide(F.regexp_count(value, F.lit(FAMILIAR)), n)
    surplus = x * F.log(x / q) + F.when(x < 1, (1 - x) * F.log((1 - x) / (1 - q))).otherwise(0.0)
    return F.when(x > q, F.exp(-n * surplus)).otherwise(1.0)


def _length_class(value: Column) -> Column:
    """Strings are judged among those of about their length: 20 to 31, 32 to 63, and so on."""
    return F.floor(F.log2(F.char_length(value).cast("double")))


def _evidence(value: Column, uneven: float = 0.001) -> Column:
    """Evidence that a string is a random key, in tenths of a decimal power of its p-value, up to 300.

    It is 0 for a string that a random one of its encoding is as uneven as in fewer than ``uneven`` of all cases.
    """
    tenths = F.least(F.lit(300), F.floor(-10 * F.log10(F.greatest(ordinary_p_value(value), F.lit(1e-300)))))
    return F.when(tenths < 10, 0).when(randomness_p_value(value) < uneven, 0).otherwise(tenths).cast("int")


def _candidates(text: Column) -> Column:
    return F.when(text.rlike(RANDOM), F.regexp_extract_all(text, F.lit(RANDOM), 0)).otherwise(F.array().cast("array<string>"))


def evidence_needed(docs: DataFrame, rate: float) -> dict[int, int]:
    """For each length class, the evidence from which a string is taken for a key.

    Long strings show more clearly what they are than short ones, so each class is controlled by itself:
    Benjamini and Hochberg's rule holds the expected share of ordinary strings among those reported at
    ``rate``. Every different string counts once, however often it is copied. The rule runs on counts by
    evidence, at most 301 for a class. Classes without a key are left out.
    """
    values = docs.select(F.explode(_candidates(text_or_empty())).alias("value")).distinct()
    counted = values.groupBy(_length_class(F.col("value")).alias("length_class"), _evidence(F.col("value")).alias("evidence")).count()
    by_class = "PARTITION BY length_class"
    share = F.expr(f"sum(count) OVER ({by_class} ORDER BY evidence DESC) / sum(count) OVER ({by_class})")
    passing = counted.withColumn("share", share).where((F.col("evidence") > 0) & (F.pow(F.lit(10.0), -F.col("evidence") / 10) <= rate * F.col("share")))
    return {row[0]: row[1] for row in passing.groupBy("length_class").agg(F.min("evidence")).collect()}


def find_secrets(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """Add ``base_spans`` and ``secret_spans`` to every document: arrays of (start, kind, end).

    Positions count characters, with the end exclusive; ``kind`` is an index into ``KINDS``. Base
    spans are assignments of a credential to a name, cloud access keys and long hexadecimal strings.
    Random spans are added for other unbroken strings that touch no base span, use their alphabet as
    evenly as chance would, and are unlike ordinary strings such as identifiers, paths and long words.
    ``rate`` bounds the expected share of ordinary strings among the random spans.

    Null texts count as empty and have no spans. Repeated rows get the same spans each. All columns
    are kept, but for existing ones of those two names, which are replaced.
    """
    text = text_or_empty()
    needed = evidence_needed(docs, rate)
    base = F.sort_array(F.concat(
        _found(text, ASSIGN, 0, F.regexp_extract_all(text, F.lit(ASSIGN), 2)), _found(text, ACCESS, 1), _found(text, HEX, 2)
    ))

    def looks_random(value: Column) -> Column:
        least = F.lit(None).cast("int")
        for length_class, evidence in needed.items():
            least = F.when(_length_class(value) == length_class, evidence).otherwise(least)
        return F.coalesce(_evidence(value) >= least, F.lit(False)) if needed else F.lit(False)

    def added(base_spans: Column) -> Column:
        found = _found(text, RANDOM, 3)
        return F.filter(found, lambda s: ~F.exists(base_spans, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
                        & looks_random(F.substring(text, s["start"] + 1, s["end"] - s["start"])))

    return docs.withColumn("base_spans", base).withColumn(
        "secret_spans", F.sort_array(F.concat("base_spans", added(F.col("base_spans"))))
    )


def redact_secrets(docs: DataFrame, mask: str = "[secret]", rate: float = 0.05) -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping spans by a single one.

    Documents without a secret stay as they are. Columns are those of the input.
    """
    text = F.col("text")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        fresh = (span["start"] >= state["at"]) & ((span["start"] > 0) | (state["at"] == 0))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["done"], between, F.lit(mask))).otherwise(state["done"]).alias("done"),
        )

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.substring(text, state["at"] + 1, F.char_length(text)))

    clean = F.when(F.size("secret_spans") > 0, F.aggregate("secret_spans", start, add, finish)).otherwise(text)
    found = find_secrets(docs.select("text", F.struct("*").alias("row")), rate)
    return found.select(*(clean.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
