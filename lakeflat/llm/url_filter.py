"""Allow or block URLs: host and path rules first, then a list looked up through a Bloom filter."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeflat.llm.staging import ascii_lower

#: Words of 64 bits in each block of the filter, and bits that a URL sets in each word.
WORDS, BITS_PER_WORD = 4, 2


def url_host(url: Column) -> Column:
    """Host after the first ``://``, A-Z in lower case; empty where the URL is null or has none."""
    return F.coalesce(ascii_lower(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """Path between the host and ``?``, ``#`` or the end; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One spelling per page: host without ``www.``, path without closing slashes, and the
    query without tracking parameters; scheme and fragment go."""
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, r"(^|&)(utm_[a-z]+|ref|gclid|fbclid)=[^&]*", ""), "^&", "")
    page = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""))
    return F.when(kept != "", F.concat(page, F.lit("?"), kept)).otherwise(page)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct (rule, verdict) of the longest fitting rule, else null.

    A rule is (verdict, "host/path"); it fits its host and all subdomains where the URL's path
    starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _probe(key: Column, blocks: int) -> list[Column]:
    """Block number, then for each word of the block the bits that the key sets."""
    bits = F.xxhash64(key, F.lit("bits"))
    words = []
    for w in range(WORDS):
        mask = F.lit(0).cast("long")
        for b in range(BITS_PER_WORD):
            place = F.shiftrightunsigned(bits, 6 * (w * BITS_PER_WORD + b)).bitwiseAND(F.lit(63))
            mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int")))
        words.append(mask.alias(f"word{w}"))
    return [F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block"), *words]


def bloom_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """Blocked Bloom filter of the column ``url_key``: one row of 256 bits for each used block."""
    return (
        keys.select(*_probe(F.col("url_key"), blocks))
        .groupBy("block")
        .agg(*(F.bit_or(f"word{w}").alias(f"set{w}") for w in range(WORDS)))
    )


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]], blocks: int = 1 << 15) -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule, verdict, listed.

    Where a rule fits, its verdict holds. Every other URL is blocked if its canonical form is in
    ``listed`` (column ``url``). A blocked Bloom filter of the list is broadcast; it has at most
    ``blocks`` rows of about 80 bytes whatever the length of the list, so its size is bounded. Only
    URLs that may be in it go on to the exact join, which removes the false positives; a list too
    long for the filter therefore costs time, never correctness.

    URLs that are null or have no ``://`` have an empty host and path, fit no rule and are allowed.
    Repeated pages are judged one by one; repeated or null list entries change nothing.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), canonical_url(F.col("url")).alias("url_key"))
    judged = split.withColumn("ruled", matching_rule(F.col("host"), F.col("path"), rules))
    keys = listed.select(canonical_url(F.col("url")).alias("url_key")).where("url_key <> ''").distinct()
    probed = judged.select("*", *_probe(F.col("url_key"), blocks)).join(F.broadcast(bloom_filter(keys, blocks)), "block", "left")
    may_hit = F.col("ruled").isNull()
    for w in range(WORDS):
        may_hit = may_hit & F.col(f"set{w}").isNotNull() & (F.col(f"set{w}").bitwiseAND(F.col(f"word{w}")) == F.col(f"word{w}"))
    probed = probed.withColumn("may_hit", F.coalesce(may_hit, F.lit(False)))
    columns = ["page_id", "host", "path", "ruled"]
    possible = probed.where("may_hit").select(*columns, "url_key")
    checked = possible.join(keys.withColumn("listed", F.lit(True)), "url_key", "left").select(*columns, F.coalesce("listed", F.lit(False)).alias("listed"))
    passed = probed.where("NOT may_hit").select(*columns, F.lit(False).alias("listed"))
    return checked.unionByName(passed).select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"),
        F.coalesce("ruled.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"), "listed",
    )
