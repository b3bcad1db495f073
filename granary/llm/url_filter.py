"""URL rules applied through cascades of Bloom filters that are exact over the corpus.

A filter of the listed keys also lets some other keys through.  A second
filter holds those of them that occur in the corpus, a third the listed keys
that the second one holds by mistake, and so on until nothing is mistaken.  For
any key of the corpus the levels then say exactly whether it is listed, with no
join: the filters are constants of the expression.  Their size follows the
number of rules, not the number of URLs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.session import stage_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class BloomFilter:
    """One level: ``words`` holds the bits as 64-bit integers; ``salt`` keeps the levels' hashes apart."""

    words: tuple[int, ...]
    hashes: int
    salt: int

    def positions(self, key: Column) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(self.salt), F.lit(i)), F.lit(64 * len(self.words))) for i in range(self.hashes)]

    def may_hold(self, key: Column) -> Column:
        # A single string constant, which the optimizer turns into the array once.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        hit = F.lit(True)
        for at in self.positions(key):
            hit = hit & (F.getbit(F.get(words, F.floor(at / 64).cast("int")), (at % 64).cast("int")) == 1)
        return hit


def bloom_filter(keys: DataFrame, false_rate: float, salt: int) -> BloomFilter | None:
    """A filter of the distinct keys in the only column; None if there is no key."""
    count = keys.count()
    if not count:
        return None
    hashes = max(1, round(-math.log2(false_rate)))
    empty = BloomFilter((0,) * math.ceil(max(256, count * hashes / math.log(2)) / 64), hashes, salt)
    at = keys.select(F.explode(F.array(*empty.positions(F.col(keys.columns[0])))).alias("at"))
    word, bit = F.floor(F.col("at") / 64).alias("word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("at") % 64).cast("int"))
    bits = {r.word: r.bits for r in at.groupBy(word).agg(F.bit_or(bit).alias("bits")).collect()}  # at most one row per word
    return BloomFilter(tuple(bits.get(i, 0) for i in range(len(empty.words))), hashes, salt)


def filter_cascade(listed: DataFrame, universe: DataFrame, universe_size: int) -> list[BloomFilter]:
    """Levels that tell listed keys from all other keys of the universe without error.

    Both frames have one column ``key``; keys of the universe may repeat.
    """
    listed = stage_table(listed.where("key is not null").distinct(), "listed-keys")
    rate = min(0.5, max(1, listed.count()) / max(1, universe_size))
    levels = [bloom_filter(listed, rate, 0)]
    if levels[0] is None:
        return []
    inside = listed
    # The only pass over the universe; about as many false keys pass as are listed.
    outside = stage_table(universe.where(levels[0].may_hold(F.col("key"))).distinct().join(listed, "key", "left_anti"), "false-keys")
    while (level := bloom_filter(outside, 0.5, len(levels))) is not None:
        levels.append(level)
        inside, outside = outside, stage_table(inside.where(level.may_hold(F.col("key"))), "false-keys")
    return levels


def is_listed(key: Column, levels: list[BloomFilter]) -> Column:
    """Whether a key of the universe is listed; false for null."""
    answer = F.lit(False)
    for level in reversed(levels):
        answer = level.may_hold(key) & ~answer
    return F.coalesce(answer, F.lit(False))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for null or a text without ``://``."""
    parts = "://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def apply_url_rules(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Judge each URL by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule
    fits its host and all subdomains where the URL's path starts with the
    rule's.  Rows of ``rules`` with a null part mean nothing; a rule listed with
    both verdicts blocks.

    Adds ``host``, ``path``, ``rule`` (host and path of the rule, or null) and
    ``verdict`` to every row, in place of columns of those names.  URLs that no
    rule fits, null ones among them, get ``default``.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("key"), F.size(F.split("host", "[.]")).alias("labels"), F.length("path").alias("length"), "verdict"
    )
    shapes = rules.agg(F.collect_set("labels").alias("labels"), F.collect_set("length").alias("lengths")).first()
    host, path = host_and_path(F.col(url_col))
    judged = pages.withColumns({"host": host, "path": path})
    # Ends of the host and starts of the path as long as some rule's.
    keys = F.flatten(
        F.transform(
            F.array(*map(F.lit, shapes.labels)).cast("array<int>"),
            lambda labels: F.transform(
                F.array(*map(F.lit, shapes.lengths)).cast("array<int>"),
                lambda length: F.when(
                    (F.size(F.split("host", "[.]")) >= labels) & (F.length("path") >= length),
                    F.concat(F.call_function("substring_index", F.col("host"), F.lit("."), -labels), F.substr("path", F.lit(1), length)),
                ),
            ),
        )
    )
    universe = judged.select(F.explode(keys).alias("key")).where("key is not null")
    size = universe.count()
    levels = {v: filter_cascade(rules.where(F.col("verdict") == v).select("key"), universe, size) for v in ("block", "allow")}
    fitting = F.filter(keys, lambda key: is_listed(key, levels["block"]) | is_listed(key, levels["allow"]))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("length"), key.alias("key")))).getField("key")
    judged = judged.withColumn("rule", longest)
    verdict = F.when(F.col("rule").isNull(), default).when(is_listed(F.col("rule"), levels["block"]), "block").otherwise("allow")
    return judged.withColumn("verdict", verdict)
