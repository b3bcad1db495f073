"""Phrases whose words stand together far more often than chance, by dynamic itemset counting.

The corpus is dealt into shards that are scanned in a cycle.  Single words are
counted from the first shard on.  A longer phrase starts to be counted as soon
as both phrases that it has without its last and without its first word have
reached the threshold, at whatever shard that is, and until each shard has been
scanned once since then.  Phrases of all lengths are so counted in the same
scans, each over exactly one full cycle.

Which phrases have reached the threshold, and after which scan, is kept in a
table of fixed size that hashes share.  A clash can only start a phrase too
early: it is then counted in vain, or over another full cycle, never wrongly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.text_arrays import cut_long, slices
from granary.session import drop_table, scratch_path, stage_table

SHARDS = 2
# Places of the table of one phrase length; each phrase has three of them.
PLACES = 1 << 23
NEVER = 255
WORD, BLANK, BREAK = 0, 1, 2
KINDS = np.full(256, WORD, np.uint8)
KINDS[[9, 32]] = BLANK
KINDS[[*range(10, 14), *b".,;:!?"]] = BREAK
PIECE_END = re.compile("[.,;:!?\n-\r]")
COUNTS = "lang string, size int, phrase string, last int, n bigint"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _hashes(strings: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, strings), np.uint64, len(strings))


def _longer(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases from those without their last word and those of their last word."""
    return _mixed(first * np.uint64(0x9E3779B97F4A7C15) + last)


def _places(hashes: np.ndarray, places: int) -> list[np.ndarray]:
    return [((hashes >> np.uint64(shift)) % np.uint64(places)).astype(np.int64) for shift in (0, 17, 34)]


@dataclass
class Reached:
    """After which scan each phrase of one length has reached the threshold, by the places of its hash."""

    scans: np.ndarray

    def of(self, hashes: np.ndarray) -> np.ndarray:
        return np.maximum.reduce([self.scans[p] for p in _places(hashes, len(self.scans))])

    def add(self, blocks: np.ndarray, bits: np.ndarray, scan: int) -> bool:
        """Note the places of phrases that have reached the threshold, given in blocks of 32; whether any is new."""
        table = np.zeros(len(self.scans) // 32, "<u4")
        table[blocks] = bits
        new = np.unpackbits(table.view(np.uint8), bitorder="little").view(bool) & (self.scans == NEVER)
        self.scans[new] = scan
        return bool(new.any())


class Words:
    """The words of some texts in order, with the language and the piece of text that each stands in."""

    def __init__(self, texts: list[str], langs: list[str]):
        encoded = [t.encode() for t in texts]
        data = b"\n".join([*encoded, b""]).lower()  # on bytes, this lowers A to Z only
        kinds = KINDS[np.frombuffer(data, np.uint8)]
        word = np.concatenate([[False], kinds == WORD, [False]])
        edges = np.flatnonzero(word[1:] != word[:-1])
        starts = edges[::2]
        # Every second token is a word, the others are what stands between words.
        offsets = pa.py_buffer(np.append(edges, len(data)).astype(np.int64))
        tokens = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges), [None, offsets, pa.py_buffer(data)])
        coded = tokens.take(pa.array(np.arange(0, len(edges), 2))).dictionary_encode()
        self.strings = coded.dictionary
        self.word = coded.indices.to_numpy().astype(np.int64)
        self.piece = np.cumsum(kinds == BREAK)[starts]
        self.langs, own = np.unique(np.array(langs, object), return_inverse=True)
        ends = np.cumsum(np.fromiter((len(t) + 1 for t in encoded), np.int64, len(encoded)))
        lang = own[np.searchsorted(ends, starts, side="right")]
        self.number = np.unique(lang * (len(self.strings) + 1) + self.word, return_inverse=True)[1]  # per word and language
        self.lang = self.langs[lang]
        self.word_hashes = _hashes(self.strings.to_pylist())[self.word]
        self.hashes = _longer(_hashes([x.encode() for x in self.langs])[lang], self.word_hashes)

    def tally(self, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Of the phrases at ``starts``, one place of each different one, and how often it occurs."""
        number = self.number[starts]
        for i in range(1, size):
            number = np.unique(number, return_inverse=True)[1] * len(self.number) + self.number[starts + i]
        _, first, n = np.unique(number, return_index=True, return_counts=True)
        return starts[first], n

    def phrases(self, starts: np.ndarray, size: int) -> pa.Array:
        words = [self.strings.take(pa.array(self.word[starts + i])) for i in range(size)]
        joined = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary()))
        return joined.cast(pa.large_string()).cast(pa.string())


def active_phrases(words: Words, reached: list[Reached], scan: int, shards: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each number of words, where the phrases stand that this scan counts, and the last scan for the phrase at each place."""
    hashes = words.hashes
    since = np.full(len(hashes), -1)  # the scan after which the phrase became active; single words are so from the start
    for size in range(1, len(reached) + 2):
        if size > 1:
            last = size - 1
            parts = reached[size - 2].of(hashes)
            since = np.where(words.piece[:-last] == words.piece[last:], np.maximum(parts[:-1], parts[1:]), NEVER).astype(np.int64)
            hashes = _longer(hashes[:-1], words.word_hashes[last:])
        yield size, np.flatnonzero((since < scan) & (scan <= since + shards)), since + shards
        if len(hashes) < 2:
            return


def _scan(reached: list[Reached], scan: int, shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(lang, part) for lang, text in zip(*(c.to_pylist() for c in batch.columns)) for part in cut_long(text, PIECE_END)]
            langs, texts = map(list, zip(*parts)) if parts else ([], [])
            for a, b in slices(texts):
                words = Words(texts[a:b], langs[a:b])
                for size, starts, last in active_phrases(words, reached, scan, shards):
                    starts, n = words.tally(starts, size)
                    sizes, last = np.full(len(n), size, np.int32), last[starts].astype(np.int32)
                    columns = [pa.array(words.lang[starts], pa.string()), pa.array(sizes), words.phrases(starts, size), pa.array(last), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "last", "n"])

    return count


def _filled_places(places: int):
    """The places of phrases, as blocks of 32 with a bit for each place."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.column(1).to_numpy()
            hashes = _hashes([x.encode() for x in batch.column(0).to_pylist()])
            words = [p.encode().split(b" ") for p in batch.column(2).to_pylist()]
            for i in range(int(size.max(initial=0))):
                hashes = np.where(size > i, _longer(hashes, _hashes([w[i] if i < len(w) else b"" for w in words])), hashes)
            at = np.concatenate(_places(hashes, places))
            columns = [pa.array(np.tile(size, 3)), pa.array(at // 32), pa.array(np.int64(1) << (at % 32))]
            yield pa.RecordBatch.from_arrays(columns, ["size", "block", "bits"])

    return fill


def _note_reached(frequent: DataFrame, reached: list[Reached], scan: int) -> bool:
    """Enter phrases that have reached the threshold; whether any is new.  The driver gets no more than the table's bits."""
    blocks = frequent.select("lang", "size", "phrase").mapInArrow(_filled_places(len(reached[0].scans)), "size int, block bigint, bits bigint")
    found = blocks.groupBy("size", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    return any([reached[size - 1].add(own["block"].to_numpy(), own["bits"].to_numpy(), scan) for size, own in found.groupby("size")])


def count_phrases(
    docs: DataFrame, threshold: int, longest: int, shards: int = SHARDS, places: int = PLACES, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang"
) -> tuple[DataFrame, DataFrame]:
    """Count the phrases of up to ``longest`` words that occur ``threshold`` times or more, per language.

    Words are lower-cased (A to Z) and end at blanks and tabs; a phrase spans
    no punctuation or line end.  Returns the phrases (``lang``, ``size``: number
    of words, ``phrase``, ``n``) and the number of words of each language
    (``lang``, ``n``).  A null text is empty, a null language ``und``.
    ``places`` should be some twenty times the number of frequent phrases of a
    length; with less, more rare phrases are counted in vain.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.pmod(F.xxhash64(id_col), F.lit(shards)).alias("shard"), F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    corpus = []
    for shard in range(shards):
        corpus.append(scratch_path(spark, "phrase-shard"))
        rows.where(F.col("shard") == shard).drop("shard").write.parquet(corpus[-1])

    reached = [Reached(np.full(places, NEVER, np.uint8)) for _ in range(1, longest)]
    done, open_counts, totals, snapshot = [], None, None, None
    scan, last_new = 0, -1
    while scan <= last_new + shards:
        found = spark.read.parquet(corpus[scan % shards]).mapInArrow(_scan(reached, scan, shards), COUNTS)
        found = found if open_counts is None else found.unionByName(open_counts)
        earlier, snapshot = snapshot, scratch_path(spark, "phrase-counts")
        found.groupBy("lang", "size", "phrase", "last").agg(F.sum("n").alias("n")).write.parquet(snapshot)
        if earlier:
            drop_table(spark, earlier)
        counts = spark.read.parquet(snapshot)
        frequent = counts.where(F.col("n") >= threshold)
        # Phrases that have seen each shard once are done; rare ones are not needed any more.
        done.append(stage_table(frequent.where(F.col("last") == scan).drop("last"), "phrases"))
        open_counts = counts.where(F.col("last") > scan)
        if scan == shards - 1:
            totals = stage_table(counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n")), "words")
        if longest > 1 and _note_reached(frequent.where(F.col("size") < longest), reached, scan):
            last_new = scan
        scan += 1
    for path in (*corpus, snapshot):
        drop_table(spark, path)
    return reduce(DataFrame.unionByName, done), totals


def mine_collocations(
    docs: DataFrame, threshold: int = 10, longest: int = 3, top: int = 2000, covered: int = 50, id_col: str = "doc_id", text_col: str = "text",
    lang_col: str = "lang", shards: int = SHARDS, places: int = PLACES,
) -> DataFrame:
    """Each language's ``top`` phrases by how much more often their parts stand together than alone.

    A phrase that occurs ``a`` times is cut in two after each of its words but
    the last.  With parts that occur ``l`` and ``r`` times a cut scores
    floor(1000000 * a * a / (l * r)); the lowest score counts, of equal ones that
    of the first cut.  A phrase is left out if a longer one that contains it
    occurs at least ``covered`` percent as often.  Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and
    ``score``.  Exact for phrases that occur up to 10**16 times.
    """
    frequent, totals = count_phrases(docs, threshold, longest, shards, places, id_col, text_col, lang_col)
    phrases = frequent.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))

    inside = "flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(words, i, s), ' '))))"
    longer = phrases.where("size > 2").select("lang", F.explode(F.expr(inside)).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    cuts = kept.select("lang", "phrase", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("array_join(slice(words, 1, k), ' ')")).withColumn("rest", F.expr("array_join(slice(words, k + 1, size - k), ' ')"))
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    cuts = cuts.withColumn("score", F.expr("(1000000 * cast(a as decimal(16)) * cast(a as decimal(16))) div (cast(l as decimal(19)) * cast(r as decimal(19)))"))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
