"""Near-duplicate documents by SimHash fingerprints, found through anchor points of a covering code.

A document's fingerprint is the bitwise majority of the hashes of its word
shingles.  Two documents are linked if their fingerprints differ in a few bits.
Links are found at anchors: the words of a perfect code, of which every
fingerprint has one within the covering radius.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.components import connected_components
from granary.session import stage_table

SHINGLES_AT_ONCE = 1 << 16
FINGERPRINTS_PER_GROUP = 200_000


def fingerprint(text: bytes, words: int, seed: int) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 if it has no word."""
    tokens = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    count = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        n = min(SHINGLES_AT_ONCE, count - at)
        part = tokens[at : at + n + words - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(words)))) if len(tokens) > words else [b" ".join(tokens)]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", n)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, text_col: str, words: int, seed: int) -> DataFrame:
    """Add ``fingerprint`` (the 64 bits as a signed integer) and drop the text."""
    rest = [c for c in docs.columns if c != text_col]
    rows = docs.select(*rest, F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text"))

    def scan(batches):
        for batch in batches:
            bits = [fingerprint(x, words, seed) for x in batch.column(len(rest)).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.array(bits, np.uint64).view(np.int64))], [*rest, "fingerprint"]
            )

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]]
    return rows.mapInArrow(scan, ", ".join([*fields, "fingerprint bigint"]))


@cache
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Syndromes of the bytes at the three places of a 23-bit word, and the error (3 bits at most) of each syndrome."""
    generator = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1

    def syndrome(word: int) -> int:
        for k in range(22, 10, -1):
            if word >> k & 1:
                word ^= generator << (k - 11)
        return word

    places = np.array([[syndrome((v << 8 * k) & 0x7FFFFF) for v in range(256)] for k in range(3)], np.int64)
    errors = np.zeros(2048, np.int64)
    for size in range(4):
        for bits in combinations(range(23), size):
            word = sum(1 << b for b in bits)
            errors[syndrome(word)] = word
    return places, errors


def anchor(points: np.ndarray) -> np.ndarray:
    """The nearest word of the covering code for each 64-bit point (uint64).

    The code is the product of two binary Golay codes (23 bits, radius 3 each)
    and six repetition codes (3 bits, radius 1 each).
    """
    places, errors = _golay()
    out = np.zeros(points.shape, np.uint64)
    for shift in (0, 23):
        word = (points >> np.uint64(shift) & np.uint64(0x7FFFFF)).astype(np.int64)
        near = word ^ errors[places[0][word & 255] ^ places[1][word >> 8 & 255] ^ places[2][word >> 16]]
        out |= near.astype(np.uint64) << np.uint64(shift)
    a, b, c = (points >> np.uint64(46 + k) & np.uint64(0o111111) for k in range(3))
    return out | ((a & b) | (a & c) | (b & c)) << np.uint64(46)


def flips(count: int) -> np.ndarray:
    """Every 64-bit word with at most ``count`` bits set."""
    return np.array([sum(1 << b for b in bits) for n in range(count + 1) for bits in combinations(range(64), n)], np.uint64)


def anchors_in_reach(points: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (index of a point, anchor): the anchors of all words that differ from the point in up to ``reach`` bits."""
    found = np.sort(anchor(points[:, None] ^ flips(reach)[None, :]), axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    return np.nonzero(new)[0], found[new]


def _roots(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of linked members: every member points to the smallest of its component."""
    while True:
        x, y = parent[a], parent[b]
        if (x == y).all():
            return parent
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))
        while (parent[parent] != parent).any():
            parent = parent[parent]


def link_members(anchors: np.ndarray, points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (point, root) that connect all points of an anchor whose distance allows it, one per point at most.

    Small anchors compare each member with every later one.  An anchor with
    more members than a point has neighbours looks those neighbours up instead,
    so the work stays in proportion to the members.
    """
    order = np.lexsort((points, anchors))
    anchors, points = anchors[order], points[order]
    start = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    size = np.diff(np.append(start, len(anchors)))
    parent = np.arange(len(points))
    near = flips(distance)[1:]
    small = np.repeat(size <= len(near), size)
    at = np.flatnonzero(small)
    lag = 1
    while len(at):
        at = at[at + lag < len(points)]
        at = at[anchors[at] == anchors[at + lag]]
        hit = at[np.bitwise_count(points[at] ^ points[at + lag]) <= distance]
        parent = _roots(parent, hit, hit + lag)
        lag += 1
    for k in np.flatnonzero(size > len(near)):
        own = points[start[k] : start[k] + size[k]]
        for flip in near:
            other = own ^ flip
            place = np.minimum(np.searchsorted(own, other), len(own) - 1)
            hit = np.flatnonzero(own[place] == other)
            parent = _roots(parent, start[k] + hit, start[k] + place[hit])
    linked = np.flatnonzero(parent != np.arange(len(points)))
    return points[linked], points[parent[linked]]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links between different fingerprints that connect all those within ``distance`` bits.

    ``prints`` holds each fingerprint once.  Of two fingerprints that differ in
    at most ``distance`` bits, both are within half of it of a common word
    between them, so both are copied to the anchor of that word: each goes to
    every anchor within the covering radius of a word in that reach.
    """
    reach = (distance + 1) // 2
    groups = max(1, prints.count() * 14 // FINGERPRINTS_PER_GROUP, int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def copies(batches):
        for batch in batches:
            points = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(points), 10_000):
                own = points[at : at + 10_000]
                row, near = anchors_in_reach(own, reach)
                yield pa.RecordBatch.from_arrays([pa.array(near.view(np.int64)), pa.array(own[row].view(np.int64))], ["anchor", "fingerprint"])

    def compare(table: pa.Table) -> pa.Table:
        a, b = link_members(*(table.column(c).to_numpy().view(np.uint64) for c in ("anchor", "fingerprint")), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    at_anchors = prints.select("fingerprint").mapInArrow(copies, "anchor bigint, fingerprint bigint")
    dealt = at_anchors.withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(groups)))
    return dealt.groupBy("part").applyInArrow(compare, "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 2, seed: int = 42, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The near-duplicate group of each document.

    Returns a row per input row with the id, a hash of the text
    (``text_hash``), the ``fingerprint`` as 16 hexadecimal digits and
    ``component_id``: the smallest id that links lead to, the document's own
    included.  Documents without words (null, empty or blank texts) have
    fingerprint 0 and are linked like any others.  Null ids are no group's
    smallest unless it has no other; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"), F.col(text_col).alias("text"))
    rows = stage_table(with_fingerprints(rows, "text", words, seed), "fingerprints")
    prints = stage_table(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints, distance))
    rooted = prints.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    smallest = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = stage_table(rooted.join(smallest, "component").select("fingerprint", "component_id"), "labels")
    return rows.join(labels, "fingerprint").select(
        F.col("id").alias(id_col), "text_hash", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
