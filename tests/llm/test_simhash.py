import random
import re
from itertools import combinations

import numpy as np
import xxhash

from granary.llm import simhash
from granary.llm.components import connected_components


def plain_fingerprint(text: str) -> int:
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], distance: int) -> dict[int, int]:
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {i: root(i) for i in prints}


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    rng = random.Random(9)
    words = ["alpha", "beta", "gamma", "DELTA", "été", "it's", "x y", "\x1c"]
    base = [rng.choices(words, k=400) for _ in range(12)]
    texts = [None, "", " \n", "one", "one two", "One\ttwo", "one two three"]
    for _ in range(300):
        copy = list(rng.choice(base))
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    monkeypatch.setattr(simhash, "SHINGLES_AT_ONCE", 100)
    docs = spark.createDataFrame([(i + 5, t, "a", "b") for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string, id string")
    prints = {i + 5: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = plain_components(prints, 2)
    assert len(set(expected.values())) > 10 and len({*prints.values()}) > len(set(expected.values()))
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: int(r.fingerprint, 16) for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == expected


def test_points_in_reach_share_an_anchor():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2**64, 500, dtype=np.uint64)
    y = x ^ simhash.flips(2)[rng.integers(0, 2081, len(x))]
    near = []
    for points in (x, y):
        of = [set() for _ in points]
        for i, a in zip(*simhash.anchors_in_reach(points, 1)):
            of[i].add(a)
        near.append(of)
    assert all(a & b for a, b in zip(*near))


def test_crowded_anchor_is_linked_like_a_small_one():
    rng = np.random.default_rng(1)
    points = np.unique(rng.choice(simhash.flips(3), 6000) & np.uint64(0xFFFFFF))
    crowd = np.concatenate([points, rng.integers(0, 2**64, 3000, dtype=np.uint64)])
    crowd = np.unique(crowd)
    a, b = simhash.link_members(np.zeros(len(crowd), np.uint64), crowd, 2)
    assert len(crowd) > 2080
    # All points with few bits set hang together: a path leads through their common subsets.
    assert len(set(a.tolist()) | set(b.tolist())) == len(points)
    assert len(set(b.tolist())) == 1


def test_components_of_random_graphs(spark):
    rng = random.Random(8)
    nodes = range(400)
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(260)] + [(i, i + 1) for i in range(1000, 1100)] + [(2000, i) for i in range(2001, 2100)]
    parent = {i: i for e in edges for i in e}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(parent[a], parent[b])
            changed |= parent[a] != low or parent[b] != low
            parent[a] = parent[b] = low
    got = connected_components(spark.createDataFrame([*edges, (None, 3), (7, None)], "a bigint, b bigint"))
    assert {r.node: r.component for r in got.collect()} == {n: p for n, p in parent.items() if n != p}


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "other words here")], "doc_id bigint, text string")
    got = sorted((str(r.doc_id), str(r.component_id)) for r in simhash.near_duplicates(docs).collect())
    assert got == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
