import numpy as np
import pytest
from pyspark.sql import functions as F

from granary.llm import partitions
from granary.llm.partitions import balanced_parts, learn_partitions, neighbour_graph, probes_for, search_neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def brute_force(rows, queries, k):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float32).astype(float)
    norms = np.sqrt((vectors**2).sum(1))
    out = {}
    for q in queries:
        own = vectors[ids == q][0]
        score = (vectors * own).sum(1) / norms / np.sqrt((own**2).sum())
        order = [j for j in np.lexsort((ids, -np.round(score, 12))) if ids[j] != q][:k]
        out[q] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def clustered(n, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, 16))
    return centres[rng.integers(0, 20, n)] + 0.4 * rng.normal(size=(n, 16))


def test_parts_are_balanced_and_keep_neighbours():
    x = clustered(2000)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = neighbour_graph(x, 8)
    part = balanced_parts(x, graph, 8)
    assert np.bincount(part, minlength=8).max() <= 1.1 * 2000 / 8 + 1
    assert (part[graph] == part[:, None]).mean() > 0.75
    learned = learn_partitions(x, 8)
    assert probes_for(learned, x, 0.95) < 6


@pytest.mark.parametrize("block", [100, 2048])
def test_recall_and_scores(spark, monkeypatch, block):
    monkeypatch.setattr(partitions, "BLOCK_ROWS", block)
    monkeypatch.setattr(partitions, "SAMPLE_ROWS", 1500)
    x = clustered(3000, 1)
    x[1000:1400] = x[50]  # many equal vectors
    rows = [(i, [float(v) for v in x[i]]) for i in range(len(x))]
    got = search_neighbours(spark.createDataFrame([(*r, "s") for r in rows], SCHEMA), F.col("vec_id") % 50 == 0).collect()
    expected = brute_force(rows, range(0, 3000, 50), 5)
    found = {q: {} for q in expected}
    for r in got:
        found[r.query_id][r.rank] = (r.vec_id, r.score)
    assert all(sorted(f) == [1, 2, 3, 4, 5] for f in found.values())
    hits = [len({i for i, _ in expected[q]} & {i for i, _ in found[q].values()}) for q in expected]
    assert sum(hits) / (5 * len(expected)) >= 0.9
    assert [found[50][r][0] for r in range(1, 6)] == [1000, 1001, 1002, 1003, 1004]
    for q, f in found.items():
        known = dict(brute_force(rows, [q], 3000)[q])
        assert all(abs(known[i] - s) < 1e-12 for i, s in f.values())


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.1]), (2, None), (3, []), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0]), (None, [1.0, 0.0]), (50, [0.0, 2.0]), (50, [0.0, 2.0])]
    frame = spark.createDataFrame([(*r, "s") for r in rows], SCHEMA)
    got = sorted((r.query_id, r.rank, r.vec_id) for r in search_neighbours(frame, F.col("vec_id") % 50 == 0).collect())
    assert got == [(0, 1, 1), (0, 2, 50), (0, 3, 50), (50, 1, 1), (50, 2, 0)]
    assert search_neighbours(frame.limit(0), F.lit(True)).count() == 0
    assert search_neighbours(frame.where("vec_id = 0"), F.lit(True)).count() == 0
