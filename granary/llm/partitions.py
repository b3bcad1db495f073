"""Nearest neighbours through learned partitions.

The neighbour graph of a sample is cut into parts of nearly equal size, and a
small classifier learns which part a vector belongs to.  Every vector is filed
under its most probable part.  A query is compared with all vectors of its most
probable parts, by exact cosine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from granary.session import stage_table

# Vectors that the partitions are learned from, at most; drawn by a hash of their ids.
SAMPLE_ROWS = 8192
BLOCK_ROWS = 2048


@dataclass(frozen=True)
class Partitioner:
    """Softmax classifier on unit vectors."""

    weights: np.ndarray
    bias: np.ndarray

    def parts(self, units: np.ndarray, probes: int) -> np.ndarray:
        """The most probable parts of each vector, best first."""
        scores = units @ self.weights + self.bias
        return np.argsort(-scores, axis=1, kind="stable")[:, :probes]


def neighbour_graph(units: np.ndarray, neighbours: int) -> np.ndarray:
    """The nearest other rows of each row."""
    found = []
    for at in range(0, len(units), 256):
        near = units[at : at + 256] @ units.T
        near[np.arange(len(near)), at + np.arange(len(near))] = -np.inf
        found.append(np.argpartition(-near, neighbours - 1, axis=1)[:, :neighbours])
    return np.concatenate(found)


def balanced_parts(units: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15, slack: float = 1.1) -> np.ndarray:
    """Cut the graph into parts that keep neighbours together and hold at most ``slack`` times the mean.

    Starts from equal halves along the direction of largest spread, again and
    again, then lets nodes move to the part where most of their neighbours are,
    those with the strongest wish first, while there is room.
    """
    n = len(units)
    part = np.zeros(n, np.int64)
    groups = [(np.arange(n), parts)]
    label = 0
    while groups:
        rows, count = groups.pop()
        if count == 1:
            part[rows] = label
            label += 1
            continue
        own = units[rows] - units[rows].mean(0)
        direction = np.linalg.eigh(own.T @ own)[1][:, -1]
        order = rows[np.argsort(own @ direction, kind="stable")]
        left = count // 2
        cut = len(rows) * left // count
        groups += [(order[:cut], left), (order[cut:], count - left)]
    room = int(np.ceil(slack * n / parts))
    links = np.concatenate([np.stack([np.repeat(np.arange(n), graph.shape[1]), graph.ravel()], 1)] * 2)
    links[len(links) // 2 :] = links[len(links) // 2 :, ::-1]
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (links[:, 0], part[links[:, 1]]), 1)
        wish = votes.argmax(1)
        gain = votes[np.arange(n), wish] - votes[np.arange(n), part]
        size = np.bincount(part, minlength=parts)
        moved = 0
        for i in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if size[wish[i]] < room:
                size[part[i]] -= 1
                size[wish[i]] += 1
                part[i] = wish[i]
                moved += 1
        if not moved:
            break
    return part


def learn_partitions(vectors: np.ndarray, parts: int, neighbours: int = 10, steps: int = 300) -> Partitioner:
    """Fit the partitions on sample vectors (finite, not zero)."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    n, width = units.shape
    parts = max(1, min(parts, n // (2 * neighbours)))
    weights, bias = np.zeros((width, parts)), np.zeros(parts)
    if parts > 1:
        part = balanced_parts(units, neighbour_graph(units, neighbours), parts)
        target = np.eye(parts)[part]
        moments = [np.zeros((width + 1, parts)), np.zeros((width + 1, parts))]
        inputs = np.hstack([units, np.ones((n, 1))])
        both = np.zeros((width + 1, parts))
        for step in range(1, steps + 1):  # Adam on the whole sample
            scores = inputs @ both
            chance = np.exp(scores - scores.max(1, keepdims=True))
            chance /= chance.sum(1, keepdims=True)
            slope = inputs.T @ (chance - target) / n + 1e-5 * both
            moments = [0.9 * moments[0] + 0.1 * slope, 0.999 * moments[1] + 0.001 * slope**2]
            both -= 0.3 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, bias = both[:-1], both[-1]
    return Partitioner(weights, bias)


def probes_for(partitioner: Partitioner, vectors: np.ndarray, recall: float, neighbours: int = 5) -> int:
    """How many parts a query must search so that ``recall`` of the sample's nearest neighbours lie there."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    if len(units) <= neighbours:
        return len(partitioner.bias)
    route = partitioner.parts(units, len(partitioner.bias))
    near = neighbour_graph(units, neighbours)
    place = np.argsort(route, axis=1)  # of each part on a vector's route
    steps = np.take_along_axis(place, route[:, 0][near], axis=1)
    return int(np.quantile(steps, recall, method="higher")) + 1


def nearest(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` rows with the largest cosine for each query (ties to smaller ids), without rows of the query's own id."""
    row_norms, query_norms = (np.sqrt((x * x).sum(1)) for x in (rows, queries))
    rough = (queries @ rows.T) / (query_norms[:, None] * row_norms)
    rough[query_ids[:, None] == ids] = -np.inf
    found = []
    for i, line in enumerate(rough):
        least = np.partition(line, -k)[-k] if len(line) > k else -np.inf
        near = np.flatnonzero((line >= least - 1e-9) & (line > -np.inf))
        # Summed row by row, equal vectors get equal scores, which a matrix product doesn't promise.
        score = (rows[near] * queries[i]).sum(1) / (row_norms[near] * query_norms[i])
        best = np.lexsort((ids[near], -score))[:k]
        found.append((np.full(len(best), query_ids[i]), ids[near][best], score[best]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (query_ids[:0], ids[:0], np.empty(0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def search_neighbours(
    vectors: DataFrame, is_query, k: int = 5, parts: int = 16, recall: float = 0.96, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest found vectors, by cosine, of each row for which the condition ``is_query`` holds.

    The partitions are learned from about SAMPLE_ROWS rows; every row is filed
    and searched.  A query searches as many parts as the sample needs to reach
    ``recall``.  Parts are searched in blocks of bounded size, so a part with
    very many (or equal) vectors is spread over tasks.

    Returns ``query_id``, ``rank`` (from 1), the found id and ``score``, ties
    to the smaller id.  Rows with a null id, and vectors that are null, empty,
    zero, of another length than most or hold a null or not finite component,
    take no part.  An id that repeats among the queries is searched once, with
    one of its vectors; rows with the query's id are not found.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query")).where(F.col("id").isNotNull() & sound)
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    if width is None:
        return empty
    rows = rows.where(F.size("vector") == width.width)
    share = min(1.0, SAMPLE_ROWS / width["count"])
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").toArrow()
    sample = _matrix(drawn.column(0))
    if not len(sample):
        sample = np.ones((1, width.width))
    partitioner = learn_partitions(sample, parts)
    probes = probes_for(partitioner, sample, recall)

    def file_under(batches):
        for batch in batches:
            units = _matrix(pa.chunked_array([batch.column(1)]))
            if len(units):
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                route = partitioner.parts(units, probes).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(route), pa.list_(pa.int32()))], ["id", "vector", "is_query", "route"])

    kind = rows.schema["vector"].dataType.simpleString()
    filed = stage_table(rows.mapInArrow(file_under, f"id bigint, vector {kind}, is_query boolean, route array<int>"), "filed-vectors")
    asked = filed.where("is_query").dropDuplicates(["id"]).select("id", "vector", F.explode("route").alias("part"))

    def blocks(frame: DataFrame) -> dict[int, int]:  # at most one entry per part
        return {r.part: -(-r["count"] // BLOCK_ROWS) for r in frame.groupBy("part").count().collect()}

    filed = filed.select("id", "vector", F.col("route")[0].alias("part"))
    row_blocks, query_blocks = blocks(filed), blocks(asked)

    def deal(frame: DataFrame, own: dict[int, int], other: dict[int, int], names: tuple[str, str]) -> DataFrame:
        """Each row goes to one block of its own side and meets every block of the other side."""
        count = lambda sizes: F.get(F.array(*(F.lit(sizes.get(p, 0)) for p in range(len(partitioner.bias)))), F.col("part"))
        dealt = frame.where(count(other) > 0).withColumn(names[0], F.pmod(F.xxhash64("id", F.lit(1)), count(own)).cast("int"))
        return dealt.withColumn(names[1], F.explode(F.sequence(F.lit(0), count(other) - 1)))

    left = deal(filed, row_blocks, query_blocks, ("row_block", "query_block"))
    right = deal(asked, query_blocks, row_blocks, ("query_block", "row_block"))

    def compare(own: pa.Table, asking: pa.Table) -> pa.Table:
        if not own.num_rows or not asking.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = nearest(_matrix(asking["vector"]), asking["id"].to_numpy(), _matrix(own["vector"]), own["id"].to_numpy(), k)
        return pa.table(dict(zip(("query_id", "id", "score"), found)))

    keys = ("part", "row_block", "query_block")
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, "query_id bigint, id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
