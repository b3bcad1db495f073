"""Reachability over parent and revision links.

Breadth-first search as a loop of distributed joins: each round joins the
frontier with the edge table and removes pairs already reached, so each
(start, node) pair keeps its least depth and cycles end.  Rounds are as many
as the longest chain, not the number of rows; each round's new pairs are
checkpointed, so lineage stays short and no pair is written twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.session import cut_lineage


def reachable(edges: DataFrame) -> DataFrame:
    """All (start, node, depth) reachable from each edge source by following edges.

    ``edges`` has columns ``src`` and ``dst`` (non-null).  Depth 1 is a
    direct edge.  A node without outgoing edges ends its chain but is listed.
    """
    edges = edges.select("src", "dst").distinct()
    frontier = cut_lineage(edges.select(F.col("src").alias("start"), F.col("dst").alias("node"), F.lit(1).alias("depth")))
    rounds = [frontier]
    while not frontier.isEmpty():
        result = reduce(DataFrame.unionByName, rounds)
        step = frontier.join(edges, frontier["node"] == edges["src"]).select(
            "start", F.col("dst").alias("node"), (F.col("depth") + 1).alias("depth")
        ).distinct()
        frontier = cut_lineage(step.join(result.select("start", "node"), ["start", "node"], "left_anti"))
        rounds.append(frontier)
    return reduce(DataFrame.unionByName, rounds)


def area_ancestry(areas: DataFrame) -> DataFrame:
    """Every enclosing area of every area: area_id, ancestor_id, depth (1 for the parent)."""
    edges = areas.filter(F.col("parent_id").isNotNull()).select(
        F.col("area_id").alias("src"), F.col("parent_id").alias("dst")
    )
    return reachable(edges).select(
        F.col("start").alias("area_id"), F.col("node").alias("ancestor_id"), F.col("depth").cast("int")
    )


def supersession_chains(files: DataFrame) -> DataFrame:
    """Every earlier file each delivered file replaces, directly or through revisions."""
    edges = files.filter(F.col("supersedes").isNotNull()).select(
        F.col("file_name").alias("src"), F.col("supersedes").alias("dst")
    )
    return reachable(edges).select(
        F.col("start").alias("file_name"), F.col("node").alias("replaced"), F.col("depth").cast("int")
    )


# Equivalent DuckDB SQL, used to test the query: enclosing areas by recursive walk with a cycle guard.
AREA_ANCESTRY_SQL = """
WITH RECURSIVE walk(area_id, ancestor_id, depth, path) AS (
  SELECT area_id, parent_id, 1, [parent_id] FROM areas WHERE parent_id IS NOT NULL
  UNION ALL
  SELECT w.area_id, a.parent_id, w.depth + 1, list_append(w.path, a.parent_id)
  FROM walk w JOIN areas a ON a.area_id = w.ancestor_id
  WHERE a.parent_id IS NOT NULL AND NOT list_contains(w.path, a.parent_id)
)
SELECT area_id, ancestor_id, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2
"""

# Equivalent DuckDB SQL, used to test the query: replaced files by recursive walk with a cycle guard.
SUPERSESSION_CHAINS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT file_name AS src, supersedes AS dst FROM sheet_files WHERE supersedes IS NOT NULL),
walk(file_name, replaced, depth, path) AS (
  SELECT src, dst, 1, [dst] FROM e
  UNION ALL
  SELECT w.file_name, e.dst, w.depth + 1, list_append(w.path, e.dst)
  FROM walk w JOIN e ON e.src = w.replaced
  WHERE NOT list_contains(w.path, e.dst)
)
SELECT file_name, replaced, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2
"""
