"""Connected components of a large graph by distributed star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.session import stage_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component.

    ``edges`` has two columns of one orderable type.  Returns ``node`` and
    ``component`` for every node but the smallest of its component.  Edges
    with a null end and loops mean nothing.

    Every round hangs each node's larger neighbours on its smallest one, then
    its smaller ones likewise, until nothing changes.  Each step is a minimum
    per node, folded before the shuffle, and a join, so a node with very many
    links stays spread over tasks.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links = stage_table(links.distinct(), "links")
    seen = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = links.select(F.col("low").alias("node"), F.col("node").alias("other"))
        hung = larger.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("low"))
        hung = stage_table(hung.distinct(), "links")

        least = hung.groupBy("node").agg(F.min("low").alias("least"))
        moved = hung.join(least, "node").where("low != least").select(F.col("low").alias("node"), F.col("least").alias("low"))
        links = stage_table(moved.unionByName(least.select("node", F.col("least").alias("low"))).distinct(), "links")
        state = _state(links)
        if state == seen:
            return links.select("node", F.col("low").alias("component"))
        seen = state


def _state(links: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
