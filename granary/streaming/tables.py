"""Stored tables fed by micro-batches.

A micro-batch may run again after a failure, with the same batch id.

* Keyed tables hold one row per key.  Each batch writes a new snapshot: the
  last one of an earlier batch, with the batch's rows in place of those of the
  same keys.  A snapshot counts once it is complete, so a batch that stops
  halfway or runs twice changes nothing.
* Row logs append each batch with its id; readers resolve repeats.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import complete_tables, drop_table


def append_batch(path: str, partition_by: list[str] | None = None):
    """A ``foreachBatch`` function appending each batch with its id to a Parquet folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = batch.withColumn("_batch_id", F.lit(batch_id).cast("bigint"))
        writer = out.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)

    return write


def _latest_by_key(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Per key, the row with the greatest ``order``, which is dropped."""
    cols = [c for c in rows.columns if c != order and c not in keys]
    # One aggregation (combined map-side) instead of a max followed by a join back.
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), order).alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def merge_batch(path: str, keys: list[str], merge=None):
    """A ``foreachBatch`` function that merges each batch into the keyed table at ``path``.

    By default a batch's row replaces the stored one; ``merge`` may combine the
    stored and the new rows in another way.  The last two snapshots stay, for
    readers and for a batch that is repeated; older ones of the same run go.
    """
    own: list[str] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = [s for s in complete_tables(spark, f"{path}/snapshot-*") if _batch_of(s) < batch_id]
        rows = batch.withColumn("_new", F.lit(True))
        if earlier:
            stored = spark.read.parquet(max(earlier, key=_batch_of))
            rows = stored.withColumn("_new", F.lit(False)).unionByName(rows)
        merged = merge(rows.drop("_new")) if merge else _latest_by_key(rows, keys, "_new")
        target = f"{path}/snapshot-{batch_id:012d}-{uuid.uuid4().hex}"
        merged.write.parquet(target)
        own.append(target)
        while len(own) > 2:
            drop_table(spark, own.pop(0))

    return write


def _batch_of(snapshot: str) -> int:
    return int(snapshot.rsplit("/", 1)[1].split("-")[1])


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`merge_batch` keeps at ``path``: one row per key."""
    snapshots = complete_tables(spark, f"{path}/snapshot-*")
    if not snapshots:
        raise FileNotFoundError(f"no batch has been stored in {path} yet")
    return spark.read.parquet(max(snapshots, key=_batch_of))


def read_latest_by_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Per key of a row log, the row of the highest batch id; ``_batch_id`` is dropped."""
    return _latest_by_key(spark.read.parquet(path), keys, "_batch_id")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")
