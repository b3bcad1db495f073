"""Incremental batch jobs: merge delivered files into stored tables, batch by batch.

Files are grouped into batches by their arrival time (``period``: a
``date_trunc`` unit such as ``"month"``) and merged in arrival order.  Each
merge writes a new snapshot of the stored table into its own folder, then
appends one file to ``<state>/commits`` with a row per merged file.  A snapshot is
only visible once its commit rows exist, so a run that stops mid-batch leaves
nothing half-applied; the next run skips committed files and redoes the rest.
Files listed twice in the manifest are merged once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.layout import COMMODITIES, MEASURES
from granary.operators.imports import import_rows, sum_by_key, with_total
from granary.operators.panel import PANEL_COLUMNS, latest_records
from granary.operators.wide import valid_rows_with_order
from granary.session import cut_lineage, path_exists
from granary.sources.headers import drop_file_headers

COMMIT_SCHEMA = "file_name string, batch string, seq bigint, snapshot string"


def _commits(spark: SparkSession, state: str) -> DataFrame:
    path = f"{state}/commits"
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], COMMIT_SCHEMA)


def delivered_files(lines: DataFrame) -> DataFrame:
    """Distinct delivered files with their arrival time, taken from the lines.

    A manifest may list a file twice, even with two arrival times; the lines
    carry the time the file actually landed, so batches follow them, and a
    file is one row here however often it is listed.
    """
    return lines.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"), F.max("received_at").alias("last_received")
    )


def _pending_batches(spark: SparkSession, lines: DataFrame, state: str, period: str):
    done = _commits(spark, state).select("file_name")
    todo = delivered_files(lines).join(done, "file_name", "left_anti").withColumn(
        "batch", F.date_format(F.date_trunc(period, "received_at"), "yyyy-MM-dd HH:mm:ss")
    )
    # One small row per batch: its key and time bounds, in arrival order.
    bounds = todo.groupBy("batch").agg(F.min("received_at").alias("lo"), F.max("last_received").alias("hi")).orderBy("batch")
    return todo, [(r["batch"], r["lo"], r["hi"]) for r in bounds.collect()]


def _last_snapshot(spark: SparkSession, state: str):
    commits = _commits(spark, state)
    last = commits.orderBy(F.col("seq").desc()).select("seq", "snapshot").limit(1).collect()
    return (last[0]["seq"], last[0]["snapshot"]) if last else (0, None)


def _run_batches(spark, lines, state, period, max_batches, merge, empty_schema):
    todo, batches = _pending_batches(spark, lines, state, period)
    # The pending-file list is small (one row per file); pin it so later
    # commits do not change it while the loop runs.
    todo = cut_lineage(todo)
    seq, snapshot = _last_snapshot(spark, state)
    for i, (batch, lo, hi) in enumerate(batches):
        if max_batches is not None and i >= max_batches:
            break
        batch_files = todo.filter(F.col("batch") == batch).select("file_name")
        # The time bounds let the Parquet scan skip row groups of other batches.
        batch_lines = lines.filter(F.col("received_at").between(lo, hi)).join(batch_files, "file_name", "left_semi")
        previous = spark.read.parquet(snapshot) if snapshot else spark.createDataFrame([], empty_schema)
        seq += 1
        target = f"{state}/snapshots/{seq:08d}-{uuid.uuid4().hex}"
        merge(previous, batch_lines).write.mode("errorifexists").parquet(target)
        commit = batch_files.select(
            "file_name", F.lit(batch).alias("batch"), F.lit(seq).cast("bigint").alias("seq"), F.lit(target).alias("snapshot")
        )
        # One file, which appears whole or not at all: a batch is committed for all its files or for none.
        commit.repartition(1).write.mode("append").parquet(f"{state}/commits")
        snapshot = target
    return snapshot


IMPORT_STATE_SCHEMA = "country string, wheat bigint, maize bigint, barley bigint, sunflower_oil bigint"


def _merge_import_totals(previous: DataFrame, batch_lines: DataFrame) -> DataFrame:
    added = sum_by_key(import_rows(drop_file_headers(batch_lines)), ["country"])
    return sum_by_key(previous.unionByName(added), ["country"])


def incremental_import_totals(spark: SparkSession, lines: DataFrame, state: str,
                              period: str = "month", max_batches: int | None = None) -> None:
    """Merge pending files into the stored import totals; resumable (see module doc)."""
    _run_batches(spark, lines, state, period, max_batches, _merge_import_totals, IMPORT_STATE_SCHEMA)


def read_import_totals(spark: SparkSession, state: str) -> DataFrame:
    """The stored import totals with their row total, ordered by area."""
    _, snapshot = _last_snapshot(spark, state)
    stored = spark.read.parquet(snapshot) if snapshot else spark.createDataFrame([], IMPORT_STATE_SCHEMA)
    return with_total(stored.select("country", *COMMODITIES)).orderBy("country")


PANEL_STATE_SCHEMA = (
    "country string, year int, line_id bigint, received_at timestamp_ntz, "
    + ", ".join(f"{m} bigint" for m in MEASURES)
    + ", file_name string, line_no int"
)


def _merge_panel(previous: DataFrame, batch_lines: DataFrame) -> DataFrame:
    rows = valid_rows_with_order(batch_lines).select(*PANEL_COLUMNS, "file_name", "line_no")
    merged = previous.select(*PANEL_COLUMNS, "file_name", "line_no").unionByName(rows)
    winner = F.max(F.struct("received_at", "file_name", "line_no", "line_id", *MEASURES)).alias("_w")
    return merged.groupBy("country", "year").agg(winner).select(
        "country", "year", "_w.line_id", "_w.received_at", *[F.col(f"_w.{m}") for m in MEASURES],
        "_w.file_name", "_w.line_no",
    )


def current_panel_upsert(spark: SparkSession, lines: DataFrame, state: str,
                         period: str = "month", max_batches: int | None = None) -> None:
    """Merge pending files into the stored panel; an older file never replaces a newer record."""
    _run_batches(spark, lines, state, period, max_batches, _merge_panel, PANEL_STATE_SCHEMA)


def read_panel(spark: SparkSession, state: str) -> DataFrame:
    """The stored panel with the panel's columns."""
    _, snapshot = _last_snapshot(spark, state)
    stored = spark.read.parquet(snapshot) if snapshot else spark.createDataFrame([], PANEL_STATE_SCHEMA)
    return stored.select(*PANEL_COLUMNS)


__all__ = [
    "current_panel_upsert",
    "delivered_files",
    "incremental_import_totals",
    "latest_records",
    "read_import_totals",
    "read_panel",
]
