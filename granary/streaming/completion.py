"""Tells when delivered files are complete, and which are overdue, while their lines stream in."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from granary.streaming.tables import append_batch, read_latest_by_key, run_to_end

DAY_MS = 24 * 3600 * 1000
REPORT = "file_name string, status string, n_lines bigint, declared_lines bigint, reported_ms bigint"


def _follow(patience_ms: int):
    def follow(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        n, declared, arrived, reported = state.get if state.exists else (0, None, 0, False)

        def report(status: str, at: int) -> pd.DataFrame:
            row = {"file_name": [key[0]], "status": [status], "n_lines": [n], "declared_lines": pd.array([declared], "Int64"), "reported_ms": [at]}
            return pd.DataFrame(row)

        if state.hasTimedOut:
            state.update((n, declared, arrived, True))
            yield report("overdue", arrived + patience_ms)
            return
        for part in parts:
            n += len(part)
            arrived = max(arrived, int(part["arrived_ms"].max()))
            known = part["declared_lines"].dropna()
            declared = int(known.iloc[0]) if len(known) else declared
        complete = not reported and declared is not None and n >= declared
        state.update((n, declared, arrived, reported or complete))
        if complete:
            yield report("complete", arrived)
        elif not reported:
            state.setTimeoutTimestamp(max(arrived, state.getCurrentWatermarkMs()) + 1)

    return follow


def stream_file_completion(lines: DataFrame, files: DataFrame, output: str, checkpoint: str, patience_days: int = 30, available_now: bool = True):
    """Report each file once: as complete when its declared data lines have arrived, else as overdue.

    ``lines`` streams in; ``files`` is the manifest, whose latest entry that
    declares a number of lines counts.  A file is overdue when lines have
    arrived that are ``patience_days`` younger than its own; one without a
    declared number always ends so.  The state is one small row per file, and a
    restart from the checkpoint reports no file twice.
    """
    declared = files.where("declared_lines is not null").groupBy("file_name").agg(
        F.max_by("declared_lines", "received_at").cast("bigint").alias("declared_lines")
    )
    arrivals = lines.where("line_no > 0").select("file_name", F.col("received_at").cast("timestamp").alias("arrived"))
    # The watermark stays behind by the patience, so it passes a file when the file is overdue.
    arrivals = arrivals.withWatermark("arrived", f"{patience_days} days").join(declared, "file_name", "left")
    arrivals = arrivals.withColumn("arrived_ms", F.unix_millis("arrived"))
    reports = arrivals.groupBy("file_name").applyInPandasWithState(
        _follow(patience_days * DAY_MS), REPORT, "n bigint, declared bigint, arrived bigint, reported boolean", "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = reports.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(append_batch(output))
    query = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if available_now:
        run_to_end(query)
    return query


def read_file_completion(spark: SparkSession, output: str) -> DataFrame:
    """The reports so far: file_name, status, n_lines, declared_lines, reported_at (in the time of the arrivals)."""
    rows = read_latest_by_key(spark, output, ["file_name"])
    return rows.select("file_name", "status", "n_lines", "declared_lines", F.timestamp_millis("reported_ms").alias("reported_at"))
