"""Streaming ingest of raw export text files into a line table.

Export files land as text.  A file is never split across micro-batches, so
each micro-batch numbers the lines of its files with the same per-split count
as the batch reader and appends them, as line table rows (line_id,
file_name, line_no, received_at, text, plus file_path), to a Parquet folder
per batch.  The
other streaming jobs read that folder with
:func:`granary.streaming.sources.line_stream`.

Each batch writes to ``batch-<id>``, or after a failed attempt to that name with
a suffix; a batch of which any folder is complete (``_SUCCESS`` present) is skipped when it runs again, so a restart
adds no line twice.  A write that failed before its commit is invisible to
readers, and the retry writes to a fresh folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from granary.sources.text import number_lines, raw_text_columns
from granary.session import glob_exists, path_exists
from granary.streaming.tables import run_to_end

# line_id = batch id * 2^40 + the line's position in the batch.
BATCH_ID_SHIFT = 40


def text_line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream raw text files of a folder (or glob) in arrival order, with their file metadata.

    A batch takes up to ``max_files_per_trigger`` files or, if
    ``max_bytes_per_trigger`` is given, as many whole files as fit that size.
    Every batch has a fixed cost, so many small files are better taken by size.
    """
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_bytes_per_trigger is None else ("maxBytesPerTrigger", max_bytes_per_trigger)
    return raw_text_columns(spark.readStream.option(*limit).text(folder))


def _ingest_batch(output: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        target = f"{output}/batch-{batch_id:012d}"
        if glob_exists(spark, f"{target}*/_SUCCESS"):
            return
        if path_exists(spark, target):
            target = f"{target}-{uuid.uuid4().hex}"
        number_lines(batch, id_base=batch_id << BATCH_ID_SHIFT).write.parquet(target)

    return run


def ingest_text_stream(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Turn a stream of raw text files into line table rows under ``output/batch-*``."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_ingest_batch(output))
    q = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if available_now:
        run_to_end(q)
    return q


def line_table_glob(output: str) -> str:
    """The glob that streams or reads the ingested line table."""
    return f"{output}/batch-*"


__all__ = ["ingest_text_stream", "line_table_glob", "text_line_stream"]
