"""Raw export files read as numbered lines.

Spark's text reader gives lines but no line numbers.  Within one input split
lines arrive in file order and ``monotonically_increasing_id`` is contiguous,
so a line's number is its split's offset in the file plus its rank within
the split.  Split offsets come from a small per-split count: one row per
(file, split), a table that grows with the number of splits, not lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Columns a raw text frame carries into :func:`number_lines`.
RAW_COLUMNS = ("_path", "file_name", "_block", "received_at", "text")


def raw_text_columns(df: DataFrame) -> DataFrame:
    """Select the file metadata and line of a text-source frame (batch or streaming)."""
    return df.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("value").alias("text"),
    )


def number_lines(raw: DataFrame, id_base: int = 0) -> DataFrame:
    """Number the lines of whole files read by a text scan.

    ``raw`` has the columns of :func:`raw_text_columns` and must be the scan
    itself (its splits, in order).  line_id is ``id_base`` plus the line's
    position in the input, files in path order.
    """
    rows = raw.withColumn("_rid", F.monotonically_increasing_id())
    splits = rows.groupBy("_path", "_block").agg(F.min("_rid").alias("_first_rid"), F.count(F.lit(1)).alias("_n"))
    in_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    # Single ordered window over split metadata only (one row per split).
    overall = Window.orderBy("_path", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_path",
        "_block",
        "_first_rid",
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_file_offset"),
        F.coalesce(F.sum("_n").over(overall), F.lit(0)).alias("_global_offset"),
    )
    joined = rows.join(splits, ["_path", "_block"])
    rank = F.col("_rid") - F.col("_first_rid")
    return joined.select(
        (F.lit(id_base).cast("bigint") + F.col("_global_offset") + rank).alias("line_id"),
        "file_name",
        F.col("_path").alias("file_path"),
        (F.col("_file_offset") + rank).cast("int").alias("line_no"),
        "received_at",
        "text",
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, folder or glob of text files as line table rows.

    Returns line_id (position in the whole input, files in path order),
    file_name, file_path, line_no (0-based within its file), received_at
    (file modification time) and text.  Blank lines are kept.
    """
    return number_lines(raw_text_columns(spark.read.text(path)))
