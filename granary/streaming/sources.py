"""Streaming sources: export lines landing as Parquet files in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "line_id bigint, file_name string, line_no int, received_at timestamp_ntz, text string"


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the line files of a folder in arrival (modification time) order."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(folder)
    )
