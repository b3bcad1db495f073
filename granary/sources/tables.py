"""Readers for the four tables of a delivery folder (Parquet)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.session import spread_scan

LINE_COLUMNS = ("line_id", "file_name", "line_no", "received_at", "text")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_sheet_lines(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    """Raw lines of the export files: line_id, file_name, line_no, received_at, text.

    With ``spread``, the lines are dealt over the cores before any per-line
    parsing, for tables stored in fewer row groups than the cluster has cores.
    """
    lines = read_table(spark, folder, "sheet_lines")
    return spread_scan(lines, "line_id") if spread else lines


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery manifest: one entry per received file (entries may repeat)."""
    return read_table(spark, folder, "sheet_files")


def read_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Reference list of areas with kind, parent and aliases."""
    return read_table(spark, folder, "areas")


def read_field_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, commodity, element and kind of each field of the layout."""
    return read_table(spark, folder, "field_layout")
