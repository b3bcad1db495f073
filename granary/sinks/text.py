"""Writers for the job outputs.

All of them refuse an existing output folder (Spark's ``errorifexists``
mode) and write plain text with ``write.text``: no header, no quoting, no
escaping.  Part files keep the order of a sorted DataFrame, so a globally
sorted result reads back in order across part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.formats import format_delimited, format_fixed_width, format_tuple
from granary.layout import REPORT_KEY_WIDTH, REPORT_NUMBER_WIDTH


def write_tsv(df: DataFrame, columns: list[str], path: str) -> None:
    """Write the columns joined by tabs, one line per row."""
    df.select(format_delimited(columns).alias("value")).write.mode("errorifexists").text(path)


def write_tuples(df: DataFrame, key: str, count: str, path: str) -> None:
    """Write each pair as ``(key,n)``, unescaped."""
    df.select(format_tuple(key, count).alias("value")).write.mode("errorifexists").text(path)


def write_fixed_width_report(df: DataFrame, key: str, numbers: list[str], path: str,
                             key_width: int = REPORT_KEY_WIDTH, number_width: int = REPORT_NUMBER_WIDTH) -> None:
    """Write an aligned report as a single part file, in key order.

    For aggregated results (one row per key): the final sort and the write
    run in one task so the single file is in order.
    """
    ordered = df.repartition(1).sortWithinPartitions(key)
    lines = ordered.select(format_fixed_width(key, numbers, key_width, number_width).alias("value"))
    lines.write.mode("errorifexists").text(path)


def read_text_output(spark, path: str) -> DataFrame:
    """Lines of a text output folder in part-file order (``value``)."""
    return spark.read.text(path).select(
        F.col("value"), F.col("_metadata.file_name").alias("_part")
    )
