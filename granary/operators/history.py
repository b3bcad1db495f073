"""The whole history of the current panel in one table.

A record is in the panel from the moment its file arrives until another file
brings a newer record of the same area and year.  With both moments on each
row, a filter gives the panel of any moment, and no copy of it is kept.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.layout import MEASURES
from granary.operators.wide import SQL_VALID_ROWS, valid_rows_with_order

HISTORY_COLUMNS = ["country", "year", "valid_from", "valid_to", "line_id", *MEASURES]


def panel_history(lines: DataFrame) -> DataFrame:
    """One row per line that ever was the panel's record of its area and year.

    ``valid_to`` is null while the record stands.  Of lines that arrive at the
    same moment only that of the greatest (file_name, line_no) was ever in the
    panel.  These are picked before the windows, which so see one row per
    area, year and arrival, however many lines a key has.
    """
    record = F.max(F.struct("file_name", "line_no", "line_id", *MEASURES)).alias("_r")
    records = valid_rows_with_order(lines).groupBy("country", "year", F.col("received_at").alias("valid_from")).agg(record)
    next_arrival = F.lead("valid_from").over(Window.partitionBy("country", "year").orderBy("valid_from"))
    return records.select("country", "year", "valid_from", next_arrival.alias("valid_to"), "_r.line_id", *[F.col(f"_r.{m}") for m in MEASURES])


def write_panel_history(lines: DataFrame, path: str) -> None:
    """Write the history into a new folder, divided by the year in which records were replaced.

    A reader of one moment skips the years before it, and row groups that begin after it.
    """
    history = panel_history(lines).withColumn("replaced", F.year("valid_to"))
    history.sortWithinPartitions("replaced", "valid_from").write.partitionBy("replaced").parquet(path)


def read_panel_history(spark: SparkSession, path: str) -> DataFrame:
    """All records that ever stood in the panel."""
    return spark.read.parquet(path).select(*HISTORY_COLUMNS)


def read_panel_as_of(spark: SparkSession, path: str, moment: datetime) -> DataFrame:
    """The panel as it stood at a moment, that moment's arrivals included."""
    at = F.lit(moment).cast("timestamp_ntz")
    stands = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))
    replaced_later = F.col("replaced").isNull() | (F.col("replaced") >= moment.year)
    return spark.read.parquet(path).where(replaced_later & stands).select(*HISTORY_COLUMNS)


# Equivalent DuckDB SQL, used to test the query: every record that ever was the latest of its area and year.
PANEL_HISTORY_SQL = f"""
SELECT country, year, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY country, year ORDER BY received_at) AS valid_to, line_id, {', '.join(MEASURES)}
FROM (
  SELECT *, row_number() OVER (PARTITION BY country, year, received_at ORDER BY file_name DESC, line_no DESC) AS place
  FROM ({SQL_VALID_ROWS})
) WHERE place = 1
"""
