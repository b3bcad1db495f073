"""Structured Streaming jobs over export lines.

Every job takes a streaming DataFrame of lines (see
:func:`granary.streaming.sources.line_stream`), an output folder and a
checkpoint folder.  Aggregations keep their state in Spark's state store,
which the checkpoint makes recoverable; outputs are written per micro-batch
(see :mod:`granary.streaming.tables`).  ``available_now`` processes what has
landed and stops, which is how a scheduled incremental run works; without it
the query keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.layout import COMMODITIES, MEASURES
from granary.operators.frequency import field_tokens
from granary.operators.imports import import_rows, sum_by_key, with_total
from granary.operators.series import previous_in_order
from granary.operators.stocks import SERIES_ORDER, focus_stock_rows
from granary.operators.wide import TYPED_COLUMNS, parse_wide_rows
from granary.sources.headers import drop_file_headers
from granary.streaming.tables import append_batch, merge_batch, read_latest_by_key, read_merged, run_to_end


RECORD_SCHEMA = "line_id bigint, country string, " + ", ".join(f"{c} bigint" for c in COMMODITIES) + ", _batch_id bigint, year int"


def _start(df: DataFrame, sink, checkpoint: str, mode: str, available_now: bool):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_field_frequency(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Keep token counts of the data lines current; the stored table holds the latest count per token."""
    counts = field_tokens(drop_file_headers(lines)).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    q = _start(counts, merge_batch(output, ["token"]), checkpoint, "update", available_now)
    if available_now:
        run_to_end(q)
    return q


def read_field_frequency(spark: SparkSession, output: str) -> DataFrame:
    return read_merged(spark, output).select("token", "n")


def stream_import_totals(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Keep import totals per area current; a malformed import stops the query before its batch commits."""
    rows = import_rows(drop_file_headers(lines))
    sums = sum_by_key(rows, ["country"])
    q = _start(sums, merge_batch(output, ["country"]), checkpoint, "update", available_now)
    if available_now:
        run_to_end(q)
    return q


def read_import_totals(spark: SparkSession, output: str) -> DataFrame:
    return with_total(read_merged(spark, output).select("country", *COMMODITIES)).orderBy("country")


def stream_current_panel(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Upsert each streamed valid line into the panel: latest (received_at, file_name, line_no) wins."""
    valid = parse_wide_rows(lines).filter(F.col("reason").isNull())
    winner = F.max(F.struct("received_at", "file_name", "line_no", "line_id", *MEASURES)).alias("_w")
    latest = valid.groupBy("country", "year").agg(winner).select(
        "country", "year", "_w.line_id", "_w.received_at", *[F.col(f"_w.{m}") for m in MEASURES]
    )
    q = _start(latest, merge_batch(output, ["country", "year"]), checkpoint, "update", available_now)
    if available_now:
        run_to_end(q)
    return q


def read_current_panel(spark: SparkSession, output: str) -> DataFrame:
    return read_merged(spark, output)


def stream_wide_load(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Validate streamed lines; valid rows and the quarantine land in one exactly-once file sink.

    Spark's file sink commits each batch in its ``_spark_metadata`` log, so
    readers of the folder see every committed row exactly once.
    """
    parsed = parse_wide_rows(lines).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    ).select(*TYPED_COLUMNS, "line_no", F.when(F.col("reason").isNotNull(), F.col("text")).alias("text"), "reason", "status")
    writer = (
        parsed.writeStream.format("parquet").outputMode("append").partitionBy("status")
        .option("checkpointLocation", checkpoint).option("path", output)
    )
    q = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()
    if available_now:
        run_to_end(q)
    return q


def read_wide_load(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) of a folder written by :func:`stream_wide_load`."""
    stored = spark.read.parquet(output)
    valid = stored.filter(F.col("status") == "valid").select(*TYPED_COLUMNS)
    bad = stored.filter(F.col("status") == "quarantine").select("line_id", "file_name", "line_no", "text", "reason")
    return valid, bad


def stream_daily_arrivals(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Lines per UTC arrival day and file; no watermark, so a late line is still counted."""
    per_file = lines.groupBy(F.to_date("received_at").alias("day"), "file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.when(F.col("line_no") > 0, 1).otherwise(0)).cast("bigint").alias("n_data_lines"),
    )
    q = _start(per_file, merge_batch(output, ["day", "file_name"]), checkpoint, "update", available_now)
    if available_now:
        run_to_end(q)
    return q


def read_daily_arrivals(spark: SparkSession, output: str) -> DataFrame:
    per_file = read_merged(spark, output)
    return per_file.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("n_data_lines").cast("bigint").alias("n_data_lines"),
    )


def _year_bounds(rows: DataFrame) -> DataFrame:
    """First and last record of each year of each series, from bounds of parts of them."""
    return rows.groupBy("country", "year").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _stock_change_batch(output: str):
    """foreachBatch: store new focus records, then recompute the changes they affect.

    A new record can alter changes within its own year and that of the next
    year's first record.  A small table of every year's first and last record
    gives the neighbours, so only the records of the touched years are read.
    """
    order = [*SERIES_ORDER, "line_id"]
    keep_bounds = merge_batch(f"{output}/years", ["country", "year"], merge=_year_bounds)

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Parse errors surface here, before anything of this batch is written.
        append_batch(f"{output}/records", ["_batch_id", "year"])(focus_stock_rows(batch).hint("rebalance", F.col("year")), batch_id)
        records = spark.read.schema(RECORD_SCHEMA).parquet(f"{output}/records")
        new = records.filter(F.col("_batch_id") == batch_id)
        record = F.struct(*order)
        keep_bounds(new.groupBy("country", "year").agg(F.min(record).alias("first"), F.max(record).alias("last")), batch_id)

        touched = new.select("country", "year", F.lit(True).alias("touched")).distinct()
        by_year = Window.partitionBy("country").orderBy("year")
        years = (
            read_merged(spark, f"{output}/years").join(touched, ["country", "year"], "left")
            .withColumns({
                "before": F.lag("last").over(by_year),
                # A next year that is touched itself finds its predecessor on its own.
                "after": F.when(F.lead("touched").over(by_year).isNull(), F.lead("first").over(by_year)),
            })
            .filter("touched")
        )
        inside = records.join(touched, ["country", "year"], "left_semi").dropDuplicates(["line_id"])
        inside = inside.select("country", F.col("year").alias("_part"), *order, F.lit(False).alias("_anchor"))

        def neighbours(name: str, anchor: bool) -> DataFrame:
            found = years.filter(F.col(name).isNotNull())
            return found.select("country", F.col("year").alias("_part"), *[F.col(f"{name}.{c}") for c in order], F.lit(anchor).alias("_anchor"))

        rows = inside.unionByName(neighbours("before", True)).unionByName(neighbours("after", False))
        paired = previous_in_order(rows, ["country", "_part"], order, list(COMMODITIES))
        changes = paired.filter(~F.col("_anchor")).select(
            "line_id", "country", "year",
            *[F.when(F.col("_has_prev"), F.col(c) - F.col(f"prev_{c}")).otherwise(F.lit(0).cast("bigint")).alias(f"{c}_change")
              for c in COMMODITIES],
        )
        append_batch(f"{output}/changes")(changes, batch_id)

    return run


def stream_stock_changes(lines: DataFrame, output: str, checkpoint: str, available_now: bool = True):
    """Maintain focus stock changes; a late older year revises its successor's change.

    Each micro-batch appends its new records, recomputes the changes of the
    years it touched and of each next year's first record, and appends them
    with the batch id; the stored changes of a line are those of the latest
    batch that recomputed it.
    """
    sink = _stock_change_batch(output)
    q = (
        lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
        .trigger(**({"availableNow": True} if available_now else {"processingTime": "10 seconds"}))
        .start()
    )
    if available_now:
        run_to_end(q)
    return q


def read_stock_changes(spark: SparkSession, output: str) -> DataFrame:
    latest = read_latest_by_key(spark, f"{output}/changes", ["line_id"])
    return latest.select("country", "year", *[f"{c}_change" for c in COMMODITIES]).orderBy("country", "year")


__all__ = [
    "read_current_panel",
    "read_daily_arrivals",
    "read_field_frequency",
    "read_import_totals",
    "read_stock_changes",
    "read_wide_load",
    "stream_current_panel",
    "stream_daily_arrivals",
    "stream_field_frequency",
    "stream_import_totals",
    "stream_stock_changes",
    "stream_wide_load",
]
