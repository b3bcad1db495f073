"""One clean table of figures per reference area, year, commodity and element.

Spellings of an area compete with each other: per area and year the latest line
wins, and only its figures count.  Lines whose area or year can't be read are
kept apart for review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.fields import field_at, field_or_empty, parse_int_or_null, split_once, sql_fields_of, sql_is_int, sql_trim_of, trim_control
from granary.layout import COUNTRY_POS, POSITIONAL_FIELDS, YEAR_POS
from granary.operators.quality import AREA_NAME_RESOLUTION_SQL, resolve_spellings
from granary.session import stage_table
from granary.sources.headers import drop_file_headers

NUMBER_PATTERN = r"\A[+-]?[0-9]+([.][0-9]+)?\z"


def write_balance_facts(lines: DataFrame, areas: DataFrame, layout: DataFrame, path: str) -> None:
    """Write ``facts`` (by year) and ``review`` below a new folder.

    A fact is a number in a commodity block of the winning line of an area and
    year, as written; other texts give none.  The review table has every data
    line with an unknown or ambiguous area name, or an unreadable year, with the
    reason.
    """
    fields = split_once(drop_file_headers(lines), out="_f", max_fields=POSITIONAL_FIELDS)
    year = parse_int_or_null(field_or_empty("_f", YEAR_POS), "int")
    named = fields.select("line_id", "file_name", "line_no", "received_at", "text", field_at("_f", COUNTRY_POS).alias("raw"), year.alias("year"))

    # Without their texts the lines are small: names and the review read this copy.
    short = stage_table(named.drop("text", "received_at"), "named-lines")
    spellings = short.filter("raw IS NOT NULL").groupBy("raw").agg(F.count(F.lit(1)).alias("n_lines"))
    names = stage_table(resolve_spellings(spellings, areas), "resolved-areas")
    reason = (
        F.when(F.col("raw").isNull(), "area name is missing")
        .when(F.col("area_id").isNull(), F.concat(F.lit("area name is "), "status"))
        .when(F.col("year").isNull(), "year is not an integer")
    )
    review = short.join(names.drop("n_lines"), "raw", "left").select("line_id", "file_name", "line_no", "raw", reason.alias("reason"))
    review.filter("reason IS NOT NULL").write.mode("errorifexists").parquet(f"{path}/review")

    # The latest line per spelling comes first, so that frequent spellings are folded before they meet the names.
    line = F.struct("received_at", "file_name", "line_no", "line_id", "text")
    latest = named.filter("raw IS NOT NULL AND year IS NOT NULL").groupBy("raw", "year").agg(F.max(line).alias("_w"))
    winners = latest.join(names.filter("area_id IS NOT NULL").select("raw", "area_id"), "raw").groupBy("area_id", "year").agg(F.max("_w").alias("_w"))
    figures = layout.filter(F.col("kind").isin("integer", "decimal") & (F.col("position") < COUNTRY_POS)).select("position", "commodity", "element")
    cells = (
        split_once(winners.select("area_id", "year", "_w.line_id", "_w.text"), out="_f", max_fields=POSITIONAL_FIELDS)
        .select("area_id", "year", "line_id", F.posexplode("_f").alias("position", "value"))
        .withColumn("value", trim_control("value"))
        .filter(F.col("value").rlike(NUMBER_PATTERN))
    )
    facts = cells.join(figures, "position").select(
        "area_id", "year", F.col("position").cast("int").alias("position"), "commodity", "element", F.col("value").cast("double").alias("value"), "line_id"
    )
    # A few files per year, and more for a year with very many facts.
    facts.hint("rebalance", "year").write.mode("errorifexists").partitionBy("year").parquet(f"{path}/facts")


def read_balance_facts(spark: SparkSession, path: str) -> DataFrame:
    """The facts of a folder written by :func:`write_balance_facts`."""
    stored = "area_id bigint, position int, commodity string, element string, value double, line_id bigint, year int"
    return spark.read.schema(stored).parquet(f"{path}/facts").select(
        "area_id", "year", "position", "commodity", "element", "value", "line_id"
    )


_SQL_YEAR = sql_trim_of(f"coalesce(fs[{YEAR_POS + 1}], '')")

# Equivalent DuckDB SQL, used to test the query: the figures of the latest line per resolved area and year.
BALANCE_FACTS_SQL = f"""
WITH named AS (
  SELECT r.area_id, CASE WHEN {sql_is_int(_SQL_YEAR)} THEN TRY_CAST({_SQL_YEAR} AS INTEGER) END AS year,
         line_id, received_at, file_name, line_no, fs
  FROM (SELECT *, {sql_fields_of('text')} AS fs FROM sheet_lines WHERE line_no <> 0) l
  JOIN ({AREA_NAME_RESOLUTION_SQL}) r ON r.raw = l.fs[{COUNTRY_POS + 1}] WHERE r.area_id IS NOT NULL),
winners AS (
  SELECT * FROM named WHERE year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY area_id, year ORDER BY received_at DESC, file_name DESC, line_no DESC, line_id DESC) = 1),
cells AS (
  SELECT area_id, year, line_id, unnest(fs) AS f, CAST(unnest(generate_series(1, len(fs))) - 1 AS INTEGER) AS position FROM winners)
SELECT area_id, year, c.position, commodity, element, CAST({sql_trim_of('f')} AS DOUBLE) AS value, line_id
FROM cells c JOIN field_layout l ON l.position = c.position
WHERE c.position < {COUNTRY_POS} AND kind IN ('integer', 'decimal') AND regexp_full_match({sql_trim_of('f')}, '[+-]?[0-9]+([.][0-9]+)?')
"""
