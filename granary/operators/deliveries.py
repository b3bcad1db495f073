"""What deliveries bring: how much of a file is news, and how far sending offices agree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.layout import COMMODITIES, MEASURES
from granary.operators.panel import latest_records
from granary.operators.wide import SQL_VALID_ROWS, parse_wide_rows, valid_rows_with_order
from granary.session import stage_table


def delivery_effects(lines: DataFrame) -> DataFrame:
    """Per file, in order of arrival: data lines, rejected ones, and records that were new, changed or confirmed.

    A file's record of an area and year is its last line for them; it is
    compared with that of the last earlier file that has one.
    """
    files = lines.groupBy("file_name").agg(F.max("received_at").alias("received_at"), F.count_if(F.col("line_no") != 0).alias("n_lines"))
    valid = F.col("reason").isNull()
    # Rejected lines form one group per file.
    records = (
        parse_wide_rows(lines)
        .select("file_name", valid.alias("valid"), *[F.when(valid, F.col(c)).alias(c) for c in ("country", "year")], "line_no", "line_id", *MEASURES)
        .groupBy("file_name", "valid", "country", "year")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("line_no", "line_id", F.struct(*MEASURES).alias("measures")))["measures"].alias("measures"))
    )
    records = stage_table(records.join(files.select("file_name", "received_at"), "file_name"), "delivered-records")
    # One row per file that restates the same area and year.
    earlier = Window.partitionBy("country", "year").orderBy("received_at", "file_name")
    compared = records.filter("valid").select("file_name", "measures", F.lag("measures").over(earlier).alias("before"))
    effects = compared.groupBy("file_name").agg(
        F.count_if(F.col("before").isNull()).alias("n_new"),
        F.count_if(F.col("before") != F.col("measures")).alias("n_changed"),
        F.count_if(F.col("before") == F.col("measures")).alias("n_confirmed"),
    )
    rejected = records.filter("NOT valid").select("file_name", F.col("n").alias("n_rejected"))
    counts = ["n_rejected", "n_new", "n_changed", "n_confirmed"]
    return files.join(rejected, "file_name", "left").join(effects, "file_name", "left").select(
        "file_name", "received_at", "n_lines", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts]
    )


def source_agreement(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per commodity and pair of sending offices: how often both report imports, and how far these are apart.

    Each office's latest record of an area and year counts.  ``mean_gap`` is
    the mean difference as a share of the greater figure.
    """
    sources = files.filter("source IS NOT NULL").groupBy("file_name").agg(F.min("source").alias("source"))
    latest = latest_records(valid_rows_with_order(lines).join(sources, "file_name"), ["source", "country", "year"])
    latest = stage_table(latest.select("source", "country", "year", *[f"{c}_imports" for c in COMMODITIES]), "records-by-source")

    def side(name: str) -> DataFrame:
        return latest.select("country", "year", F.col("source").alias(f"source_{name}"), F.struct(*[F.col(f"{c}_imports").alias(c) for c in COMMODITIES]).alias(name))

    # An area and year has one row per office, so the join makes a few pairs for each.
    pairs = side("a").join(side("b"), ["country", "year"]).filter("source_a < source_b")
    figures = F.inline(F.array(*(F.struct(F.lit(c).alias("commodity"), F.col(f"a.{c}").alias("a"), F.col(f"b.{c}").alias("b")) for c in COMMODITIES)))
    a, b = F.col("a").cast("double"), F.col("b").cast("double")
    gap = F.coalesce(F.try_divide(F.abs(a - b), F.greatest(F.abs(a), F.abs(b))), F.lit(0.0))
    return (
        pairs.select("source_a", "source_b", figures)
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("commodity", "source_a", "source_b")
        .agg(
            F.count(F.lit(1)).alias("n_common"),
            F.count_if(F.col("a") == F.col("b")).alias("n_equal"),
            F.sum("a").alias("imports_a"),
            F.sum("b").alias("imports_b"),
            F.avg(gap).alias("mean_gap"),
        )
    )


_SQL_MEASURES = f"row({', '.join(MEASURES)})"

# Equivalent DuckDB SQL, used to test the query: what each delivered file added, changed or confirmed.
DELIVERY_EFFECTS_SQL = f"""
WITH files AS (SELECT file_name, max(received_at) AS received_at, count(*) FILTER (line_no <> 0) AS n_lines
               FROM sheet_lines GROUP BY file_name),
valid AS ({SQL_VALID_ROWS}),
records AS (SELECT v.file_name, f.received_at, country, year, {', '.join(MEASURES)}
            FROM valid v JOIN files f USING (file_name)
            QUALIFY row_number() OVER (PARTITION BY v.file_name, country, year ORDER BY line_no DESC, line_id DESC) = 1),
compared AS (SELECT file_name, row_number() OVER w AS nth, {_SQL_MEASURES} IS NOT DISTINCT FROM lag({_SQL_MEASURES}) OVER w AS same
             FROM records WINDOW w AS (PARTITION BY country, year ORDER BY received_at, file_name))
SELECT file_name, received_at, n_lines,
       n_lines - (SELECT count(*) FROM valid v WHERE v.file_name = f.file_name) AS n_rejected,
       (SELECT count(*) FROM compared c WHERE c.file_name = f.file_name AND nth = 1) AS n_new,
       (SELECT count(*) FROM compared c WHERE c.file_name = f.file_name AND nth > 1 AND NOT same) AS n_changed,
       (SELECT count(*) FROM compared c WHERE c.file_name = f.file_name AND nth > 1 AND same) AS n_confirmed
FROM files f
"""

# Equivalent DuckDB SQL, used to test the query: imports that two sending offices report for the same area and year.
SOURCE_AGREEMENT_SQL = f"""
WITH latest AS (
  SELECT s.source, v.* FROM ({SQL_VALID_ROWS}) v
  JOIN (SELECT file_name, min(source) AS source FROM sheet_files GROUP BY file_name HAVING min(source) IS NOT NULL) s USING (file_name)
  QUALIFY row_number() OVER (PARTITION BY source, country, year ORDER BY received_at DESC, file_name DESC, line_no DESC, line_id DESC) = 1),
figures AS ({' UNION ALL '.join(f"SELECT '{c}' AS commodity, source, country, year, {c}_imports AS n FROM latest WHERE {c}_imports IS NOT NULL" for c in COMMODITIES)})
SELECT commodity, a.source AS source_a, b.source AS source_b, count(*) AS n_common, count(*) FILTER (a.n = b.n) AS n_equal,
       sum(a.n)::BIGINT AS imports_a, sum(b.n)::BIGINT AS imports_b,
       avg(coalesce(abs(a.n - b.n) / nullif(greatest(abs(a.n), abs(b.n)), 0), 0)) AS mean_gap
FROM figures a JOIN figures b USING (commodity, country, year) WHERE a.source < b.source GROUP BY ALL
"""
