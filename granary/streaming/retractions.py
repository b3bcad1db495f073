"""Import totals that take a withdrawn file out again.

Files are counted in the month of their arrival and taken out in the month in
which a revision supersedes them.  Both are signed changes, so a month needs
only the lines that arrived in it and the stored totals of the files that were
withdrawn; no earlier line is read again.

Each run stores its months in a folder of its own: the totals of each file that
was counted, and the totals of each area whose figures changed.  The folder
counts once its last table is complete, so a run that stops halfway leaves
nothing behind, and the next one starts after the last stored month.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.layout import COMMODITIES
from granary.operators.imports import SQL_IMPORT_ROWS, import_rows, with_total
from granary.session import complete_tables
from granary.sources.headers import drop_file_headers

FIGURES = ("n_lines", *COMMODITIES)


def _month(moment: str) -> Column:
    return F.trunc(F.col(moment).cast("date"), "month")


def _stored(spark: SparkSession, state: str) -> list[tuple[date, str]]:
    """Last month and folder of each finished run, in order."""
    folders = [path.rsplit("/", 1)[0] for path in complete_tables(spark, f"{state}/until-*/changes")]
    return sorted((date.fromisoformat(folder.rsplit("/until-", 1)[1][:10]), folder) for folder in folders)


def update_totals(spark: SparkSession, lines: DataFrame, files: DataFrame, state: str, until: date | None = None) -> None:
    """Apply all months after the last stored one, up to the month of ``until`` (default: the last one with any arrival).

    A month should be over when it is applied: files and manifest entries that
    arrive in a stored month later on are not looked at.  An import that is no
    integer fails the run, unless its file was withdrawn by the end of the month
    in which it came.
    """
    stored = _stored(spark, state)
    withdrawals = files.where("supersedes is not null").groupBy(F.col("supersedes").alias("file_name")).agg(F.min(_month("received_at")).alias("withdrawn"))
    if until is None:
        last = lines.select("received_at").unionByName(files.select("received_at")).agg(F.max("received_at")).first()[0]
        if last is None:
            return
        until = last.date()
    until = until.replace(day=1)
    if stored and until <= stored[-1][0]:
        return

    def pending(month: str) -> Column:
        return (F.col(month) <= until) & (F.col(month) > stored[-1][0] if stored else F.lit(True))

    target = f"{state}/until-{until.isoformat()}-{uuid.uuid4().hex}"
    arrived = drop_file_headers(lines).withColumn("month", _month("received_at")).where(pending("month"))
    if stored:  # on the column itself, so that the scan skips what came before
        arrived = arrived.where(F.col("received_at") > F.lit(stored[-1][0]))
    counted = arrived.join(withdrawals, "file_name", "left").where("withdrawn is null or withdrawn > month")
    per_file = import_rows(counted, extra=("file_name", "month")).groupBy("file_name", "month", "country")
    per_file.agg(F.count("*").alias("n_lines"), *[F.sum(c).alias(c) for c in COMMODITIES]).write.parquet(f"{target}/files")

    added = spark.read.parquet(f"{target}/files")
    known = spark.read.parquet(*[f"{folder}/files" for _, folder in stored], f"{target}/files")
    taken = known.join(withdrawals.where(pending("withdrawn")), "file_name").select(
        F.col("withdrawn").alias("month"), "country", *[(-F.col(c)).alias(c) for c in FIGURES]
    )
    changes = added.select("month", "country", *FIGURES).unionByName(taken).groupBy("month", "country").agg(*[F.sum(c).alias(c) for c in FIGURES])
    changed = changes.where(" or ".join(f"{c} != 0" for c in FIGURES))
    before = _latest(read_totals(spark, state)) if stored else spark.createDataFrame([], "country string, " + ", ".join(f"{c} bigint" for c in FIGURES))
    before = before.select("country", *[F.col(c).alias(f"_{c}") for c in FIGURES])
    so_far = Window.partitionBy("country").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = changed.join(before, "country", "left").select(
        "month",
        "country",
        *[(F.coalesce(F.col(f"_{c}"), F.lit(0)) + F.sum(c).over(so_far)).alias(c) for c in FIGURES],
        sum((F.col(c) for c in COMMODITIES), F.lit(0)).cast("bigint").alias("change"),
    )
    with_total(totals).select("month", "country", *FIGURES, "total", "change").write.parquet(f"{target}/changes")


def _latest(totals: DataFrame) -> DataFrame:
    last = totals.groupBy("country").agg(F.max_by(F.struct(*FIGURES), "month").alias("_t"))
    return last.select("country", "_t.*")


def read_totals(spark: SparkSession, state: str) -> DataFrame:
    """A row per month and area whose totals changed: the totals at the month's end, and the change of their sum.

    An area that has lost all its lines has zeros.
    """
    stored = _stored(spark, state)
    if not stored:
        raise FileNotFoundError(f"no month has been stored in {state} yet")
    return spark.read.parquet(*[f"{folder}/changes" for _, folder in stored])


def read_current_totals(spark: SparkSession, state: str) -> DataFrame:
    """The latest totals of each area that has any line left."""
    return with_total(_latest(read_totals(spark, state)).where("n_lines != 0")).select("country", *COMMODITIES, "total").orderBy("country")


# Equivalent DuckDB SQL, used to test the query: the totals are computed anew at each month's end and compared with those before.
RETRACTED_IMPORT_TOTALS_SQL = f"""
WITH withdrawals AS (
  SELECT supersedes AS file_name, min(date_trunc('month', received_at)) AS withdrawn FROM sheet_files WHERE supersedes IS NOT NULL GROUP BY 1
), kept AS (
  SELECT i.*, date_trunc('month', l.received_at) AS arrived, withdrawn
  FROM ({SQL_IMPORT_ROWS}) i JOIN sheet_lines l ON l.line_id = i.line_id LEFT JOIN withdrawals w ON w.file_name = l.file_name
), ends AS (
  SELECT * FROM (SELECT arrived AS month FROM kept UNION SELECT withdrawn FROM kept WHERE withdrawn IS NOT NULL), (SELECT DISTINCT country FROM kept)
), totals AS (
  SELECT month, e.country, count(k.country) AS n_lines, {', '.join(f'CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}' for c in COMMODITIES)}
  FROM ends e LEFT JOIN kept k ON k.country = e.country AND arrived <= month AND (withdrawn IS NULL OR withdrawn > month) GROUP BY 1, 2
), steps AS (
  SELECT *, {' + '.join(COMMODITIES)} AS total,
         {', '.join(f'coalesce(lag({c}) OVER w, 0) AS old_{c}' for c in FIGURES)} FROM totals WINDOW w AS (PARTITION BY country ORDER BY month)
)
SELECT CAST(month AS DATE) AS month, country, {', '.join(FIGURES)}, total, total - {' - '.join(f'old_{c}' for c in COMMODITIES)} AS change
FROM steps WHERE {' OR '.join(f'{c} <> old_{c}' for c in FIGURES)}
"""
