"""The current panel and what is computed on it.

The current panel holds, for every (area, year), the latest valid record:
latest received_at, ties to the greater file name, then the greater line
number.  It is one partial aggregation (max of an ordered struct), so repeated
restatements of a hot key are folded inside each task before the shuffle.
The panel has at most one row per area and year, so windows over one area's
years are small and safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.layout import COMMODITIES, MEASURES
from granary.operators.series import previous_in_order
from granary.operators.wide import SQL_VALID_ROWS, valid_rows_with_order

PANEL_COLUMNS = ["country", "year", "line_id", "received_at", *MEASURES]


def latest_records(valid: DataFrame, keys: list[str]) -> DataFrame:
    """Latest record per key by (received_at, file_name, line_no)."""
    winner = F.max(F.struct("received_at", "file_name", "line_no", "line_id", *MEASURES)).alias("_w")
    agg = valid.groupBy(*keys).agg(winner)
    return agg.select(*keys, "_w.line_id", "_w.received_at", *[F.col(f"_w.{m}") for m in MEASURES])


def current_panel_from_rows(valid: DataFrame) -> DataFrame:
    """Current panel from typed rows that carry file_name and line_no."""
    return latest_records(valid, ["country", "year"]).select(*PANEL_COLUMNS)


def current_panel(lines: DataFrame) -> DataFrame:
    """Latest valid record per (country, year) over all lines."""
    return current_panel_from_rows(valid_rows_with_order(lines))


def _by_country(order: str = "year") -> Window:
    return Window.partitionBy("country").orderBy(order)


def import_changes(panel: DataFrame) -> DataFrame:
    """Per area, imports minus those of the previous reported year; gaps are stepped over."""
    w = _by_country()
    return panel.select(
        "country",
        "year",
        F.lag("year").over(w).alias("prev_year"),
        *[(F.col(f"{c}_imports") - F.lag(f"{c}_imports").over(w)).alias(f"{c}_change") for c in COMMODITIES],
    )


def stock_changes_by_calendar_year(panel: DataFrame) -> DataFrame:
    """Stocks minus those of exactly the previous calendar year; NULL across a gap."""
    w = _by_country()
    prev_year = F.lag("year").over(w)
    adjacent = prev_year == F.col("year") - 1
    return panel.select(
        "country",
        "year",
        *[
            F.when(adjacent, F.col(f"{c}_stocks") - F.lag(f"{c}_stocks").over(w)).alias(f"{c}_change")
            for c in COMMODITIES
        ],
    )


def cumulative_imports(panel: DataFrame) -> DataFrame:
    """Running import totals per area over its reported years (NULL counts 0)."""
    w = _by_country().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return panel.select(
        "country",
        "year",
        *[F.sum(F.coalesce(F.col(f"{c}_imports"), F.lit(0))).over(w).cast("bigint").alias(f"{c}_cum") for c in COMMODITIES],
    )


def stock_moving_average(panel: DataFrame, records: int = 3) -> DataFrame:
    """Mean of the non-null stocks over this record and the previous ones (by order)."""
    w = _by_country().rowsBetween(-(records - 1), Window.currentRow)
    return panel.select(
        "country",
        "year",
        *[F.avg(F.col(f"{c}_stocks")).over(w).alias(f"{c}_avg") for c in COMMODITIES],
    )


def stock_gap_fill(panel: DataFrame) -> DataFrame:
    """Stocks per area, commodity and year, with missing years filled by straight lines.

    Reported years keep their value (filled false); every year strictly
    between two reported years a < b gets the interpolated value.
    """
    long = panel.select(
        "country",
        "year",
        F.inline(F.array(*[F.struct(F.lit(c).alias("commodity"), F.col(f"{c}_stocks").alias("stocks")) for c in COMMODITIES])),
    ).filter(F.col("stocks").isNotNull())
    w = Window.partitionBy("country", "commodity").orderBy("year")
    spans = long.select(
        "country", "commodity", "year", "stocks",
        F.lead("year").over(w).alias("_next_year"), F.lead("stocks").over(w).alias("_next_stocks"),
    )
    reported = spans.select(
        "country", "commodity", "year", F.col("stocks").cast("double").alias("stocks"), F.lit(False).alias("filled")
    )
    gaps = spans.filter(F.col("_next_year") > F.col("year") + 1).select(
        "country", "commodity", "year", "stocks", "_next_year", "_next_stocks",
        F.explode(F.sequence(F.col("year") + 1, F.col("_next_year") - 1)).alias("_y"),
    )
    filled = gaps.select(
        "country",
        "commodity",
        F.col("_y").alias("year"),
        (
            F.col("stocks").cast("double")
            + (F.col("_next_stocks") - F.col("stocks")).cast("double") * (F.col("_y") - F.col("year")) / (F.col("_next_year") - F.col("year"))
        ).alias("stocks"),
        F.lit(True).alias("filled"),
    )
    return reported.unionByName(filled)


def revision_history(lines: DataFrame) -> DataFrame:
    """Every change of an import or stock value between successive versions of an (area, year).

    Versions are ordered by (received_at, file_name, line_no).  One key can be
    restated very often, so the pairing uses the range plan of
    :func:`previous_in_order`, which splits hot keys across tasks.
    """
    valid = valid_rows_with_order(lines)
    paired = previous_in_order(
        valid, ["country", "year"], ["received_at", "file_name", "line_no", "line_id"], ["line_id", *MEASURES]
    ).filter("_has_prev")
    changes = paired.select(
        "country",
        "year",
        "line_id",
        "prev_line_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("measure"),
                        F.col(f"prev_{m}").alias("old_value"),
                        F.col(m).alias("new_value"),
                    )
                    for m in MEASURES
                ]
            )
        ),
    )
    return changes.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "country", "year", "measure", "old_value", "new_value",
        F.col("prev_line_id").alias("old_line_id"), F.col("line_id").alias("new_line_id"),
    )


def duplicate_country_years(valid: DataFrame) -> DataFrame:
    """(area, year) keys with two or more rows and whether the repeats agree."""
    # Equal rows of a file are folded first; two distinct counts make copies of every row they read.
    versions = valid.groupBy("country", "year", "file_name", *MEASURES).agg(
        F.count(F.lit(1)).alias("_n"), F.max("received_at").alias("_received")
    )
    agg = versions.groupBy("country", "year").agg(
        F.sum("_n").alias("n_rows"),
        F.count_distinct(F.struct(*MEASURES)).alias("n_versions"),
        F.count_distinct("file_name").alias("n_files"),
        F.max("_received").alias("last_received"),
    )
    return agg.filter(F.col("n_rows") >= 2)


# Years that one row can list.
LONGEST_SPAN = 1_000_000


def year_gaps(valid: DataFrame) -> DataFrame:
    """Per area: first and last year, distinct years, and the years missing in between.

    An area with years more than LONGEST_SPAN apart, such as a date read as a
    year, fails the job.
    """
    years = valid.select("country", "year").distinct()
    agg = years.groupBy("country").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
        F.collect_list("year").alias("_years"),
    )
    span = F.col("last_year").cast("bigint") - F.col("first_year")
    wrong = F.concat(F.lit("the years of an area are too far apart to list: "), "country", F.lit(" "), F.col("first_year").cast("string"), F.lit(" to "), F.col("last_year").cast("string"))
    all_years = F.when(span <= LONGEST_SPAN, F.sequence("first_year", "last_year")).otherwise(F.raise_error(wrong).cast("array<int>"))
    return agg.select(
        "country", "first_year", "last_year", "n_years", F.array_sort(F.array_except(all_years, "_years")).alias("missing")
    )


_SQL_PANEL = f"""
  SELECT country, year, w.line_id AS line_id, w.received_at AS received_at,
         {', '.join(f'w.{m} AS {m}' for m in MEASURES)}
  FROM (SELECT country, year,
               arg_max({{'line_id': line_id, 'received_at': received_at, {', '.join(f"'{m}': {m}" for m in MEASURES)}}},
                       {{'r': received_at, 'f': file_name, 'n': line_no}}) AS w
        FROM ({SQL_VALID_ROWS}) GROUP BY country, year)
"""

# Equivalent DuckDB SQL, used to test the query: the current panel.
CURRENT_PANEL_SQL = _SQL_PANEL

# Equivalent DuckDB SQL, used to test the query: import change to the previous reported year.
IMPORT_CHANGES_SQL = f"""
SELECT country, year, lag(year) OVER w AS prev_year,
       {', '.join(f'{c}_imports - lag({c}_imports) OVER w AS {c}_change' for c in COMMODITIES)}
FROM ({_SQL_PANEL}) WINDOW w AS (PARTITION BY country ORDER BY year)
"""

# Equivalent DuckDB SQL, used to test the query: stock change against exactly the previous calendar year.
STOCK_CHANGES_BY_CALENDAR_YEAR_SQL = f"""
SELECT a.country, a.year, {', '.join(f'a.{c}_stocks - b.{c}_stocks AS {c}_change' for c in COMMODITIES)}
FROM ({_SQL_PANEL}) a LEFT JOIN ({_SQL_PANEL}) b ON a.country = b.country AND b.year = a.year - 1
"""

# Equivalent DuckDB SQL, used to test the query: running import totals.
CUMULATIVE_IMPORTS_SQL = f"""
SELECT country, year,
       {', '.join(f'CAST(sum(coalesce({c}_imports, 0)) OVER w AS BIGINT) AS {c}_cum' for c in COMMODITIES)}
FROM ({_SQL_PANEL}) WINDOW w AS (PARTITION BY country ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Equivalent DuckDB SQL, used to test the query: three-record moving average of stocks.
STOCK_MOVING_AVERAGE_SQL = f"""
SELECT country, year,
       {', '.join(f'avg({c}_stocks) OVER w AS {c}_avg' for c in COMMODITIES)}
FROM ({_SQL_PANEL}) WINDOW w AS (PARTITION BY country ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

_SQL_LONG_STOCKS = " UNION ALL ".join(
    f"SELECT country, year, '{c}' AS commodity, {c}_stocks AS stocks FROM ({_SQL_PANEL}) WHERE {c}_stocks IS NOT NULL"
    for c in COMMODITIES
)

# Equivalent DuckDB SQL, used to test the query: stocks with missing years interpolated.
STOCK_GAP_FILL_SQL = f"""
WITH s AS ({_SQL_LONG_STOCKS}),
sp AS (SELECT *, lead(year) OVER w AS ny, lead(stocks) OVER w AS ns FROM s
       WINDOW w AS (PARTITION BY country, commodity ORDER BY year))
SELECT country, commodity, year, CAST(stocks AS DOUBLE) AS stocks, false AS filled FROM sp
UNION ALL
SELECT country, commodity, CAST(y AS INTEGER) AS year,
       CAST(stocks AS DOUBLE) + CAST(ns - stocks AS DOUBLE) * (y - year) / (ny - year) AS stocks, true AS filled
FROM (SELECT *, unnest(generate_series(year + 1, ny - 1)) AS y FROM sp WHERE ny > year + 1)
"""

# Equivalent DuckDB SQL, used to test the query: value changes between successive versions of a record.
REVISION_HISTORY_SQL = f"""
WITH v AS (
  SELECT *, {', '.join(f'lag({m}) OVER w AS prev_{m}' for m in MEASURES)}, lag(line_id) OVER w AS prev_line_id,
         row_number() OVER w AS rn
  FROM ({SQL_VALID_ROWS})
  WINDOW w AS (PARTITION BY country, year ORDER BY received_at, file_name, line_no, line_id)
)
{' UNION ALL '.join(f"SELECT country, year, '{m}' AS measure, prev_{m} AS old_value, {m} AS new_value, prev_line_id AS old_line_id, line_id AS new_line_id FROM v WHERE rn > 1 AND prev_{m} IS DISTINCT FROM {m}" for m in MEASURES)}
"""

# Equivalent DuckDB SQL, used to test the query: repeated (area, year) keys.
DUPLICATE_COUNTRY_YEARS_SQL = f"""
SELECT country, year, count(*) AS n_rows,
       count(DISTINCT {{{', '.join(f"'{m}': {m}" for m in MEASURES)}}}) AS n_versions,
       count(DISTINCT file_name) AS n_files, max(received_at) AS last_received
FROM ({SQL_VALID_ROWS}) GROUP BY country, year HAVING count(*) >= 2
"""

# Equivalent DuckDB SQL, used to test the query: year span and missing years per area.
YEAR_GAPS_SQL = f"""
SELECT country, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years,
       list_sort(list_filter(generate_series(min(year), max(year)), lambda y: NOT list_contains(list(year), y)))::INTEGER[] AS missing
FROM ({SQL_VALID_ROWS}) GROUP BY country
"""
