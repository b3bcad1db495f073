"""Stock levels of the focus countries and their record-to-record changes.

Rules: keep lines whose field 96, trimmed, is one of the focus countries; the
country itself stays untrimmed, so a padded name forms a series of its own.
Year and the four stock levels are trimmed and must be strict integers, or
the job fails.  Within a series records are ordered by year, then by the four
levels; missing years are stepped over.  No header is skipped: a header line
never names a focus country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.functions.fields import (
    parse_int_strict,
    split_once,
    sql_fields_of,
    sql_is_int,
    sql_trim_of,
    strict_field,
    trim_control,
)
from granary.layout import COMMODITIES, COUNTRY_POS, FOCUS_COUNTRIES, POSITIONAL_FIELDS, STOCK_POS, YEAR_POS
from granary.operators.frequency import top_ranked
from granary.operators.series import previous_in_order

SERIES_ORDER = ["year", *COMMODITIES]


def include_trimmed_keys(df: DataFrame, column: str, values: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep rows whose trimmed column equals one of the values; the column stays untrimmed."""
    return df.filter(trim_control(column).isin(list(values)))


def focus_stock_rows(
    lines: DataFrame, countries: tuple[str, ...] = FOCUS_COUNTRIES, ids: tuple[str, ...] = ("line_id",)
) -> DataFrame:
    """The columns ``ids``, country (untrimmed), year and the four parsed stock levels of every kept line."""
    fields = split_once(lines.select(*ids, "text"), out="_fields", max_fields=POSITIONAL_FIELDS).select(
        *ids, "_fields", strict_field("_fields", COUNTRY_POS).alias("country")
    )
    kept = include_trimmed_keys(fields, "country", countries)
    return kept.select(
        *ids,
        "country",
        parse_int_strict(strict_field("_fields", YEAR_POS), "year", "int").alias("year"),
        *[
            parse_int_strict(strict_field("_fields", STOCK_POS[c]), f"{c} stock").alias(c)
            for c in COMMODITIES
        ],
    )


def with_previous_record(rows: DataFrame, method: str = "range", ids: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Each focus record with its predecessor's year and levels (``prev_*``)."""
    return previous_in_order(rows, ["country"], [*SERIES_ORDER, *ids], ["year", *COMMODITIES], method=method)


def traced_stock_changes(lines: DataFrame, countries: tuple[str, ...] = FOCUS_COUNTRIES) -> DataFrame:
    """The stock changes with the file and line that each record comes from."""
    ids = ("file_name", "line_no")
    return _changes(with_previous_record(focus_stock_rows(lines, countries, ids), ids=ids), *ids)


def stock_changes_from_rows(rows: DataFrame, method: str = "range") -> DataFrame:
    """country, year and four changes; 0 for a series' first record."""
    return _changes(with_previous_record(rows, method))


def _changes(paired: DataFrame, *ids: str) -> DataFrame:
    return paired.select(
        *ids,
        "country",
        "year",
        *[
            F.when(F.col("_has_prev"), F.col(c) - F.col(f"prev_{c}")).otherwise(F.lit(0).cast("bigint")).alias(f"{c}_change")
            for c in COMMODITIES
        ],
    )


def stock_changes(lines: DataFrame, countries: tuple[str, ...] = FOCUS_COUNTRIES) -> DataFrame:
    """Record-to-record stock changes of the focus countries, ordered by country and year."""
    return stock_changes_from_rows(focus_stock_rows(lines, countries)).orderBy("country", "year")


def consecutive_stock_pairs(lines: DataFrame, countries: tuple[str, ...] = FOCUS_COUNTRIES) -> DataFrame:
    """Each record after the first of its series, beside the record before it."""
    paired = with_previous_record(focus_stock_rows(lines, countries)).filter("_has_prev")
    return paired.select(
        "country",
        "prev_year",
        "year",
        *[F.col(f"prev_{c}") for c in COMMODITIES],
        *COMMODITIES,
    )


def yearly_stock_series(lines: DataFrame, countries: tuple[str, ...] = FOCUS_COUNTRIES) -> DataFrame:
    """One row per series: its records as a list of structs in (year, levels) order.

    The list holds a whole series in one row by definition; for very long
    series prefer :func:`consecutive_stock_pairs` or :func:`write_series_by_country`.
    """
    rows = focus_stock_rows(lines, countries)
    return rows.groupBy("country").agg(
        F.sort_array(F.collect_list(F.struct("year", *COMMODITIES))).alias("series")
    )


def stock_change_summary(lines: DataFrame, countries: tuple[str, ...] = FOCUS_COUNTRIES) -> DataFrame:
    """Net change per series from first to last record, without ordering the series.

    The first and last records are the least and greatest (year, levels)
    tuples, found by a partial aggregation, so no series is sorted or held
    in one task.
    """
    rows = focus_stock_rows(lines, countries)
    key = F.struct("year", *COMMODITIES)
    agg = rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_records"), F.min(key).alias("_first"), F.max(key).alias("_last")
    )
    return agg.select(
        "country",
        "n_records",
        F.col("_first.year").alias("first_year"),
        F.col("_last.year").alias("last_year"),
        *[(F.col(f"_last.{c}") - F.col(f"_first.{c}")).alias(f"{c}_net") for c in COMMODITIES],
    )


def largest_stock_drops(lines: DataFrame, k: int = 20, countries: tuple[str, ...] = FOCUS_COUNTRIES) -> DataFrame:
    """Per commodity, the k most negative record-to-record changes (ties at the edge kept)."""
    changes = stock_changes_from_rows(focus_stock_rows(lines, countries))
    out = None
    for c in COMMODITIES:
        falls = changes.filter(F.col(f"{c}_change") < 0).select(
            F.lit(c).alias("commodity"), "country", "year", F.col(f"{c}_change").alias("change")
        )
        ranked = top_ranked(falls, k, value="change", ascending=True).select(
            "commodity", "rank", "country", "year", "change"
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out


def cluster_series(rows: DataFrame) -> DataFrame:
    """Put each country's rows in one partition, contiguous and in (year, levels) order."""
    return rows.repartition("country").sortWithinPartitions("country", *SERIES_ORDER, "line_id")


def write_series_by_country(rows: DataFrame, path: str) -> None:
    """Write files where each country's records lie in one file, in year order; no global sort."""
    cluster_series(rows).write.mode("errorifexists").parquet(path)


_FOCUS_LIST = ", ".join(f"'{n}'" for n in FOCUS_COUNTRIES)


def _sql_strict(pos: int, dtype: str = "BIGINT") -> str:
    t = sql_trim_of(f"fs[{pos + 1}]")
    return f"(CASE WHEN {sql_is_int(t)} THEN CAST({t} AS {dtype}) ELSE error('malformed value') END)"


_SQL_FOCUS_ROWS = f"""
  SELECT line_id, fs[{COUNTRY_POS + 1}] AS country, {_sql_strict(YEAR_POS, 'INTEGER')} AS year,
         {', '.join(f'{_sql_strict(STOCK_POS[c])} AS {c}' for c in COMMODITIES)}
  FROM (SELECT line_id, {sql_fields_of('text')} AS fs FROM sheet_lines)
  WHERE {sql_trim_of(f'fs[{COUNTRY_POS + 1}]')} IN ({_FOCUS_LIST})
"""

# Equivalent DuckDB SQL, used to test the query: the kept focus-country records with parsed levels.
FOCUS_STOCK_ROWS_SQL = _SQL_FOCUS_ROWS

_SQL_W = "(PARTITION BY country ORDER BY year, wheat, maize, barley, sunflower_oil, line_id)"

# Equivalent DuckDB SQL, used to test the query: record-to-record stock changes of the focus countries.
STOCK_CHANGES_SQL = f"""
SELECT country, year,
       {', '.join(f'{c} - lag({c}, 1, {c}) OVER w AS {c}_change' for c in COMMODITIES)}
FROM ({_SQL_FOCUS_ROWS})
WINDOW w AS {_SQL_W}
ORDER BY country, year
"""

# Equivalent DuckDB SQL, used to test the query: consecutive record pairs of each focus series.
CONSECUTIVE_STOCK_PAIRS_SQL = f"""
WITH pairs AS (
  SELECT country, lag(year) OVER w AS prev_year, year,
         {', '.join(f'lag({c}) OVER w AS prev_{c}' for c in COMMODITIES)},
         {', '.join(COMMODITIES)}, row_number() OVER w AS rn
  FROM ({_SQL_FOCUS_ROWS})
  WINDOW w AS {_SQL_W}
) SELECT * EXCLUDE (rn) FROM pairs WHERE rn > 1
"""

# Equivalent DuckDB SQL, used to test the query: net change per focus series.
STOCK_CHANGE_SUMMARY_SQL = f"""
SELECT country, count(*) AS n_records,
       min({{'y': year, 'w': wheat, 'm': maize, 'b': barley, 's': sunflower_oil}}).y AS first_year,
       max({{'y': year, 'w': wheat, 'm': maize, 'b': barley, 's': sunflower_oil}}).y AS last_year,
       {', '.join(f"max({{'y': year, 'w': wheat, 'm': maize, 'b': barley, 's': sunflower_oil}}).{c[0]} - min({{'y': year, 'w': wheat, 'm': maize, 'b': barley, 's': sunflower_oil}}).{c[0]} AS {c}_net" for c in COMMODITIES)}
FROM ({_SQL_FOCUS_ROWS}) GROUP BY country
"""

# Equivalent DuckDB SQL, used to test the query: the twenty largest stock falls per commodity.
LARGEST_STOCK_DROPS_SQL = f"""
WITH ch AS (
  SELECT country, year,
         {', '.join(f'{c} - lag({c}, 1, {c}) OVER w AS {c}_change' for c in COMMODITIES)}
  FROM ({_SQL_FOCUS_ROWS}) WINDOW w AS {_SQL_W}
), long AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS commodity, country, year, {c}_change AS change FROM ch WHERE {c}_change < 0" for c in COMMODITIES)}
)
SELECT commodity, rank, country, year, change FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY commodity ORDER BY change) AS INTEGER) AS rank FROM long
) WHERE rank <= 20
"""


def stock_changes_all_countries(lines: DataFrame) -> DataFrame:
    """Record-to-record stock changes for every area, on the validated typed rows.

    Series are the rows of one trimmed area name, roll-ups included, ordered
    by year, then the four stocks (NULLs first), then line_id.  A change is
    NULL when either level is NULL; a series' first record gets 0 when its
    level is present.
    """
    from granary.operators.wide import load_wide_rows

    rows = load_wide_rows(lines).select(
        "line_id", "country", "year", *[F.col(f"{c}_stocks").alias(c) for c in COMMODITIES]
    )
    paired = previous_in_order(rows, ["country"], [*SERIES_ORDER, "line_id"], list(COMMODITIES))
    return paired.select(
        "line_id",
        "country",
        "year",
        *[
            F.when(F.col("_has_prev"), F.col(c) - F.col(f"prev_{c}"))
            .otherwise(F.when(F.col(c).isNotNull(), F.lit(0).cast("bigint")))
            .alias(f"{c}_change")
            for c in COMMODITIES
        ],
    )


def _all_countries_sql() -> str:
    from granary.operators.wide import SQL_VALID_ROWS

    order = ", ".join(["year", *[f"{c}_stocks NULLS FIRST" for c in COMMODITIES], "line_id"])
    return f"""
SELECT line_id, country, year,
       {', '.join(f'CASE WHEN row_number() OVER w = 1 THEN CASE WHEN {c}_stocks IS NOT NULL THEN 0 END ELSE {c}_stocks - lag({c}_stocks) OVER w END AS {c}_change' for c in COMMODITIES)}
FROM ({SQL_VALID_ROWS}) WINDOW w AS (PARTITION BY country ORDER BY {order})
"""


# Equivalent DuckDB SQL, used to test the query: stock changes of every area on the typed rows.
STOCK_CHANGES_ALL_COUNTRIES_SQL = _all_countries_sql()

# Equivalent DuckDB SQL, used to test the query: each focus series as one ordered list.
YEARLY_STOCK_SERIES_SQL = f"""
SELECT country,
       list({{'year': year, 'wheat': wheat, 'maize': maize, 'barley': barley, 'sunflower_oil': sunflower_oil}}
            ORDER BY year, wheat, maize, barley, sunflower_oil) AS series
FROM ({_SQL_FOCUS_ROWS}) GROUP BY country
"""

# Equivalent DuckDB SQL, used to test the query: the focus records (the written files hold exactly these rows).
SERIES_BY_COUNTRY_FILES_SQL = _SQL_FOCUS_ROWS

# Equivalent DuckDB SQL, used to test the query: the stock-change output lines, tab-separated.
STOCK_CHANGES_TSV_SQL = f"""
SELECT concat_ws(chr(9), country, CAST(year AS VARCHAR), {', '.join(f'CAST({c}_change AS VARCHAR)' for c in COMMODITIES)}) AS line
FROM ({STOCK_CHANGES_SQL})
"""
