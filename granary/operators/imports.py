"""Import totals: per-area sums of the four import measures.

Rules: the area is field 96 exactly as written (untrimmed); lines whose area
is exactly one of the roll-up names are left out before any parsing; an
empty import counts 0 and anything else must be a strict integer or the job
fails.  Sums are 64-bit.  Every total is a group-by with map-side partial
aggregation, so hot areas are combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions.fields import (
    field_at,
    parse_int_or_zero,
    split_once,
    sql_fields_of,
    sql_is_int,
    sql_trim_of,
    strict_field,
    trim_control,
)
from granary.layout import COMMODITIES, COUNTRY_POS, IMPORT_POS, POSITIONAL_FIELDS, ROLLUP_NAMES, YEAR_POS
from granary.sources.headers import drop_file_headers


def exclude_keys(df: DataFrame, column: str, values: tuple[str, ...] | list[str]) -> DataFrame:
    """Drop rows whose column equals one of the values exactly; NULL keys stay."""
    c = F.col(column)
    return df.filter(c.isNull() | ~c.isin(list(values)))


def import_rows(lines: DataFrame, rollups: tuple[str, ...] = ROLLUP_NAMES,
                extra: tuple[str, ...] = (), extra_fields: dict[str, int] | None = None) -> DataFrame:
    """Kept data lines with parsed imports: line_id, country, wheat, maize, barley, sunflower_oil.

    ``lines`` must already be without header lines.  Columns named in
    ``extra`` are carried through; ``extra_fields`` adds raw fields by
    position (NULL past the end).  A line without field 96 fails the job.
    """
    extra_fields = extra_fields or {}
    fields = split_once(lines.select("line_id", *extra, "text"), out="_fields", max_fields=POSITIONAL_FIELDS).select(
        "line_id", *extra, "_fields", strict_field("_fields", COUNTRY_POS).alias("country")
    )
    kept = exclude_keys(fields, "country", rollups)
    return kept.select(
        "line_id",
        *extra,
        *[field_at("_fields", p).alias(n) for n, p in extra_fields.items()],
        "country",
        *[
            parse_int_or_zero(strict_field("_fields", IMPORT_POS[c]), f"{c} import").alias(c)
            for c in COMMODITIES
        ],
    )


def sum_by_key(rows: DataFrame, keys: list[str], measures: tuple[str, ...] = COMMODITIES) -> DataFrame:
    """Sum several measures per key in one pass; NULL counts 0."""
    return rows.groupBy(*keys).agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0)).cast("bigint")).alias(m) for m in measures]
    )


def with_total(df: DataFrame, measures: tuple[str, ...] = COMMODITIES, name: str = "total") -> DataFrame:
    """Add the row total of the measures, computed once per aggregated row."""
    total: Column = F.lit(0).cast("bigint")
    for m in measures:
        total = total + F.col(m)
    return df.withColumn(name, total)


def import_totals(lines: DataFrame, rollups: tuple[str, ...] = ROLLUP_NAMES) -> DataFrame:
    """(country, wheat, maize, barley, sunflower_oil, total) over the data lines, ordered by country."""
    rows = import_rows(drop_file_headers(lines), rollups)
    return with_total(sum_by_key(rows, ["country"])).orderBy("country")


def import_totals_by_year(lines: DataFrame, rollups: tuple[str, ...] = ROLLUP_NAMES) -> DataFrame:
    """Totals per (country, year); the year is trimmed field 97, NULL when not an integer."""
    rows = import_rows(drop_file_headers(lines), rollups, extra_fields={"_year_text": YEAR_POS})
    t = trim_control("_year_text")
    rows = rows.withColumn(
        "year", F.when(t.rlike(r"\A[+-]?[0-9]+\z"), t.try_cast("int"))
    )
    return with_total(sum_by_key(rows, ["country", "year"])).orderBy("country", "year")


def import_totals_by_continent_year(lines: DataFrame, areas: DataFrame,
                                    rollups: tuple[str, ...] = ROLLUP_NAMES) -> DataFrame:
    """Totals per (continent, year); lines of no known country come under a NULL continent.

    Lines are first summed per country and year, which leaves little to join.
    A country listed under several continents counts under each of their names.
    """
    continents = areas.filter(F.col("kind") == "continent").select(F.col("area_id").alias("parent_id"), F.col("name").alias("continent"))
    members = areas.filter(F.col("kind") == "country").select(F.col("name").alias("country"), "parent_id").join(continents, "parent_id")
    totals = import_totals_by_year(lines, rollups).join(members.select("country", "continent").distinct(), "country", "left")
    return with_total(sum_by_key(totals, ["continent", "year"])).orderBy("continent", "year")


def file_sources(files: DataFrame) -> DataFrame:
    """One row per listed file: its least source over repeated manifest entries."""
    return files.groupBy("file_name").agg(F.min("source").alias("source"))


def import_totals_by_source(lines: DataFrame, files: DataFrame,
                            rollups: tuple[str, ...] = ROLLUP_NAMES) -> DataFrame:
    """Totals per (source, country), each file counted once.

    Lines are first summed per (file, country), which shrinks them to one row
    per file and area before the join with the manifest.
    """
    rows = import_rows(drop_file_headers(lines), rollups, extra=("file_name",))
    per_file = sum_by_key(rows, ["file_name", "country"])
    joined = per_file.join(file_sources(files), "file_name", "left")
    return with_total(sum_by_key(joined, ["source", "country"])).orderBy("source", "country")


def superseded_files(files: DataFrame) -> DataFrame:
    """Distinct file names that some manifest entry names as superseded."""
    return files.select(F.col("supersedes").alias("file_name")).filter(
        F.col("file_name").isNotNull()
    ).distinct()


def effective_import_totals(lines: DataFrame, files: DataFrame,
                            rollups: tuple[str, ...] = ROLLUP_NAMES) -> DataFrame:
    """Import totals over files that no later revision supersedes.

    Lines of superseded files are removed before parsing, so a malformed
    value in a withdrawn file does not fail the job.
    """
    live = drop_file_headers(lines).join(superseded_files(files), "file_name", "left_anti")
    rows = import_rows(live, rollups)
    return with_total(sum_by_key(rows, ["country"])).orderBy("country")


def import_quantiles(lines: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                     accuracy: int = 10_000, rollups: tuple[str, ...] = ROLLUP_NAMES) -> DataFrame:
    """Approximate quantiles of per-line imports per commodity: commodity, q, value.

    Greenwald-Khanna summaries merged across tasks; the rank error is at most
    1/accuracy.  Each returned value occurs among the commodity's values.
    """
    rows = import_rows(drop_file_headers(lines), rollups)
    long = rows.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("commodity"), F.col(c).alias("value")) for c in COMMODITIES]))
    )
    agg = long.groupBy("commodity").agg(
        F.percentile_approx("value", list(quantiles), accuracy).alias("_values")
    )
    return agg.select(
        "commodity",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("_values").alias("value"))),
    ).select("commodity", F.col("q").cast("double"), F.col("value").cast("bigint"))


_ROLLUP_LIST = ", ".join(f"'{n}'" for n in ROLLUP_NAMES)


def _sql_import(pos: int) -> str:
    f = f"fs[{pos + 1}]"
    return f"(CASE WHEN coalesce({f}, '') = '' THEN 0 WHEN {sql_is_int(f)} THEN CAST({f} AS BIGINT) ELSE error('malformed import') END)"


SQL_IMPORT_ROWS = f"""
  SELECT line_id, file_name, fs[{COUNTRY_POS + 1}] AS country, fs,
         {', '.join(f'{_sql_import(IMPORT_POS[c])} AS {c}' for c in COMMODITIES)}
  FROM (SELECT line_id, file_name, {sql_fields_of('text')} AS fs FROM sheet_lines WHERE line_no <> 0)
  WHERE fs[{COUNTRY_POS + 1}] NOT IN ({_ROLLUP_LIST})
"""

_SQL_SUMS = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in COMMODITIES)
_SQL_TOTAL = " + ".join(COMMODITIES)

# Equivalent DuckDB SQL, used to test the query: the kept lines with parsed imports.
IMPORT_ROWS_SQL = f"""
SELECT line_id, country, {', '.join(COMMODITIES)} FROM ({SQL_IMPORT_ROWS})
"""

# Equivalent DuckDB SQL, used to test the query: import totals per area.
IMPORT_TOTALS_SQL = f"""
SELECT *, {_SQL_TOTAL} AS total FROM (
  SELECT country, {_SQL_SUMS} FROM ({SQL_IMPORT_ROWS}) GROUP BY country
) ORDER BY country
"""

# Equivalent DuckDB SQL, used to test the query: import totals per area and year.
IMPORT_TOTALS_BY_YEAR_SQL = f"""
SELECT *, {_SQL_TOTAL} AS total FROM (
  SELECT country,
         CASE WHEN {sql_is_int(sql_trim_of(f'fs[{YEAR_POS + 1}]'))}
              THEN TRY_CAST({sql_trim_of(f'fs[{YEAR_POS + 1}]')} AS INTEGER) END AS year,
         {_SQL_SUMS}
  FROM ({SQL_IMPORT_ROWS}) GROUP BY 1, 2
)
"""

# Equivalent DuckDB SQL, used to test the query: import totals per continent and year.
IMPORT_TOTALS_BY_CONTINENT_YEAR_SQL = f"""
SELECT *, {_SQL_TOTAL} AS total FROM (
  SELECT m.continent, t.year, {', '.join(f'CAST(sum(t.{c}) AS BIGINT) AS {c}' for c in COMMODITIES)}
  FROM ({IMPORT_TOTALS_BY_YEAR_SQL}) t
  LEFT JOIN (SELECT DISTINCT a.name, p.name AS continent FROM areas a JOIN areas p ON a.parent_id = p.area_id
             WHERE a.kind = 'country' AND p.kind = 'continent') m ON t.country = m.name
  GROUP BY 1, 2
)
"""

# Equivalent DuckDB SQL, used to test the query: import totals per sending office and area.
IMPORT_TOTALS_BY_SOURCE_SQL = f"""
SELECT *, {_SQL_TOTAL} AS total FROM (
  SELECT s.source, r.country, {', '.join(f'CAST(sum(r.{c}) AS BIGINT) AS {c}' for c in COMMODITIES)}
  FROM ({SQL_IMPORT_ROWS}) r
  LEFT JOIN (SELECT file_name, min(source) AS source FROM sheet_files GROUP BY file_name) s
    ON r.file_name = s.file_name
  GROUP BY 1, 2
)
"""

# Equivalent DuckDB SQL, used to test the query: import totals over files no revision supersedes.
EFFECTIVE_IMPORT_TOTALS_SQL = f"""
SELECT *, {_SQL_TOTAL} AS total FROM (
  SELECT country, {_SQL_SUMS} FROM ({SQL_IMPORT_ROWS})
  WHERE file_name NOT IN (SELECT supersedes FROM sheet_files WHERE supersedes IS NOT NULL)
  GROUP BY country
)
"""

# Equivalent DuckDB SQL, used to test the query: the fixed-width report lines.
IMPORT_TOTALS_REPORT_SQL = f"""
SELECT printf('%-35s\t%9d\t%9d\t%9d\t%9d\t%9d', country, {', '.join(COMMODITIES)}, total) AS line
FROM ({IMPORT_TOTALS_SQL})
"""
