"""Data-quality reports on the raw lines and the manifest.

Each report is a projection plus a group-by (partial aggregation first) or a
join of two pre-aggregated sides, so nothing is collected to the driver and
hot values are folded inside each task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions.fields import (
    field_at,
    field_or_empty,
    is_integer_text,
    placed_fields,
    split_fields,
    sql_fields_of,
    sql_is_int,
    sql_trim_of,
    trim_control,
)
from granary.layout import COMMODITIES, COUNTRY_POS, IMPORT_POS, POSITIONAL_FIELDS, STOCK_POS, YEAR_POS
from granary.session import stage_table
from granary.sources.headers import drop_file_headers

# Manifest delay beyond which a delivery counts as late: 30 days in seconds.
LATE_AFTER_SECONDS = 30 * 24 * 3600


def input_record_count(lines: DataFrame) -> DataFrame:
    """One row: all lines (headers included), distinct files, and lines other than line 0."""
    return lines.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("file_name").alias("n_files"),
        F.sum(F.when(F.col("line_no") != 0, 1).otherwise(0)).cast("bigint").alias("n_data_lines"),
    ).select("n_records", "n_files", F.coalesce("n_data_lines", F.lit(0).cast("bigint")).alias("n_data_lines"))


def field_count_histogram(lines: DataFrame) -> DataFrame:
    """How many lines (headers included) have each field count."""
    return lines.groupBy(F.size(split_fields("text")).cast("int").alias("n_fields")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def country_name_variants(lines: DataFrame) -> DataFrame:
    """Every raw spelling of field 96 with its trimmed form, a padded flag and its line count."""
    raw = drop_file_headers(lines).select(field_at(split_fields("text", POSITIONAL_FIELDS), COUNTRY_POS).alias("raw")).filter(
        F.col("raw").isNotNull()
    )
    counts = raw.groupBy("raw").agg(F.count(F.lit(1)).alias("n_lines"))
    trimmed = trim_control("raw")
    return counts.select("raw", trimmed.alias("trimmed"), (F.col("raw") != trimmed).alias("padded"), "n_lines")


def parse_checks(fields: str) -> list[tuple[int, str, Column, Column]]:
    """Position, rule, raw value and whether the parsing rules accept it, for each import, stock and year cell."""
    checks = []
    for c in COMMODITIES:
        v = field_or_empty(fields, IMPORT_POS[c])
        checks.append((IMPORT_POS[c], "import", v, (v == "") | is_integer_text(v)))
    for rule, position in [*(("stock", STOCK_POS[c]) for c in COMMODITIES), ("year", YEAR_POS)]:
        v = field_or_empty(fields, position)
        checks.append((position, rule, v, is_integer_text(trim_control(v))))
    return checks


def measure_parse_errors(lines: DataFrame) -> DataFrame:
    """Every import, stock or year cell of a data line that the parsing rules reject.

    Imports: empty or a strict integer with nothing around it.  Stocks and
    year: an integer after trimming; empty is rejected.  A position past the
    end of the line counts as empty.
    """
    data = drop_file_headers(lines).select("line_id", split_fields("text", POSITIONAL_FIELDS).alias("_f"))
    checks = [
        F.struct(F.lit(position).alias("position"), F.lit(rule).alias("rule"), value.alias("value"), ok.alias("ok"))
        for position, rule, value, ok in parse_checks("_f")
    ]
    cells = data.select("line_id", field_at("_f", COUNTRY_POS).alias("country"), F.inline(F.array(*checks)))
    return cells.filter(~F.col("ok")).select(
        "line_id", F.col("position").cast("int"), "rule", "value", "country"
    )


def manifest_line_check(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Declared data-line counts of the manifest against the lines received, per file."""
    got = lines.groupBy("file_name").agg(
        F.sum(F.when(F.col("line_no") > 0, 1).otherwise(0)).cast("bigint").alias("actual_lines"),
        F.lit(True).alias("_has_lines"),
    )
    listed = files.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.min("declared_lines").alias("declared_min"),
        F.max("declared_lines").alias("declared_max"),
    )
    both = listed.join(got, "file_name", "full_outer")
    status = (
        F.when(F.col("_has_lines").isNull(), F.lit("missing"))
        .when(F.col("n_entries").isNull(), F.lit("unlisted"))
        .when(F.col("declared_min").isNull(), F.lit("undeclared"))
        .when((F.col("declared_min") == F.col("declared_max")) & (F.col("declared_min") == F.col("actual_lines")), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return both.select(
        "file_name",
        F.coalesce("n_entries", F.lit(0).cast("bigint")).alias("n_entries"),
        F.coalesce("actual_lines", F.lit(0).cast("bigint")).alias("actual_lines"),
        "declared_min",
        "declared_max",
        status.alias("status"),
    )


def expected_header(layout: DataFrame) -> DataFrame:
    """One row, one column ``header``: the layout's names in position order joined by commas."""
    return layout.agg(
        F.concat_ws(",", F.transform(F.sort_array(F.collect_list(F.struct("position", "name"))), lambda s: s["name"])).alias("header")
    )


def header_check(lines: DataFrame, layout: DataFrame) -> DataFrame:
    """Each file's line 0 against the expected header: exact, renamed or other."""
    header = expected_header(layout).scalar()
    first = lines.filter(F.col("line_no") == 0).select("file_name", "text")
    normalised = F.regexp_replace(F.lower("text"), " ", "_")
    status = (
        F.when(F.col("text") == header, F.lit("exact"))
        .when(normalised == header, F.lit("renamed"))
        .otherwise(F.lit("other"))
    )
    return first.select("file_name", F.size(split_fields("text")).cast("int").alias("n_fields"), status.alias("status"))


def exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Data-line texts that occur on two or more lines, with line and file counts.

    Equal texts have equal (64-bit hash, length), so a first group-by on that
    small key finds every candidate while shuffling a few bytes per line.
    Only candidate lines then reach the group-by on the whole text.
    """
    data = drop_file_headers(lines).select("line_id", "file_name", "text")
    keyed = data.withColumns({"_h": F.xxhash64("text"), "_len": F.octet_length("text")})
    candidates = keyed.groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= 2).select("_h", "_len")
    agg = keyed.join(candidates, ["_h", "_len"], "left_semi").groupBy("_h", "_len", "text").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("file_name").alias("n_files"),
        F.min("line_id").alias("first_line_id"),
    )
    return agg.filter(F.col("n_lines") >= 2).drop("_h", "_len")


def field_profile(lines: DataFrame) -> DataFrame:
    """Per field position of the data lines: present, empty, integer-like and distinct counts."""
    values = placed_fields(drop_file_headers(lines)).groupBy("position", "value").agg(F.count(F.lit(1)).alias("_n"))
    t = trim_control("value")
    return values.groupBy("position").agg(
        F.sum("_n").alias("n_present"),
        F.sum(F.when(t == "", F.col("_n")).otherwise(0)).alias("n_empty"),
        F.sum(F.when(is_integer_text(t), F.col("_n")).otherwise(0)).alias("n_integer"),
        F.count(F.lit(1)).alias("n_distinct"),
    )


# Characters a name lookup strips at both ends: U+0000 to U+0020 and U+00A0.
NAME_STRIP_CHARS = "".join(chr(i) for i in range(0x21)) + "\u00a0"


def strip_name(c):
    """A name without control characters, blanks and no-break spaces around it."""
    return F.btrim(c, F.lit(NAME_STRIP_CHARS))


def area_name_resolution(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """Match each raw area spelling to the area list by exact name, then by name or alias ignoring case."""
    raw = drop_file_headers(lines).select(field_at(split_fields("text", POSITIONAL_FIELDS), COUNTRY_POS).alias("raw")).filter(
        F.col("raw").isNotNull()
    )
    return resolve_spellings(raw.groupBy("raw").agg(F.count(F.lit(1)).alias("n_lines")), areas)


def resolve_spellings(spellings: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``status`` and ``area_id`` to distinct spellings (``raw``, never null) with their line counts (``n_lines``)."""
    # Three lookups use the spellings: stage them once so that the lines are
    # read and split a single time.
    counts = stage_table(spellings.withColumn("_t", strip_name(F.col("raw"))), "area-spellings")
    by_name = areas.select(F.col("name").alias("_t"), "area_id").distinct()
    spellings = areas.select(
        "area_id", F.explode(F.concat(F.array("name"), F.coalesce("aliases", F.array().cast("array<string>")))).alias("_s")
    ).select("area_id", F.lower(strip_name(F.col("_s"))).alias("_key")).distinct()
    exact = counts.join(by_name, "_t", "left").groupBy("raw").agg(
        F.count_distinct("area_id").alias("_n_exact"), F.min("area_id").alias("_exact_id")
    )
    loose = counts.withColumn("_key", F.lower("_t")).join(spellings, "_key", "left").groupBy("raw").agg(
        F.count_distinct("area_id").alias("_n_alias"), F.min("area_id").alias("_alias_id")
    )
    both = counts.join(exact, "raw").join(loose, "raw")
    status = (
        F.when(F.col("_n_exact") == 1, F.lit("exact"))
        .when(F.col("_n_exact") > 1, F.lit("ambiguous"))
        .when(F.col("_n_alias") == 1, F.lit("alias"))
        .when(F.col("_n_alias") > 1, F.lit("ambiguous"))
        .otherwise(F.lit("unresolved"))
    )
    area_id = F.when(F.col("_n_exact") == 1, F.col("_exact_id")).when(
        (F.col("_n_exact") == 0) & (F.col("_n_alias") == 1), F.col("_alias_id")
    )
    return both.select("raw", status.alias("status"), area_id.alias("area_id"), "n_lines")


def file_arrival_delays(files: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per distinct manifest entry: delay from publication to arrival and a late flag."""
    entries = files.select("file_name", "source", "published_at", "received_at").distinct()
    micros = F.timestamp_diff("MICROSECOND", F.col("published_at"), F.col("received_at"))
    delay = ((micros - F.pmod(micros, F.lit(1_000_000))) / 1_000_000).cast("bigint")
    return entries.select(
        "file_name", "source", "published_at", "received_at",
        delay.alias("delay_seconds"), (delay > late_after_seconds).alias("late"),
    )


_DATA_FS = f"(SELECT line_id, file_name, {sql_fields_of('text')} AS fs FROM sheet_lines WHERE line_no <> 0)"

# Equivalent DuckDB SQL, used to test the query: record, file and data-line counts.
INPUT_RECORD_COUNT_SQL = """
SELECT count(*) AS n_records, count(DISTINCT file_name) AS n_files,
       CAST(count(*) - count(*) FILTER (WHERE line_no = 0) AS BIGINT) AS n_data_lines
FROM sheet_lines
"""

# Equivalent DuckDB SQL, used to test the query: lines per field count.
FIELD_COUNT_HISTOGRAM_SQL = f"""
SELECT CAST(len({sql_fields_of('text')}) AS INTEGER) AS n_fields, count(*) AS n_lines FROM sheet_lines GROUP BY 1
"""

# Equivalent DuckDB SQL, used to test the query: raw spellings of the area field.
COUNTRY_NAME_VARIANTS_SQL = f"""
SELECT raw, {sql_trim_of('raw')} AS trimmed, raw <> {sql_trim_of('raw')} AS padded, count(*) AS n_lines
FROM (SELECT fs[{COUNTRY_POS + 1}] AS raw FROM {_DATA_FS}) WHERE raw IS NOT NULL GROUP BY raw
"""

_SQL_CHECKS = " UNION ALL ".join(
    [
        f"SELECT line_id, {IMPORT_POS[c]} AS position, 'import' AS rule, coalesce(fs[{IMPORT_POS[c] + 1}], '') AS value, fs[{COUNTRY_POS + 1}] AS country, "
        f"(coalesce(fs[{IMPORT_POS[c] + 1}], '') = '' OR {sql_is_int(f'fs[{IMPORT_POS[c] + 1}]')}) AS ok FROM {_DATA_FS}"
        for c in COMMODITIES
    ]
    + [
        f"SELECT line_id, {STOCK_POS[c]} AS position, 'stock' AS rule, coalesce(fs[{STOCK_POS[c] + 1}], '') AS value, fs[{COUNTRY_POS + 1}] AS country, "
        f"coalesce({sql_is_int(sql_trim_of(f'fs[{STOCK_POS[c] + 1}]'))}, false) AS ok FROM {_DATA_FS}"
        for c in COMMODITIES
    ]
    + [
        f"SELECT line_id, {YEAR_POS} AS position, 'year' AS rule, coalesce(fs[{YEAR_POS + 1}], '') AS value, fs[{COUNTRY_POS + 1}] AS country, "
        f"coalesce({sql_is_int(sql_trim_of(f'fs[{YEAR_POS + 1}]'))}, false) AS ok FROM {_DATA_FS}"
    ]
)

# Equivalent DuckDB SQL, used to test the query: rejected import, stock and year cells.
MEASURE_PARSE_ERRORS_SQL = f"""
SELECT line_id, CAST(position AS INTEGER) AS position, rule, value, country FROM ({_SQL_CHECKS}) WHERE NOT ok
"""

# Equivalent DuckDB SQL, used to test the query: declared against received line counts.
MANIFEST_LINE_CHECK_SQL = """
WITH l AS (SELECT file_name, CAST(count(*) FILTER (WHERE line_no > 0) AS BIGINT) AS actual_lines FROM sheet_lines GROUP BY 1),
f AS (SELECT file_name, count(*) AS n_entries, min(declared_lines) AS declared_min, max(declared_lines) AS declared_max
      FROM sheet_files GROUP BY 1)
SELECT coalesce(f.file_name, l.file_name) AS file_name, coalesce(f.n_entries, 0) AS n_entries,
       coalesce(l.actual_lines, 0) AS actual_lines, f.declared_min, f.declared_max,
       CASE WHEN l.file_name IS NULL THEN 'missing' WHEN f.file_name IS NULL THEN 'unlisted'
            WHEN f.declared_min IS NULL THEN 'undeclared'
            WHEN f.declared_min = f.declared_max AND f.declared_min = l.actual_lines THEN 'ok'
            ELSE 'mismatch' END AS status
FROM f FULL OUTER JOIN l ON f.file_name = l.file_name
"""

# Equivalent DuckDB SQL, used to test the query: header line of every file against the layout.
HEADER_CHECK_SQL = f"""
WITH h AS (SELECT string_agg(name, ',' ORDER BY position) AS header FROM field_layout)
SELECT file_name, CAST(len({sql_fields_of('text')}) AS INTEGER) AS n_fields,
       CASE WHEN text = h.header THEN 'exact'
            WHEN replace(lower(text), ' ', '_') = h.header THEN 'renamed' ELSE 'other' END AS status
FROM sheet_lines, h WHERE line_no = 0
"""

# Equivalent DuckDB SQL, used to test the query: repeated data-line texts.
EXACT_DUPLICATE_LINES_SQL = """
SELECT text, count(*) AS n_lines, count(DISTINCT file_name) AS n_files, min(line_id) AS first_line_id
FROM sheet_lines WHERE line_no <> 0 GROUP BY text HAVING count(*) >= 2
"""

# Equivalent DuckDB SQL, used to test the query: per-position profile of the data lines.
FIELD_PROFILE_SQL = f"""
SELECT CAST(pos - 1 AS INTEGER) AS position, count(*) AS n_present,
       count(*) FILTER (WHERE {sql_trim_of('f')} = '') AS n_empty,
       count(*) FILTER (WHERE {sql_is_int(sql_trim_of('f'))}) AS n_integer,
       count(DISTINCT f) AS n_distinct
FROM (SELECT unnest(fs) AS f, unnest(generate_series(1, len(fs))) AS pos FROM {_DATA_FS})
GROUP BY 1
"""

_SQL_STRIP = "regexp_replace({x}, '^[\\x00-\\x20\\xa0]+|[\\x00-\\x20\\xa0]+$', '', 'g')"

# Equivalent DuckDB SQL, used to test the query: raw area spellings resolved against the area list.
AREA_NAME_RESOLUTION_SQL = f"""
WITH r AS (SELECT raw, count(*) AS n_lines, {_SQL_STRIP.format(x='raw')} AS t
           FROM (SELECT fs[{COUNTRY_POS + 1}] AS raw FROM {_DATA_FS}) WHERE raw IS NOT NULL GROUP BY raw),
sp AS (SELECT DISTINCT area_id, lower({_SQL_STRIP.format(x='s')}) AS k
       FROM (SELECT area_id, unnest(list_concat([name], coalesce(aliases, []))) AS s FROM areas)),
e AS (SELECT r.raw, count(DISTINCT a.area_id) AS ne, min(a.area_id) AS eid FROM r LEFT JOIN areas a ON a.name = r.t GROUP BY 1),
al AS (SELECT r.raw, count(DISTINCT sp.area_id) AS na, min(sp.area_id) AS aid FROM r LEFT JOIN sp ON sp.k = lower(r.t) GROUP BY 1)
SELECT r.raw,
       CASE WHEN ne = 1 THEN 'exact' WHEN ne > 1 THEN 'ambiguous' WHEN na = 1 THEN 'alias'
            WHEN na > 1 THEN 'ambiguous' ELSE 'unresolved' END AS status,
       CASE WHEN ne = 1 THEN eid WHEN ne = 0 AND na = 1 THEN aid END AS area_id,
       r.n_lines
FROM r JOIN e ON e.raw = r.raw JOIN al ON al.raw = r.raw
"""

# Equivalent DuckDB SQL, used to test the query: publication-to-arrival delay per manifest entry.
FILE_ARRIVAL_DELAYS_SQL = f"""
SELECT *, delay_seconds > {LATE_AFTER_SECONDS} AS late FROM (
  SELECT DISTINCT file_name, source, published_at, received_at,
         CAST(floor((epoch_us(received_at) - epoch_us(published_at)) / 1000000) AS BIGINT) AS delay_seconds
  FROM sheet_files)
"""

# Equivalent DuckDB SQL, used to test the query: lines and files received per UTC day.
DAILY_ARRIVAL_COUNTS_SQL = """
SELECT CAST(received_at AS DATE) AS day, count(DISTINCT file_name) AS n_files, count(*) AS n_lines,
       CAST(count(*) FILTER (WHERE line_no > 0) AS BIGINT) AS n_data_lines
FROM sheet_lines GROUP BY 1
"""
