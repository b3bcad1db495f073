"""Typed loading of the wide export lines.

A data line is valid when its trimmed year is an integer and each of its
eight import and stock fields is empty or an integer within 64 bits (after
trimming).  Valid lines become typed rows; every other data line goes to a
quarantine with a reason.  Both come out of one pass over the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions.fields import (
    field_at,
    field_or_empty,
    is_integer_text,
    materialize,
    parse_int_or_null,
    split_fields,
    split_once,
    sql_fields_of,
    sql_is_int,
    sql_trim_of,
    trim_control,
)
from granary.layout import (
    COMMODITIES,
    COUNTRY_POS,
    IMPORT_POS,
    MEASURES,
    POSITIONAL_FIELDS,
    STOCK_POS,
    YEAR_POS,
    layout_rows,
    measure_positions,
)
from granary.sources.headers import drop_file_headers

TYPED_COLUMNS = ["line_id", "file_name", "received_at", "country", "year", *MEASURES]


def parse_wide_rows(lines: DataFrame) -> DataFrame:
    """Every data line with its typed fields and ``reason`` (NULL when valid).

    Keeps line_no and text so later steps can order versions or quarantine
    the raw line.  The header slot (line 0 of each file) is dropped.
    """
    data = split_once(
        drop_file_headers(lines).select("line_id", "file_name", "line_no", "received_at", "text"),
        max_fields=POSITIONAL_FIELDS,
    )
    year_t = trim_control(field_or_empty("_f", YEAR_POS))
    cols: list[Column] = [
        F.col("line_id"), F.col("file_name"), F.col("line_no"), F.col("received_at"), F.col("text"),
        trim_control(field_or_empty("_f", COUNTRY_POS)).alias("country"),
        F.when(is_integer_text(year_t), year_t.try_cast("int")).alias("year"),
        year_t.alias("_year_t"),
    ]
    for name, pos in measure_positions().items():
        t = trim_control(field_or_empty("_f", pos))
        cols.append(F.when(is_integer_text(t), t.try_cast("bigint")).alias(name))
        cols.append(t.alias(f"_t_{name}"))
    typed = data.select(*cols)
    reason = F.when(F.col("year").isNull(), F.lit("year is not an integer"))
    for name in MEASURES:
        reason = reason.when(
            (F.col(f"_t_{name}") != "") & F.col(name).isNull(), F.lit(f"{name} is not an integer within 64 bits")
        )
    return materialize(typed.select(
        "line_id", "file_name", "line_no", "received_at", "text", "country", "year", *MEASURES,
        reason.alias("reason"),
    ))


def load_wide_rows(lines: DataFrame) -> DataFrame:
    """Valid data lines as typed rows (imports and stocks NULL when empty)."""
    return parse_wide_rows(lines).filter(F.col("reason").isNull()).select(*TYPED_COLUMNS)


def valid_rows_with_order(lines: DataFrame) -> DataFrame:
    """Valid typed rows plus line_no, for steps that order versions of a record."""
    return parse_wide_rows(lines).filter(F.col("reason").isNull()).select(*TYPED_COLUMNS, "line_no")


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Data lines that fail validation: line_id, file_name, line_no, text, reason."""
    return parse_wide_rows(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "text", "reason"
    )


def write_wide_rows(lines: DataFrame, path: str) -> None:
    """Write typed rows and the quarantine in one job, as ``status=valid`` and ``status=quarantine``.

    One pass, one commit: each data line lands in exactly one partition.
    """
    parsed = parse_wide_rows(lines).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    )
    out = parsed.select(
        *TYPED_COLUMNS,
        F.when(F.col("status") == "quarantine", F.col("text")).alias("text"),
        "line_no",
        "reason",
        "status",
    )
    out.write.mode("errorifexists").partitionBy("status").parquet(path)


def read_typed_rows(spark, path: str) -> DataFrame:
    """The typed rows of a folder written by :func:`write_wide_rows`, recovered ones included."""
    return spark.read.parquet(path).filter(F.col("status").isin("valid", "recovered")).select(*TYPED_COLUMNS)


def read_quarantine(spark, path: str) -> DataFrame:
    """The lines of a folder written by :func:`write_wide_rows` that are neither valid nor recovered."""
    stored = spark.read.parquet(path)
    recovered = stored.filter(F.col("status") == "recovered").select("line_id")
    return stored.filter(F.col("status") == "quarantine").join(recovered, "line_id", "left_anti").select(
        "line_id", "file_name", "line_no", "text", "reason"
    )


DECIMAL_PATTERN = "^[+-]?[0-9]+[.][0-9]+$"


def repair_lines(rejected: DataFrame) -> DataFrame:
    """Typed rows of rejected lines after repair of the known faults.

    A year loses the asterisks at its end.  A decimal import or stock is rounded
    to the nearest integer, halves away from zero; any other text, or a result
    beyond 64 bits, becomes NULL.  ``repaired`` names the measures changed this
    way.  ``status`` is ``recovered``, or ``rejected`` where the year still isn't
    an integer.  The other columns of the input stay.
    """
    fields = split_once(rejected, out="_f", max_fields=POSITIONAL_FIELDS)
    year = parse_int_or_null(F.rtrim(trim_control(field_or_empty("_f", YEAR_POS)), F.lit("*")), "int")
    measures, changed = [], []
    for name, pos in measure_positions().items():
        text = trim_control(field_or_empty("_f", pos))
        whole = parse_int_or_null(text)
        away = F.when(text.rlike("[.][5-9]"), F.when(text.startswith("-"), -1).otherwise(1)).otherwise(0)
        rounded = F.when(text.rlike(DECIMAL_PATTERN), F.try_add(F.substring_index(text, ".", 1).try_cast("bigint"), away.cast("bigint")))
        measures.append(F.coalesce(whole, rounded).alias(name))
        changed.append(F.when((text != "") & whole.isNull(), F.lit(name)))
    return fields.select(
        *[c for c in rejected.columns if c not in ("text", "reason")],
        F.when(year.isNull(), "rejected").otherwise("recovered").alias("status"),
        trim_control(field_or_empty("_f", COUNTRY_POS)).alias("country"),
        year.alias("year"),
        *measures,
        F.array_compact(F.array(*changed)).alias("repaired"),
    )


def recover_quarantined_lines(lines: DataFrame) -> DataFrame:
    """Every data line that the typed load rejects, repaired where its faults are known."""
    return repair_lines(quarantined_lines(lines).select("line_id", "text"))


def recover_wide_rows(spark, path: str) -> None:
    """Add the lines that can be repaired to the typed rows of a folder written by :func:`write_wide_rows`.

    The rest stays in the quarantine with its reason.  A folder is worked
    through once; a second run is refused.
    """
    waiting = spark.read.parquet(path).filter(F.col("status") == "quarantine").select("line_id", "file_name", "received_at", "line_no", "text")
    recovered = repair_lines(waiting).filter(F.col("status") == "recovered")
    recovered.select(*TYPED_COLUMNS, "line_no").write.mode("errorifexists").parquet(f"{path}/status=recovered")


WIDE_FIELD_NAMES = [
    *[f"{c}_imports" for c in COMMODITIES],
    *[f"{c}_stocks" for c in COMMODITIES],
    "country",
    "year",
]


def wide_fields(lines: DataFrame) -> DataFrame:
    """The ten named fields of each data line as untouched text (NULL past the end)."""
    positions = [*[IMPORT_POS[c] for c in COMMODITIES], *[STOCK_POS[c] for c in COMMODITIES], COUNTRY_POS, YEAR_POS]
    data = drop_file_headers(lines).select("line_id", split_fields("text", POSITIONAL_FIELDS).alias("_f"))
    return data.select("line_id", *[field_at("_f", p).alias(n) for p, n in zip(positions, WIDE_FIELD_NAMES)])


def long_format_balances(lines: DataFrame, layout: DataFrame | None = None, last_block_position: int = 95) -> DataFrame:
    """Unpivot the commodity blocks: one row per non-empty field of positions 0 to 95.

    Columns line_id, position, commodity, element (named by the layout table,
    or by the block rule of :func:`granary.layout.layout_rows` when none is
    given) and value as written.  The layout has one row per position, so it
    is broadcast after a size check.
    """
    if layout is None:
        layout = lines.sparkSession.createDataFrame(
            layout_rows(), "position int, name string, commodity string, element string"
        )
    data = drop_file_headers(lines).select("line_id", split_fields("text", last_block_position + 1).alias("_f"))
    cells = data.select("line_id", F.posexplode("_f").alias("position", "value")).filter(
        (F.col("position") <= last_block_position) & (trim_control("value") != "")
    )
    names = layout.select(F.col("position").cast("int").alias("position"), "commodity", "element")
    return cells.withColumn("position", F.col("position").cast("int")).join(
        names, "position", "left"
    ).select("line_id", "position", "commodity", "element", "value")


def _sql_typed(pos: int, dtype: str = "BIGINT") -> str:
    t = sql_trim_of(f"coalesce(fs[{pos + 1}], '')")
    return f"(CASE WHEN {sql_is_int(t)} THEN TRY_CAST({t} AS {dtype}) END)"


def _sql_ok(pos: int) -> str:
    t = sql_trim_of(f"coalesce(fs[{pos + 1}], '')")
    return f"({t} = '' OR TRY_CAST({t} AS BIGINT) IS NOT NULL AND {sql_is_int(t)})"


# Valid typed rows with line_no, in DuckDB SQL; used by the panel queries' reference SQL.
SQL_VALID_ROWS = f"""
  SELECT line_id, file_name, line_no, received_at,
         {sql_trim_of(f"coalesce(fs[{COUNTRY_POS + 1}], '')")} AS country,
         {_sql_typed(YEAR_POS, 'INTEGER')} AS year,
         {', '.join(f'{_sql_typed(p)} AS {n}' for n, p in measure_positions().items())}
  FROM (SELECT line_id, file_name, line_no, received_at, {sql_fields_of('text')} AS fs
        FROM sheet_lines WHERE line_no <> 0)
  WHERE {_sql_typed(YEAR_POS, 'INTEGER')} IS NOT NULL
    AND {' AND '.join(_sql_ok(p) for p in measure_positions().values())}
"""

# Equivalent DuckDB SQL, used to test the query: the typed table of valid data lines.
LOAD_WIDE_ROWS_SQL = f"SELECT {', '.join(TYPED_COLUMNS)} FROM ({SQL_VALID_ROWS})"

# Equivalent DuckDB SQL, used to test the query: the ten named fields as text.
WIDE_FIELDS_SQL = f"""
SELECT line_id, {', '.join(f'fs[{p + 1}] AS {n}' for p, n in zip([*[IMPORT_POS[c] for c in COMMODITIES], *[STOCK_POS[c] for c in COMMODITIES], COUNTRY_POS, YEAR_POS], WIDE_FIELD_NAMES))}
FROM (SELECT line_id, {sql_fields_of('text')} AS fs FROM sheet_lines WHERE line_no <> 0)
"""

# Equivalent DuckDB SQL, used to test the query: the commodity blocks unpivoted to one row per non-empty field.
LONG_FORMAT_BALANCES_SQL = f"""
SELECT c.line_id, c.position, l.commodity, l.element, c.value
FROM (SELECT line_id, CAST(pos - 1 AS INTEGER) AS position, f AS value
      FROM (SELECT line_id, unnest(fs) AS f, unnest(generate_series(1, len(fs))) AS pos
            FROM (SELECT line_id, {sql_fields_of('text')} AS fs FROM sheet_lines WHERE line_no <> 0))
      WHERE pos <= 96 AND {sql_trim_of('f')} <> '') c
LEFT JOIN field_layout l ON l.position = c.position
"""


def _sql_repaired(position: int) -> str:
    text = sql_trim_of(f"coalesce(fs[{position + 1}], '')")
    # Wide decimals round halves away from zero.
    return f"""CASE WHEN {sql_is_int(text)} THEN TRY_CAST({text} AS BIGINT)
      WHEN regexp_full_match({text}, '[+-]?[0-9]+[.][0-9]+') THEN TRY_CAST(round(TRY_CAST({text} AS DECIMAL(38, 10))) AS BIGINT) END"""


def _sql_was_repaired(name: str, position: int) -> str:
    text = sql_trim_of(f"coalesce(fs[{position + 1}], '')")
    return f"CASE WHEN {text} <> '' AND NOT {_sql_ok(position)} THEN '{name}' END"


_SQL_YEAR = sql_trim_of(f"coalesce(fs[{YEAR_POS + 1}], '')")
_SQL_REPAIRED_YEAR = sql_trim_of(f"rtrim({_SQL_YEAR}, '*')")

# Equivalent DuckDB SQL, used to test the query: the rejected lines after repair.
RECOVER_QUARANTINED_LINES_SQL = f"""
SELECT line_id, CASE WHEN year IS NULL THEN 'rejected' ELSE 'recovered' END AS status, country, year, {', '.join(MEASURES)},
       list_filter([{', '.join(f'was_{n}' for n in MEASURES)}], lambda x: x IS NOT NULL) AS repaired
FROM (SELECT line_id, {sql_trim_of(f"coalesce(fs[{COUNTRY_POS + 1}], '')")} AS country,
             CASE WHEN {sql_is_int(_SQL_REPAIRED_YEAR)} THEN TRY_CAST({_SQL_REPAIRED_YEAR} AS INTEGER) END AS year,
             {', '.join(f'{_sql_repaired(p)} AS {n}, {_sql_was_repaired(n, p)} AS was_{n}' for n, p in measure_positions().items())}
      FROM (SELECT line_id, {sql_fields_of('text')} AS fs FROM sheet_lines WHERE line_no <> 0)
      WHERE {_sql_typed(YEAR_POS, 'INTEGER')} IS NULL OR NOT ({' AND '.join(_sql_ok(p) for p in measure_positions().values())}))
"""
