"""Supply balances of areas: what came in, what went out and what the figures leave unexplained."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.functions.fields import field_or_empty, parse_int_or_null, split_once, sql_fields_of, sql_is_int, sql_trim_of
from granary.layout import BLOCK_ELEMENTS, BLOCK_WIDTH, COMMODITIES, POSITIONAL_FIELDS
from granary.operators.panel import CURRENT_PANEL_SQL
from granary.operators.wide import parse_wide_rows

PARTS = ("production", "exports", "imports", "stocks", "domestic_use", "opening_stocks")


def latest_texts(lines: DataFrame) -> DataFrame:
    """Country, year and text of the latest valid line of each area and year."""
    # The winner carries its text, so the lines are read once and only winners are split further.
    latest = F.max(F.struct("received_at", "file_name", "line_no", "line_id", "text")).alias("_w")
    return parse_wide_rows(lines).filter("reason IS NULL").groupBy("country", "year").agg(latest).select("country", "year", "_w.text")


def supply_balance_accounts(lines: DataFrame) -> DataFrame:
    """The balance of each area, year and commodity, from the latest valid line of the area and year.

    ``supply`` is opening stocks, production and imports less exports and
    closing stocks; ``residual`` is what domestic use leaves of it.  A missing
    part, a divisor of 0 or a sum beyond 64 bits makes a result NULL.
    """
    fields = split_once(latest_texts(lines), out="_f", max_fields=POSITIONAL_FIELDS)

    def block(number: int, commodity: str) -> Column:
        parts = [parse_int_or_null(field_or_empty("_f", number * BLOCK_WIDTH + BLOCK_ELEMENTS.index(p))).alias(p) for p in PARTS]
        return F.struct(F.lit(commodity).alias("commodity"), *parts)

    blocks = fields.select("country", "year", F.inline(F.array(*(block(i, c) for i, c in enumerate(COMMODITIES)))))
    at_hand = F.try_subtract(F.try_add("production", "imports"), F.col("exports"))
    supply = F.try_subtract(F.try_add(F.col("opening_stocks"), at_hand), F.col("stocks"))
    return (
        blocks.withColumns({"supply": supply, "_at_hand": at_hand.cast("double")})
        .withColumns({
            "residual": F.try_subtract("supply", "domestic_use"),
            "import_dependency": F.try_divide("imports", "_at_hand"),
            "self_sufficiency": F.try_divide("production", "_at_hand"),
        })
        .drop("_at_hand")
    )


def _sql_block(number: int, commodity: str) -> str:
    def part(name: str) -> str:
        text = sql_trim_of(f"coalesce(fs[{number * BLOCK_WIDTH + BLOCK_ELEMENTS.index(name) + 1}], '')")
        return f"CASE WHEN {sql_is_int(text)} THEN TRY_CAST({text} AS BIGINT) END AS {name}"

    return f"SELECT country, year, '{commodity}' AS commodity, {', '.join(map(part, PARTS))} FROM winners"


# Equivalent DuckDB SQL, used to test the query: the balances of the current panel's lines.
SUPPLY_BALANCE_ACCOUNTS_SQL = f"""
WITH winners AS (
  SELECT p.country, p.year, {sql_fields_of('l.text')} AS fs
  FROM ({CURRENT_PANEL_SQL}) p JOIN (SELECT DISTINCT line_id, text FROM sheet_lines) l USING (line_id)),
blocks AS ({' UNION ALL '.join(_sql_block(i, c) for i, c in enumerate(COMMODITIES))})
SELECT *, opening_stocks + production + imports - exports - stocks AS supply,
       opening_stocks + production + imports - exports - stocks - domestic_use AS residual,
       imports / nullif(production + imports - exports, 0) AS import_dependency,
       production / nullif(production + imports - exports, 0) AS self_sufficiency
FROM blocks
"""
