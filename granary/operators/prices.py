"""A chained index of producer prices over all countries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.fields import field_or_empty, split_once, sql_fields_of, sql_trim_of, trim_control
from granary.layout import BLOCK_ELEMENTS, BLOCK_WIDTH, COMMODITIES, POSITIONAL_FIELDS
from granary.operators.accounts import latest_texts
from granary.operators.panel import CURRENT_PANEL_SQL
from granary.operators.rollups import country_rows

ALL = "all"


def _amount(position: int) -> Column:
    """A plain number above 0, else NULL."""
    text = trim_control(field_or_empty("_f", position))
    value = F.when(text.rlike(r"\A[0-9]+([.][0-9]+)?\z"), text.cast("double"))
    return F.when(value > 0, value)


def price_index(prices: DataFrame) -> DataFrame:
    """Chained Laspeyres index per commodity and for all of them together.

    ``prices`` has a row per country, commodity and year with price and
    production, NULL where missing.  The link of a year compares its prices with
    those of the year before, weighted by the production of the year before, over
    the countries that have all three.  The index starts at 100, and again after
    a year in which nothing can be compared.
    """
    before = Window.partitionBy("country", "commodity").orderBy("year")
    weight = F.when(F.lag("year").over(before) == F.col("year") - 1, F.lag("production").over(before))
    compared = F.col("price").isNotNull() & F.col("old_price").isNotNull() & F.col("weight").isNotNull()
    links = (
        prices.select("country", "commodity", "year", "price", F.lag("price").over(before).alias("old_price"), weight.alias("weight"))
        .filter("price IS NOT NULL")
        .select("year", F.explode(F.array("commodity", F.lit(ALL))).alias("commodity"), "price", "old_price", "weight")
        .groupBy("commodity", "year")
        .agg(
            F.count(F.when(compared, 1)).alias("n_compared"),
            F.try_divide(F.sum(F.when(compared, F.col("price") * F.col("weight"))), F.sum(F.when(compared, F.col("old_price") * F.col("weight")))).alias("link"),
        )
    )
    years = Window.partitionBy("commodity").orderBy("year")  # one row per year
    chains = links.withColumn("_chain", F.count(F.when(F.col("link").isNull(), 1)).over(years))
    chain = Window.partitionBy("commodity", "_chain").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    index = 100 * F.product(F.coalesce("link", F.lit(1.0))).over(chain)
    return chains.select("commodity", "year", "n_compared", "link", index.alias("price_index"))


def producer_price_index(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """The price index from the latest valid line of each country and year."""
    fields = split_once(country_rows(latest_texts(lines), areas), out="_f", max_fields=POSITIONAL_FIELDS)
    cells = [
        F.struct(
            F.lit(commodity).alias("commodity"),
            _amount(i * BLOCK_WIDTH + BLOCK_ELEMENTS.index("producer_price")).alias("price"),
            _amount(i * BLOCK_WIDTH + BLOCK_ELEMENTS.index("production")).alias("production"),
        )
        for i, commodity in enumerate(COMMODITIES)
    ]
    return price_index(fields.select("country", "year", F.inline(F.array(*cells))))


def _sql_amount(position: int) -> str:
    text = sql_trim_of(f"coalesce(fs[{position + 1}], '')")
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+([.][0-9]+)?') AND TRY_CAST({text} AS DOUBLE) > 0 THEN TRY_CAST({text} AS DOUBLE) END"


# Equivalent DuckDB SQL, used to test the query: the chain followed year by year.
PRODUCER_PRICE_INDEX_SQL = f"""
WITH RECURSIVE winners AS (
  SELECT p.country, p.year, {sql_fields_of('l.text')} AS fs
  FROM ({CURRENT_PANEL_SQL}) p JOIN sheet_lines l USING (line_id)
  WHERE p.country IN (SELECT name FROM areas WHERE kind = 'country')),
cells AS ({' UNION ALL '.join(
    f"SELECT country, year, '{c}' AS commodity, {_sql_amount(i * BLOCK_WIDTH)} AS production, {_sql_amount(i * BLOCK_WIDTH + 12)} AS price FROM winners"
    for i, c in enumerate(COMMODITIES))}),
pairs AS (SELECT a.commodity, a.year, a.price * b.production AS new, b.price * b.production AS old
          FROM cells a LEFT JOIN cells b ON a.country = b.country AND a.commodity = b.commodity AND b.year = a.year - 1
          WHERE a.price IS NOT NULL),
links AS (SELECT c AS commodity, year, count(new + old) AS n_compared,
                 sum(new) FILTER (WHERE new + old IS NOT NULL) / sum(old) FILTER (WHERE new + old IS NOT NULL) AS link
          FROM (SELECT unnest([commodity, '{ALL}']) AS c, year, new, old FROM pairs) GROUP BY 1, 2),
chain AS (SELECT *, 100.0::DOUBLE AS price_index FROM links WHERE link IS NULL
          UNION ALL
          SELECT l.*, price_index * l.link FROM chain c JOIN links l ON l.commodity = c.commodity AND l.year = c.year + 1 WHERE l.link IS NOT NULL)
SELECT * FROM chain
"""
