"""Field value counts: how often each cell value occurs.

A "field" is a whole cell of a line split on every comma, trimmed of
U+0000 to U+0020.  Counting is a plain group-by with Spark's map-side
partial aggregation, so a very frequent value such as the empty string is
combined inside each task before the shuffle and never piles up in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.fields import (
    placed_fields,
    split_fields,
    sql_fields_of,
    sql_trim_of,
    trim_control,
    trim_plain,
)
from granary.sources.headers import drop_file_headers, drop_first_header


def field_tokens(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per field of every line: ``token`` (trimmed); repeats kept."""
    return lines.select(F.explode(split_fields(text_col)).alias("_f")).select(
        trim_control("_f").alias("token")
    )


def count_by_key(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per key, combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def field_counts(lines: DataFrame) -> DataFrame:
    """Unordered (token, n) over all fields of the given lines."""
    return count_by_key(field_tokens(lines), "token")


def field_frequency(lines: DataFrame) -> DataFrame:
    """(token, n) over the data lines (line 0 of every file dropped), ordered by token."""
    return field_counts(drop_file_headers(lines)).orderBy("token")


def field_frequency_first_header(lines: DataFrame) -> DataFrame:
    """(token, n) with only the first line of the whole input dropped, ordered by token."""
    return field_counts(drop_first_header(lines)).orderBy("token")


def field_frequency_by_position(lines: DataFrame) -> DataFrame:
    """(position, token, n): counts kept apart by column position, data lines only."""
    cells = placed_fields(drop_file_headers(lines)).select("position", trim_plain("value").alias("token"))
    return count_by_key(cells, "position", "token")


def top_ranked(counts: DataFrame, k: int, value: str = "n", ascending: bool = False) -> DataFrame:
    """Rows whose competition rank by ``value`` is at most ``k`` (ties at the edge kept).

    rank = 1 + number of rows with a strictly better value.  No window runs
    over the whole input: a bounded top-k (k rows per task, then merged)
    gives the cut-off value, the cut-off filters the rows, and ranks come
    from a histogram of at most k distinct values.
    """
    v = F.col(value)
    better_first = v.asc() if ascending else v.desc()
    best = counts.select(value).orderBy(better_first).limit(k)
    cutoff = best.select(F.max(value) if ascending else F.min(value)).scalar()
    kept = counts.filter(v <= cutoff if ascending else v >= cutoff)
    hist = kept.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    # At most k distinct values pass the cut-off, so this window is tiny.
    w = Window.orderBy(better_first).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(value, (F.coalesce(F.sum("_cnt").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return kept.join(F.broadcast(hist), value).filter(F.col("rank") <= k)


def most_frequent_fields(lines: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent field values of the data lines: rank, token, n."""
    counts = field_counts(drop_file_headers(lines))
    return top_ranked(counts, k).select("rank", "token", "n").orderBy("rank", "token")


def approx_frequent_fields(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Field values making up at least ``support`` of all fields: token, n_est.

    Each task keeps a frequent-items sketch of fixed size, and only sketches are
    shuffled, however many distinct values there are.  Estimates are at most a
    twentieth of ``support`` (as a share of all fields) from the exact count, so
    no frequent value is missed.
    """
    # The error of a sketch is 3.5 over the number of items it tracks.
    tracked = math.ceil(3.5 / (support / 20))
    top = F.call_function("approx_top_k", F.col("token"), F.lit(math.ceil(2 / support)), F.lit(tracked))
    found = field_tokens(drop_file_headers(lines)).agg(F.count(F.lit(1)).alias("total"), top.alias("top"))
    return found.select("total", F.inline("top")).filter(F.col("count") >= F.col("total") * F.lit(support)).select(
        F.col("item").alias("token"), F.col("count").cast("double").alias("n_est")
    )


def approx_distinct_fields_by_position(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct raw values per position (HyperLogLog++, relative error ``rsd``)."""
    data = drop_file_headers(lines)
    cells = data.select(F.posexplode(split_fields("text")).alias("position", "value"))
    return cells.groupBy(F.col("position").cast("int").alias("position")).agg(
        F.approx_count_distinct("value", rsd).cast("double").alias("n_distinct_est")
    )


_DATA_TOKENS = f"""
  SELECT {sql_trim_of('f')} AS token
  FROM (SELECT unnest({sql_fields_of('text')}) AS f FROM sheet_lines WHERE line_no <> 0)
"""

# Equivalent DuckDB SQL, used to test the query: token counts over the data lines.
FIELD_FREQUENCY_SQL = f"""
SELECT token, count(*) AS n FROM ({_DATA_TOKENS}) GROUP BY token ORDER BY token
"""

# Equivalent DuckDB SQL, used to test the query: token counts with only the first line of the first file dropped.
FIELD_FREQUENCY_FIRST_HEADER_SQL = f"""
SELECT token, count(*) AS n
FROM (
  SELECT {sql_trim_of('f')} AS token
  FROM (SELECT unnest({sql_fields_of('text')}) AS f FROM sheet_lines
        WHERE NOT (line_no = 0 AND file_name = (SELECT min(file_name) FROM sheet_lines)))
) GROUP BY token ORDER BY token
"""

# Equivalent DuckDB SQL, used to test the query: token counts per column position.
FIELD_FREQUENCY_BY_POSITION_SQL = f"""
SELECT CAST(pos - 1 AS INTEGER) AS position, {sql_trim_of('f')} AS token, count(*) AS n
FROM (SELECT unnest(fs) AS f, unnest(generate_series(1, len(fs))) AS pos
      FROM (SELECT {sql_fields_of('text')} AS fs FROM sheet_lines WHERE line_no <> 0))
GROUP BY 1, 2
"""

# Equivalent DuckDB SQL, used to test the query: the hundred most frequent field values with competition rank.
MOST_FREQUENT_FIELDS_SQL = f"""
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank, token, n
  FROM (SELECT token, count(*) AS n FROM ({_DATA_TOKENS}) GROUP BY token)
) WHERE rank <= 100 ORDER BY rank, token
"""

# Equivalent DuckDB SQL, used to test the query: the token counts as (token,n) lines.
FIELD_FREQUENCY_TUPLE_TEXT_SQL = f"""
SELECT '(' || token || ',' || CAST(n AS VARCHAR) || ')' AS line FROM ({FIELD_FREQUENCY_FIRST_HEADER_SQL})
"""
