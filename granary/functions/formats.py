"""Text layouts of the reports the jobs write."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from granary.layout import REPORT_KEY_WIDTH, REPORT_NUMBER_WIDTH


def format_fixed_width(
    key: Column | str,
    numbers: list[Column | str],
    key_width: int = REPORT_KEY_WIDTH,
    number_width: int = REPORT_NUMBER_WIDTH,
) -> Column:
    """Key left-aligned, numbers right-aligned, tab-separated; long values are never cut."""
    pattern = f"%-{key_width}s" + "".join(f"\t%{number_width}d" for _ in numbers)
    cols = [F.col(c) if isinstance(c, str) else c for c in [key, *numbers]]
    return F.format_string(pattern, *cols)


def format_delimited(columns: list[Column | str], sep: str = "\t") -> Column:
    """Join values with a separator; NULL is written as an empty field."""
    cols = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in columns]
    return F.concat_ws(sep, *cols)


def format_tuple(key: Column | str, count: Column | str) -> Column:
    """A pair written as ``(key,count)`` with no escaping."""
    k = F.col(key) if isinstance(key, str) else key
    n = F.col(count) if isinstance(count, str) else count
    return F.concat(F.lit("("), F.coalesce(k, F.lit("")), F.lit(","), n.cast("string"), F.lit(")"))
