"""Field-level expressions with the exact rules of the export format.

* Splitting: every comma separates, quotes mean nothing, trailing empty
  fields are dropped.  A line made only of commas has no field; an empty
  line has one empty field.
* Trimming: characters U+0000 to U+0020 are stripped at both ends; the
  no-break space U+00A0 is kept.
* Integers: an optional sign and ASCII digits, read as 64-bit.

All helpers return Spark ``Column`` expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020, the set a trim removes.
CONTROL_CHARS = "".join(chr(i) for i in range(0x21))

# A whole-string integer: optional sign, then ASCII digits, nothing around.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, max_fields: int | None = None) -> Column:
    """Split a line on every comma, dropping trailing empty fields.

    With ``max_fields`` only the first ``max_fields`` fields are split out
    (they are exact); the rest of the line stays in one last element.  Jobs
    that read fixed positions use it so a long free-text note is not cut
    into thousands of pieces.
    """
    line = _col(line)
    stripped = F.rtrim(line, F.lit(","))
    limit = max_fields + 1 if max_fields else -1
    return (
        F.when((line != "") & (stripped == ""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, ",", limit))
    )


def split_once(df, text_col: str = "text", out: str = "_f", max_fields: int | None = None):
    """Add the split fields of ``text_col`` as ``out``, computed once per line.

    The result sits behind a one-element ``inline``: filters written later
    on derived values cannot be pushed below it, so the optimizer never
    copies the split into a filter and runs it again.  Apply filters on the
    raw columns (such as ``line_no``) before this step so they still reach
    the Parquet scan.
    """
    from pyspark.sql import functions as F

    cols = [F.col(c) for c in df.columns]
    return df.select(F.inline(F.array(F.struct(*cols, split_fields(text_col, max_fields).alias(out)))))


def materialize(df):
    """Compute every column once; later filters are evaluated on the results, not re-derived."""
    from pyspark.sql import functions as F

    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def trim_control(c: Column | str) -> Column:
    """Strip U+0000 to U+0020 from both ends of a string."""
    return F.btrim(_col(c), F.lit(CONTROL_CHARS))


def trim_plain(name: str) -> Column:
    """``trim_control`` of a plain column, for jobs that trim every field of every line.

    Few fields have anything to trim, and looking at the first and last
    character is several times cheaper than a trim.
    """
    c = F.col(name)
    return F.when((c < "!") | (F.substring(c, -1, 1) < "!"), trim_control(c)).otherwise(c)


def placed_fields(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per field of every line: ``position`` (from 0) and ``value`` as it stands, for counting distinct values.

    A task that counts keeps all its distinct fields in memory, dozens for
    each line.  So the lines are first dealt into pieces of bounded size
    (``spark.sql.adaptive.advisoryPartitionSizeInBytes``), however large the
    files or their row groups are.
    """
    return lines.select(text_col).hint("rebalance", text_col).select(
        F.posexplode(split_fields(text_col)).alias("position", "value")
    )


def field_at(fields: Column | str, position: int) -> Column:
    """Field at a 0-based position; NULL when the line is shorter."""
    return F.get(_col(fields), F.lit(position))


def field_or_empty(fields: Column | str, position: int) -> Column:
    """Field at a 0-based position; the empty string when the line is shorter."""
    return F.coalesce(field_at(fields, position), F.lit(""))


def strict_field(fields: Column | str, position: int) -> Column:
    """Field at a 0-based position; a line too short to have it fails the job."""
    arr = _col(fields)
    return F.when(F.size(arr) > position, F.get(arr, F.lit(position))).otherwise(
        F.raise_error(F.lit(f"line has no field at position {position}")).cast("string")
    )


def is_integer_text(c: Column | str) -> Column:
    """True when the string is an optional sign followed by ASCII digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message), F.lit(": '"), F.coalesce(value, F.lit("<missing>")), F.lit("'")))


def parse_int_or_zero(c: Column | str, what: str = "value") -> Column:
    """Empty counts 0; otherwise a strict integer with nothing around it, else the job fails."""
    c = _col(c)
    return (
        F.when(F.coalesce(c, F.lit("")) == "", F.lit(0).cast("bigint"))
        .when(is_integer_text(c), c.cast("bigint"))
        .otherwise(_fail(f"malformed {what}", c).cast("bigint"))
    )


def parse_int_strict(c: Column | str, what: str = "value", dtype: str = "bigint") -> Column:
    """Trim, then require an integer; empty or anything else fails the job."""
    t = trim_control(_col(c))
    return (
        F.when(is_integer_text(t), t.cast(dtype))
        .otherwise(_fail(f"malformed {what}", _col(c)).cast(dtype))
    )


def parse_int_or_null(c: Column | str, dtype: str = "bigint") -> Column:
    """Trim, then read an integer; NULL when empty, malformed or out of range."""
    t = trim_control(_col(c))
    return F.when(is_integer_text(t), t.try_cast(dtype))


# DuckDB fragments that state the same rules, used by the reference SQL of
# the queries.  ``fields_of(x)`` splits, ``trim_of(x)`` trims.
def sql_fields_of(text: str) -> str:
    return (
        f"(CASE WHEN {text} <> '' AND rtrim({text}, ',') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({text}, ','), ',') END)"
    )


def sql_trim_of(x: str) -> str:
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def sql_is_int(x: str) -> str:
    return f"regexp_full_match({x}, '[+-]?[0-9]+')"
