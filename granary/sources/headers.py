"""Header handling for line tables.

Export files usually start with a header line.  Two rules exist: drop the
first line of every file (whatever it holds), or drop only the first line of
the whole input, taking files in name order as one numbered sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_file_headers(lines: DataFrame) -> DataFrame:
    """Drop line 0 of every file; a data line equal to a header stays."""
    return lines.filter(F.col("line_no") != 0)


def drop_first_header(lines: DataFrame, names_from: DataFrame | None = None) -> DataFrame:
    """Drop only line 0 of the file whose name sorts first (UTF-8 byte order).

    The first file name is a one-value scalar subquery, so no join and no
    shuffle of the lines is needed.  ``names_from`` is the table the first
    name is taken from when it differs from ``lines`` (for example when
    ``lines`` carries an observation that must run once).
    """
    # Lines read from text files carry their full path; files in several
    # folders are ordered by path, as a reader numbering all lines would.
    key = "file_path" if "file_path" in lines.columns else "file_name"
    first_file = (names_from if names_from is not None else lines).select(F.min(key)).scalar()
    return lines.filter(~((F.col("line_no") == 0) & (F.col(key) == first_file)))


# Equivalent DuckDB SQL, used to test the query: every line but the first of each file.
LINES_WITHOUT_HEADERS_SQL = "SELECT line_id, file_name, line_no, text FROM sheet_lines WHERE line_no <> 0"

# Equivalent DuckDB SQL, used to test the query: every line but the first line of the first file.
LINES_WITHOUT_FIRST_HEADER_SQL = """
SELECT line_id, file_name, line_no, text FROM sheet_lines
WHERE NOT (line_no = 0 AND file_name = (SELECT min(file_name) FROM sheet_lines))
"""
