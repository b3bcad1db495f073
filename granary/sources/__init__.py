"""Inputs: the line and manifest tables, raw text files, and header handling."""

from granary.sources.headers import drop_file_headers, drop_first_header
from granary.sources.tables import (
    read_areas,
    read_field_layout,
    read_sheet_files,
    read_sheet_lines,
    read_table,
)
from granary.sources.text import read_text_lines

__all__ = [
    "drop_file_headers",
    "drop_first_header",
    "read_areas",
    "read_field_layout",
    "read_sheet_files",
    "read_sheet_lines",
    "read_table",
    "read_text_lines",
]
