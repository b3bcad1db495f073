"""Column expressions shared by the operators: splitting, trimming, parsing, formatting."""

from granary.functions.fields import (
    CONTROL_CHARS,
    INTEGER_PATTERN,
    field_at,
    field_or_empty,
    is_integer_text,
    parse_int_or_null,
    parse_int_or_zero,
    parse_int_strict,
    split_fields,
    trim_control,
)
from granary.functions.formats import (
    format_delimited,
    format_fixed_width,
    format_tuple,
)

__all__ = [
    "CONTROL_CHARS",
    "INTEGER_PATTERN",
    "field_at",
    "field_or_empty",
    "format_delimited",
    "format_fixed_width",
    "format_tuple",
    "is_integer_text",
    "parse_int_or_null",
    "parse_int_or_zero",
    "parse_int_strict",
    "split_fields",
    "trim_control",
]
