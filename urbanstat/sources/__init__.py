"""Readers for extract tables, headed CSV files and raw extract lines."""

from urbanstat.sources.extracts import by_position, field, read_extract_csv, read_extract_table
from urbanstat.sources.lines import parse_extract_lines

__all__ = [
    "by_position",
    "field",
    "parse_extract_lines",
    "read_extract_csv",
    "read_extract_table",
]
