"""Readers and writers: JSON lines, CSV text, declared schemas and the table folder."""

from bidlens.sources.files import load_table, read_csv, read_json_lines, read_table, write_csv
from bidlens.sources.json_lines import is_json_object, parse_impression_lines, quarantine_lines, split_json_lines
from bidlens.sources.scoring_text import cast_scoring_text, invalid_number_text

__all__ = [
    "cast_scoring_text",
    "invalid_number_text",
    "is_json_object",
    "load_table",
    "parse_impression_lines",
    "quarantine_lines",
    "read_csv",
    "read_json_lines",
    "read_table",
    "split_json_lines",
    "write_csv",
]
