"""Column expressions built from Spark's native functions (no Python UDFs)."""

from bidlens.functions.expressions import (
    DECIMAL_TEXT_PATTERN,
    INTEGER_TEXT_PATTERN,
    day_period,
    epoch_day,
    epoch_seconds_ntz,
    hour_window_start,
    label_flag,
    label_text,
    label_to_double,
    normalize_interests,
    null_if_empty,
    parse_double_text,
    parse_long_text,
    size_key,
    size_text_key,
    utc_hour,
    valid_double,
)

__all__ = [
    "DECIMAL_TEXT_PATTERN",
    "INTEGER_TEXT_PATTERN",
    "day_period",
    "epoch_day",
    "epoch_seconds_ntz",
    "hour_window_start",
    "label_flag",
    "label_text",
    "label_to_double",
    "normalize_interests",
    "null_if_empty",
    "parse_double_text",
    "parse_long_text",
    "size_key",
    "size_text_key",
    "utc_hour",
    "valid_double",
]
