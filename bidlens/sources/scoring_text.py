"""Cast unlabelled impression text to the declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.expressions import (
    DECIMAL_TEXT_PATTERN,
    INTEGER_TEXT_PATTERN,
    null_if_empty,
    parse_double_text,
    parse_long_text,
)

# Columns of the impression text that hold numbers, and how each is parsed.
NUMERIC_TEXT = {"timestamp": parse_long_text, "bidfloor": parse_double_text}


def cast_scoring_text(df: DataFrame) -> DataFrame:
    """Empty text becomes null in every column; ``timestamp`` and ``bidfloor`` are parsed.

    Unparsable numbers are null and raise no error.  The other columns stay
    text, unchanged and in input order (``size`` stays text such as ``[300,250]``).
    """
    out = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.dataType.simpleString() == "string":
            c = null_if_empty(c)
        if field.name in NUMERIC_TEXT:
            c = NUMERIC_TEXT[field.name](c)
        out.append(c.alias(field.name))
    return df.select(*out)


def invalid_number_text(df: DataFrame, id_col: str = "impid") -> DataFrame:
    """One row per (row, numeric column) whose non-empty text is not a valid number.

    Columns: ``id_col``, ``column_name``, ``raw_value`` (the text unchanged).
    """
    patterns = {"timestamp": INTEGER_TEXT_PATTERN, "bidfloor": DECIMAL_TEXT_PATTERN}
    checks = []
    for name, pattern in patterns.items():
        raw = F.col(name)
        trimmed = F.trim(raw)
        ok = trimmed.rlike(pattern)
        if name == "bidfloor":
            ok = ok | (trimmed == "NaN")
        bad = raw.isNotNull() & (raw != "") & ~ok
        checks.append(F.when(bad, F.struct(F.lit(name).alias("column_name"), raw.alias("raw_value"))))
    found = df.select(id_col, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_bad"))
    return found.select(id_col, "_bad.column_name", "_bad.raw_value")
