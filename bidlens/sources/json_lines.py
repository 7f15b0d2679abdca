"""Parse received JSON lines into typed impressions against the declared schema.

Every line is parsed once, each declared field into a VARIANT value, which is
then read with an explicit check of its JSON type, so the rules do not depend on
schema inference or on Spark's lenient casts:

- ``timestamp``: a JSON integer, or a string of digits with an optional sign;
- ``bidfloor``: a JSON number, or a string holding a decimal number;
- ``size``: a JSON array of integers and nulls;
- ``label``: JSON true/false as 'true'/'false', or a JSON string verbatim;
- every other field: a JSON string verbatim.

Anything else gives null.  Keys match exactly (case matters), the last of
repeated keys counts, and unknown keys are ignored.  A line whose text is not a JSON object (empty, blank, truncated,
``null``, an array, a bare word) gives no row and belongs to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.functions.expressions import DECIMAL_TEXT_PATTERN, INTEGER_TEXT_PATTERN
from bidlens.schema import IMPRESSION_SCHEMA

_NUMBER_TYPES = ("BIGINT", "DOUBLE")
_INTEGER_ARRAY_TYPES = ("ARRAY<BIGINT>", "ARRAY<VOID>")


#: Key of an object that is put after each line: the parser ignores text after a value, but not inside an array.
_END = "end of line"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(line: Column, schema: T.StructType = IMPRESSION_SCHEMA) -> Column:
    """The line's object as the first element of an array, with a variant per field, and the end marker as the second."""
    fields = T.StructType([T.StructField(f.name, T.VariantType()) for f in schema.fields] + [T.StructField(_END, T.IntegerType())])
    return F.from_json(F.concat(F.lit("["), line, F.lit(f',{{"{_END}":1}}]')), T.ArrayType(fields), _STRICT)


def _object_check(parsed: Column, line: Column) -> Column:
    """True if the marker comes second and last, after one object, and the line has none of its own."""
    marker = F.get(parsed, F.lit(1))[_END] == 1
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & marker & ~line.contains(f'"{_END}"'), F.lit(False))


def is_json_object(line: Column | str) -> Column:
    """True when the text, white space trimmed, is one JSON object (an empty object too)."""
    line = F.col(line) if isinstance(line, str) else line
    return _object_check(_parsed(line, T.StructType([])), line)


def _typed_field(value: Column, name: str, data_type: T.DataType) -> Column:
    """The typed value of one field from its JSON sub-value (null when the key is absent)."""
    kind = F.schema_of_variant(value)
    text = F.try_variant_get(value, "$", "string")
    if name == "timestamp":
        expr = F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint")).when(
            (kind == "STRING") & text.rlike(INTEGER_TEXT_PATTERN), text.try_cast("bigint")
        )
    elif name == "bidfloor":
        is_number = kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")
        expr = F.when(is_number, F.try_variant_get(value, "$", "double")).when(
            (kind == "STRING") & text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double")
        )
    elif name == "size":
        expr = F.when(kind.isin(*_INTEGER_ARRAY_TYPES), F.try_variant_get(value, "$", "array<bigint>"))
    elif name == "label":
        expr = F.when(kind.isin("BOOLEAN", "STRING"), text)
    else:
        expr = F.when(kind == "STRING", text)
    out_type = T.StringType() if name == "label" else data_type
    return expr.cast(out_type).alias(name)


def parse_impression_lines(
    df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",), schema: T.StructType = IMPRESSION_SCHEMA
) -> DataFrame:
    """Typed impressions from the lines that are JSON objects.

    Output columns: ``keep``, then the schema's fields in order (``label`` as
    text: 'true', 'false' or the string received).  Lines received twice give
    two rows.  Each line is parsed once and each field looked up once.
    """
    line = F.col(line_col)
    parsed = df.select(*[F.col(c) for c in keep], line.alias("_line"), _parsed(line, schema).alias("_json"))
    objects = parsed.where(_object_check(F.col("_json"), F.col("_line"))).select(*keep, F.get("_json", F.lit(0)).alias("_json"))
    return objects.select(*keep, *[_typed_field(F.col("_json")[f.name], f.name, f.dataType) for f in schema.fields])


def quarantine_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    """The lines that are not JSON objects, with all their input columns unchanged."""
    return df.where(~is_json_object(line_col))


def split_json_lines(df: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)``: every input line lands in exactly one of the two."""
    return parse_impression_lines(df, line_col, keep), quarantine_lines(df, line_col)
