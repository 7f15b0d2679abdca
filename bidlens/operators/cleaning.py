"""Impression cleaning: drop unused columns, derive the period of day, normalise
interests, lower-case the OS, render sizes and fill missing floor prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.functions.expressions import (
    day_period,
    label_text,
    label_to_double,
    normalize_interests,
    size_key,
    size_text_key,
    utc_hour,
    valid_double,
)
from bidlens.schema import MISSING_CATEGORY, UNUSED_COLUMNS


def drop_unused(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Drop network, user, impid, city and type, except those named in ``keep``; absent columns are ignored."""
    return df.drop(*[c for c in UNUSED_COLUMNS if c not in keep])


def most_common(df: DataFrame, col: str = "bidfloor") -> DataFrame:
    """One row: the most frequent valid value of ``col`` and its row count.

    Null and NaN are ignored; repeats count; the lowest value wins a tie;
    0.0 and -0.0 are one value.  With no valid value the row is (null, 0).
    Rows are counted per value with map-side partial aggregation, and the
    winner is picked by a global ``max_by`` over the per-value counts, so no
    single task holds all distinct values.
    """
    value = F.col(col).cast("double")
    counts = df.where(valid_double(value)).groupBy(value.alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
    return counts.agg(
        F.max_by("_value", F.struct(F.col("_rows"), -F.col("_value"))).alias(col),
        F.coalesce(F.max("_rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def mode_value(df: DataFrame, col: str = "bidfloor") -> Column:
    """The most frequent valid value of ``col`` as a scalar subquery column (computed once per query)."""
    return most_common(df, col).select(col).scalar()


def fill_invalid(value: Column, fill: Column) -> Column:
    """Replace null and NaN by ``fill``; when ``fill`` is itself null, keep the value."""
    return F.when(valid_double(value), value).otherwise(F.coalesce(fill, value))


def impute_mode(df: DataFrame, col: str = "bidfloor", value: float | Column | None = None) -> DataFrame:
    """Replace null and NaN in ``col`` by the table's most frequent valid value (or by ``value``)."""
    c = F.col(col).cast("double")
    if value is None:
        fill = mode_value(df, col)
    elif isinstance(value, Column):
        fill = value
    else:
        fill = F.lit(float(value))
    return df.withColumn(col, fill_invalid(c, fill))


def clean_impressions(
    df: DataFrame,
    keep: tuple[str, ...] = ("impid",),
    bidfloor_fill: float | Column | None = None,
    label_as_text: bool = False,
) -> DataFrame:
    """Clean impressions for the click model.

    - ``network``, ``user``, ``impid``, ``city``, ``type`` are dropped unless kept;
    - ``timestamp`` (epoch seconds) becomes ``period``: the UTC hour's period of day;
    - ``interests`` becomes its distinct top-level IAB codes;
    - ``os`` is lower-cased (not trimmed);
    - ``size`` becomes text like ``[300,250]`` (arrays are rendered, bracketed text kept);
    - ``bidfloor`` null and NaN become the table's most frequent valid price,
      or ``bidfloor_fill`` when given (a stream cannot know the whole table's mode).

    Every row is kept and columns stay in input order.  ``label`` is kept as
    is, or rendered as 'true'/'false' text with ``label_as_text``.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    if bidfloor_fill is None and "bidfloor" in fields:
        fill = mode_value(df, "bidfloor")
    elif isinstance(bidfloor_fill, Column):
        fill = bidfloor_fill
    else:
        fill = F.lit(bidfloor_fill).cast("double")
    out = []
    for name, dtype in fields.items():
        c = F.col(name)
        if name in UNUSED_COLUMNS and name not in keep:
            continue
        if name == "timestamp":
            out.append(day_period(utc_hour(c.cast("bigint"))).alias("period"))
        elif name == "interests":
            out.append(normalize_interests(c).alias(name))
        elif name == "os":
            out.append(F.lower(c).alias(name))
        elif name == "size":
            rendered = size_key(c) if isinstance(dtype, T.ArrayType) else size_text_key(c)
            out.append(rendered.alias(name))
        elif name == "bidfloor":
            out.append(fill_invalid(c.cast("double"), fill).alias(name))
        elif name == "label" and label_as_text:
            out.append(label_text(c).alias(name))
        else:
            out.append(c)
    return df.select(*out)


def fill_categories(df: DataFrame, value: str = MISSING_CATEGORY) -> DataFrame:
    """Replace null by ``value`` in every string column; other columns are untouched."""
    return df.na.fill(value)


def encode_label(df: DataFrame, col: str = "label") -> DataFrame:
    """``col`` becomes 1.0 when it is exactly true (boolean or text), else 0.0."""
    return df.withColumn(col, label_to_double(col))
