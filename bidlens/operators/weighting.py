"""Class balance and class weights: both classes carry equal total weight."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bidlens.functions.expressions import label_flag
from bidlens.schema import WEIGHT_COLUMN


def is_positive(df: DataFrame, label: str = "label") -> Column:
    """True for a positive row: a numeric label of 1.0, or a boolean/text label that is exactly true."""
    dtype = df.schema[label].dataType
    if isinstance(dtype, T.NumericType):
        return F.coalesce(F.col(label) == 1.0, F.lit(False))
    return label_flag(label)


def class_balance(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: ``n`` rows, ``negatives`` and ``ratio`` = share of positives (null for no rows)."""
    pos = is_positive(df, label)
    return df.agg(F.count(F.lit(1)).alias("n"), F.count_if(~pos).alias("negatives")).select(
        "n", "negatives", F.try_divide(F.col("n") - F.col("negatives"), F.col("n")).cast("double").alias("ratio")
    )


def class_weights(df: DataFrame, label: str = "label", ratio: Column | None = None) -> DataFrame:
    """Add ``classWeightCol``: the positive share for negatives and its complement for positives.

    Both classes then carry the same total weight, p(n-p)/n; no row is added
    or removed.  The share is a scalar subquery, computed once per query.
    """
    if ratio is None:
        ratio = class_balance(df, label).select("ratio").scalar()
    return df.withColumn(WEIGHT_COLUMN, F.when(is_positive(df, label), F.lit(1.0) - ratio).otherwise(ratio))
