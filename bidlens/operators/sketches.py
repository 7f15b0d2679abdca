"""Approximate profiles: quantiles, distinct counts and heavy hitters.

Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``) and
distinct counts HyperLogLog sketches; both merge partial
sketches, so memory per group stays bounded however many rows it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.functions.expressions import valid_double
from bidlens.operators.indexing import category_entries
from bidlens.operators.reports import top_by_rows

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# Relative rank error of the quantile summaries is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Registers of a key's distinct-count sketch, as a power of two: a standard error under 1%.
DISTINCT_LOG_SIZE = 14


def quantiles_by(
    df: DataFrame, key: str, value: str, quantiles: Sequence[float] = QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """``key, quantile, value`` per group and quantile, over valid (not null, not NaN) values."""
    v = F.col(value)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = df.groupBy(key).agg(F.percentile_approx(F.when(valid_double(v), v), qs, accuracy).alias("_q"))
    exploded = summary.select(key, "_q", F.posexplode(qs).alias("_i", "quantile"))
    return exploded.select(key, "quantile", F.element_at("_q", F.col("_i") + 1).alias("value"))


def distinct_by(df: DataFrame, key: str, value: str, log_size: int = DISTINCT_LOG_SIZE, out: str = "distinct") -> DataFrame:
    """``key, out``: estimated distinct non-null values per non-null key.

    The sketches start as short lists and grow with their values, so keys with
    few values cost few bytes in every task.
    """
    values = F.when(F.col(value).isNotNull(), F.xxhash64(value))
    sketch = F.hll_sketch_agg(values, log_size)
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.hll_sketch_estimate(sketch).alias(out))


def column_cardinality(df: DataFrame, cols: Sequence[str], rsd: float = DISTINCT_RSD) -> DataFrame:
    """``column_name, distinct_values`` for every column, in one pass.

    The columns are unpivoted into ``(column_name, value)`` pairs and one
    sketch is kept per column, merged from per-task partial sketches.
    """
    long = category_entries(df, cols)
    return long.groupBy("column_name").agg(F.approx_count_distinct("value", rsd).alias("distinct_values"))


def heavy_hitters(df: DataFrame, key: str, k: int = 20) -> DataFrame:
    """``key, rows`` for the ``k`` most frequent non-null keys.

    Counts are exact: a grouped count with map-side combining keeps one
    partial count per key and task, which is already small for skewed keys,
    and the top ``k`` are taken without a global sort.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return top_by_rows(counts, key, k).select(key, "rows")
