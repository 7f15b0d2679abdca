"""Traffic, label and data-quality reports over impressions.

Each report is one or two aggregations with map-side partial aggregation, so
hot keys (a publisher with a large share of the traffic) are combined before
the shuffle.  Per-column reports unpivot the category columns into
``(column_name, value)`` pairs and aggregate them in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.functions.expressions import EMPTY_INTERESTS, NO_INTEREST, label_flag, received_seconds, valid_double
from bidlens.operators.indexing import category_entries
from bidlens.operators.ranking import running_totals


def _rate(positives: str = "positives", rows: str = "rows") -> Column:
    return F.try_divide(F.col(positives), F.col(rows)).cast("double").alias("rate")


def rate_by(df: DataFrame, keys: Sequence[Column | str], positive: Column) -> DataFrame:
    """``keys, rows, positives, rate`` per group."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), F.count_if(positive).alias("positives"))
    return counts.select("*", _rate())


def rate_by_category(df: DataFrame, cols: Sequence[str], positive: Column) -> DataFrame:
    """``column_name, value, rows, positives, rate`` for every value of every column, in one pass."""
    long = category_entries(df, cols, [positive.alias("_positive")])
    return rate_by(long, ["column_name", "value"], F.col("_positive"))


def top_by_rows(counts: DataFrame, key: str, k: int = 20) -> DataFrame:
    """The ``k`` groups with the most rows, ties by ascending key, with their 1-based ``rank``."""
    order = [F.col("rows").desc(), F.col(key)]
    top = counts.orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def interest_codes(normalized: Column) -> Column:
    """The codes of a normalised interest list; none for the two markers."""
    is_marker = normalized.isin(NO_INTEREST, EMPTY_INTERESTS)
    return F.when(is_marker | normalized.isNull(), F.array().cast("array<string>")).otherwise(
        F.array_distinct(F.split(normalized, ","))
    )


def null_profile(df: DataFrame) -> DataFrame:
    """``column_name, rows, nulls`` for every column, from one aggregation pass."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(df.columns)])
    return counts.select(F.col("_rows").alias("rows"), F.inline(pairs)).select("column_name", "rows", "nulls")


def row_fingerprint(df: DataFrame, exclude: Sequence[str] = ()) -> Column:
    """128-bit fingerprint of a whole row: MD5 of its JSON text.

    Field names mark which values are present, so nulls in different columns
    never collide; NaN prints as NaN and -0.0 is folded into 0.0 first.
    """
    fields = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = F.when(c == 0.0, F.lit(0.0).cast(f.dataType)).otherwise(c)
        fields.append(c.alias(f.name))
    return F.md5(F.to_json(F.struct(*fields)))


def duplicate_keys(df: DataFrame, key: str = "impid") -> DataFrame:
    """``key, copies, versions`` for keys held by two or more rows.

    ``versions`` counts the distinct whole rows among the copies (null equals
    null, NaN equals NaN).  Rows are compared by a 128-bit fingerprint, so the
    shuffle carries the key and 16 bytes instead of whole rows; two different
    rows of one key would have to collide in MD5 to be counted as one.
    """
    per_version = df.groupBy(F.col(key), row_fingerprint(df).alias("_fp")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version.groupBy(key).agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("copies") > 1)


def bidfloor_profile(df: DataFrame, key: str = "exchange", bidfloor: str = "bidfloor") -> DataFrame:
    """Per ``key``: rows, missing (null or NaN), min, max, mean and distinct valid prices."""
    b = F.col(bidfloor)
    valid = valid_double(b)
    folded = F.when(b == 0.0, F.lit(0.0)).otherwise(b)
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid).alias("missing"),
        F.min(F.when(valid, b)).alias("min_bidfloor"),
        F.max(F.when(valid, b)).alias("max_bidfloor"),
        F.avg(F.when(valid, b)).alias("mean_bidfloor"),
        F.count_distinct(F.when(valid, folded)).alias("distinct_values"),
    )


def category_shares(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, value, rows, share``: each value's share of the table's rows."""
    total = df.agg(F.count(F.lit(1)).cast("double").alias("n")).select("n").scalar()
    counts = category_entries(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / total)


def share_drift(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name, value, train_share, score_share`` over values present in either table."""
    a = category_shares(left, cols).select("column_name", "value", F.col("share").alias("train_share"))
    b = category_shares(right, cols).select("column_name", "value", F.col("share").alias("score_share"))
    joined = a.join(b, ["column_name", "value"], "full_outer")
    return joined.select(
        "column_name",
        "value",
        F.coalesce("train_share", F.lit(0.0)).alias("train_share"),
        F.coalesce("score_share", F.lit(0.0)).alias("score_share"),
    )


def click_rate_by_exposure(df: DataFrame) -> DataFrame:
    """``exposure, impressions, clicks, rate``: how clicks depend on the impressions that a user had seen before.

    An impression is a distinct pair of ``user`` and ``impid``, at the earliest
    time of its rows, and clicked if any of them is.  Its exposure is one more
    than the user's impressions at earlier times.  Rows without a user or a
    time are left out.  A very active user is spread over many tasks.
    """
    rows = df.where("user is not null and timestamp is not null")
    seen = rows.groupBy("user", "impid").agg(F.min(received_seconds("timestamp")).alias("time"), F.max(label_flag("label")).alias("clicked"))
    moments = seen.groupBy("user", "time").agg(F.count("*").alias("impressions"), F.count_if("clicked").alias("clicks"))
    placed = running_totals(moments, ["impressions"], [F.col("time")], "user")
    by_exposure = placed.groupBy((F.col("before_impressions") + 1).alias("exposure")).agg(F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"))
    return by_exposure.withColumn("rate", F.col("clicks") / F.col("impressions"))
