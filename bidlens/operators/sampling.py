"""Train/holdout splits: random per row, or keyed by a hash of the impression id."""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_hash(key: Column | str) -> Column:
    """The first 8 hex digits of MD5(key) as a number; null for a null key."""
    key = F.col(key) if isinstance(key, str) else key
    return F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast("bigint")


def keyed_holdout(key: Column | str, buckets: int = 10) -> Column:
    """True for the holdout bucket: the key's hash modulo ``buckets`` is 0.

    The side depends only on the key, not on partitioning or row order.
    """
    bucket = F.pmod(key_hash(key), F.lit(buckets))
    return F.coalesce(bucket == 0, F.lit(False))


def new_seed() -> int:
    """A fresh random seed, for splits that are meant to differ from run to run."""
    return random.SystemRandom().randrange(1, 2**62)


def random_holdout(fraction: float = 0.1, seed: int | None = None) -> Column:
    """True with probability ``fraction``, independently per row; ``seed`` makes runs repeatable.

    Evaluate it once (in a persisted or written table) and filter on the
    stored flag, so the two sides of a split never overlap.
    """
    return F.rand(new_seed() if seed is None else seed) < fraction


def with_holdout(df: DataFrame, fraction: float = 0.1, seed: int | None = None, key: str | None = None) -> DataFrame:
    """Add a boolean ``holdout`` column: keyed by ``key`` when given, else random."""
    flag = keyed_holdout(key, round(1 / fraction)) if key is not None else random_holdout(fraction, seed)
    return df.withColumn("holdout", flag)
