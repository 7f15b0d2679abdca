"""Helpers for grouped work: runs of equal keys in sorted partitions, and connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from bidlens.session import materialize


def whole_runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of whole runs of rows that are equal in the first ``keys`` columns, and where each run begins and the last ends."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None and len(rest):
            table = pa.concat_tables([rest, table])
        if not len(table):
            continue
        changed = np.zeros(len(table) - 1, dtype=bool)
        for k in range(keys):
            values = table.column(k).to_numpy()
            changed |= values[1:] != values[:-1]
        starts = [0, *(np.flatnonzero(changed) + 1).tolist()]
        if starts[-1]:
            yield table.slice(0, starts[-1]), starts
        rest = table.slice(starts[-1])
    if rest is not None and len(rest):
        yield rest, [0, len(rest)]


def key_runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Consecutive rows that are equal in the first ``keys`` columns, as one table each."""
    for table, starts in whole_runs(batches, keys):
        for a, b in pairwise(starts):
            yield table.slice(a, b - a)


def _pinned(edges: DataFrame) -> tuple[DataFrame, dict]:
    """The distinct edges, written down, with their count and a checksum taken while they are written."""
    seen = Observation()
    checksum = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    edges = materialize(edges.distinct().observe(seen, F.count("*").alias("n"), checksum.alias("checksum")), "links")
    return edges, seen.get


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``); a component is its smallest node.

    Alternates the large-star and small-star steps: each hangs a node's
    neighbours on the smallest one, so the depth halves each time.  Every step
    is an aggregation and a join by node; nothing is gathered on the driver
    but a count and a checksum.
    """
    pair = lambda a, b: F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
    edges, now = _pinned(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while now["n"] and now != before:
        both = edges.select(F.explode(F.array(pair("a", "b"), pair("b", "a"))).alias("e")).select("e.*")
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(pair("a", "m"), pair("b", "m"))).alias("e")).select("e.*")
        before, (edges, now) = now, _pinned(small.where("a > b"))
    return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
