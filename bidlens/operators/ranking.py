"""Number rows 0, 1, 2, ... within groups in a global order, without gathering a group.

A window ``row_number() OVER (PARTITION BY group ORDER BY ...)`` sends every
row of a group to one task; a category column with tens of millions of
distinct values would then be sorted by a single task.  Here, as in
``RDD.zipWithIndex``, the rows are range-partitioned and sorted by the full
order (group first), and each row gets its partition index and position.
One small aggregation, with a row per (partition, group) pair, gives the row
counts that turn positions into numbers; it is bounded by the number of
partitions plus groups, and is the only thing that reaches the driver.
The result is a projection over the pinned rows, cheap to read many times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlens.session import materialize

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_within_groups(df: DataFrame, group_col: str, order: list[Column], out_col: str = "index") -> DataFrame:
    """Add ``out_col``: 0-based position of each row within its group in ``order`` (a double).

    ``order`` must make rows of a group unique (ties broken to the last
    column), so the numbering is deterministic.
    """
    spark = df.sparkSession
    ordered = df.orderBy(F.col(group_col), *order).withColumn("_rid", F.monotonically_increasing_id())
    # Pin the ids: the counts below and the rows must come from one and the same run.
    pinned = materialize(ordered, "ordered").withColumn("_part", F.shiftright(F.col("_rid"), _PARTITION_SHIFT))
    stats = (
        pinned.groupBy("_part", group_col)
        .agg(F.count(F.lit(1)).alias("n"), F.min("_rid").alias("first"))
        .orderBy("_part", "first")
        .collect()
    )
    part_offset: dict[int, int] = {}
    part_first: dict[int, int] = {}
    group_start: dict = {}
    position = 0
    for row in stats:
        part = row["_part"]
        if part not in part_offset:
            part_offset[part] = position
            part_first[part] = row["first"]
        group = row[group_col]
        if group not in group_start:
            group_start[group] = position
        position += row["n"]
    parts = spark.createDataFrame(
        [(p, part_offset[p] - part_first[p]) for p in part_offset], "_part bigint, _shift bigint"
    )
    group_type = df.schema[group_col].dataType.simpleString()
    groups = spark.createDataFrame(
        [(g, s) for g, s in group_start.items()], f"{group_col} {group_type}, _start bigint"
    )
    # Both tables hold one row per partition or per group: small by construction.
    numbered = pinned.join(F.broadcast(parts), "_part").join(F.broadcast(groups), group_col)
    index = (F.col("_rid") + F.col("_shift") - F.col("_start")).cast("double")
    return numbered.select(*df.columns, index.alias(out_col))


def running_totals(df: DataFrame, values: list[str], order: list[Column], group: str | None = None) -> DataFrame:
    """Add ``before_<value>``: the sum of each value over the rows that come earlier in ``order``, per ``group`` if given.

    ``order`` must tell the rows of a group apart, and groups must not be null.
    Rows are dealt to tasks by ranges of (group, order), so a large group, or a
    whole table without groups, is spread over many tasks.  Each task sums its
    own range; the totals of earlier ranges, at most two rows per task, are added.
    """
    name = group or "_all"
    rows = df if group else df.withColumn(name, F.lit(0))
    dealt = rows.repartitionByRange(F.col(name), *order).withColumn("_part", F.spark_partition_id())
    # Pin the ranges: the totals and the rows must come from one and the same run.
    pinned = materialize(dealt, "ranges")
    ends = pinned.groupBy("_part").agg(F.min(name).alias("_first"), F.max(name).alias("_last"))
    # only a range's first and last group can go on in another range
    open_groups = pinned.join(F.broadcast(ends), "_part").where((F.col(name) == F.col("_first")) | (F.col(name) == F.col("_last")))
    totals = open_groups.groupBy("_part", name).agg(*[F.sum(v).alias(v) for v in values])
    earlier = Window.partitionBy(name).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", name, *[F.sum(v).over(earlier).alias(f"_past_{v}") for v in values])
    inside = Window.partitionBy("_part", name).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = pinned.join(F.broadcast(offsets), ["_part", name], "left")
    before = [(F.coalesce(F.sum(v).over(inside), F.lit(0)) + F.coalesce(f"_past_{v}", F.lit(0))).alias(f"before_{v}") for v in values]
    return placed.select(*df.columns, *before)
