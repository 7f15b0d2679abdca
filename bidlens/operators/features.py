"""Feature slots of the click model and their chi-squared dependence on the label.

The assembled vector is ``bidfloor`` at slot 0, then, for each category
column in order, a one-hot block of k-1 slots (k = the column's dictionary
size; the least frequent value, index k-1, has no slot).  Blocks are laid out
from the dictionary sizes, so the full width is never materialised per row:
the statistics of every one-hot slot follow from the dictionary's per-value
row and positive counts, and only slot 0 needs its own aggregation.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidlens.functions.chisq import chi2_pvalue_column
from bidlens.operators.indexing import apply_category_index


# Feature slots per Python task when their p-values are computed.
SLOTS_PER_TASK = 200_000


@dataclass(frozen=True)
class SlotLayout:
    """Where each category column's one-hot block starts, and how wide it is."""

    columns: tuple[str, ...]
    sizes: dict[str, int]

    def width(self, col: str) -> int:
        return max(self.sizes.get(col, 0) - 1, 0)

    def offset(self, col: str) -> int:
        start = 1
        for c in self.columns:
            if c == col:
                return start
            start += self.width(c)
        raise KeyError(col)

    @property
    def total_width(self) -> int:
        return 1 + sum(self.width(c) for c in self.columns)

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per column: ``column_name, k, width, offset`` (small: one row per category column)."""
        rows = [(c, self.sizes.get(c, 0), self.width(c), self.offset(c)) for c in self.columns]
        return spark.createDataFrame(rows, "column_name string, k int, width int, offset int")


def feature_slot_map(dictionary: DataFrame, layout: SlotLayout) -> DataFrame:
    """``(slot, feature, category)``: slot 0 is bidfloor, then each column's values with index below k-1."""
    spark = dictionary.sparkSession
    blocks = F.broadcast(layout.table(spark))
    slots = (
        dictionary.join(blocks, "column_name")
        .where(F.col("index") < F.col("k") - 1)
        .select(
            (F.col("offset") + F.col("index")).cast("int").alias("slot"),
            F.col("column_name").alias("feature"),
            F.col("value").alias("category"),
        )
    )
    first = spark.createDataFrame([(0, "bidfloor", None)], "slot int, feature string, category string")
    return first.unionByName(slots)


def one_hot_rows(df: DataFrame, dictionary: DataFrame, layout: SlotLayout, id_col: str = "impid") -> DataFrame:
    """One row per input row and category column: ``id, column_name, width, hot_slot``.

    ``hot_slot`` is the value's index within the block, null for the last index.
    Values are indexed with the dictionary lookups (hot keys handled there),
    then unpivoted; block widths are constants of the layout.
    """
    indexed = apply_category_index(df, dictionary, layout.columns, skip_unseen=False, sizes=layout.sizes)
    entries = []
    for c in layout.columns:
        idx = F.col(f"{c}Index")
        width = layout.width(c)
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(width).alias("width"),
                F.when(idx < width, idx).cast("int").alias("hot_slot"),
            )
        )
    return indexed.select(id_col, F.inline(F.array(*entries)))


def slot_entries(layout: SlotLayout, bidfloor: str = "bidfloor", suffix: str = "Index") -> Column:
    """Array of ``(position, value)`` for the non-zero entries of the assembled vector, ascending."""
    entries = [F.when(F.col(bidfloor) != 0.0, F.struct(F.lit(0).alias("p"), F.col(bidfloor).alias("v")))]
    for c in layout.columns:
        idx = F.col(f"{c}{suffix}")
        entries.append(
            F.when(
                idx < layout.width(c),
                F.struct((F.lit(layout.offset(c)) + idx).cast("int").alias("p"), F.lit(1.0).alias("v")),
            )
        )
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def assemble_features(
    df: DataFrame, dictionary: DataFrame, layout: SlotLayout, id_col: str = "impid", bidfloor: str = "bidfloor"
) -> DataFrame:
    """``id, width, positions, values``: the sparse assembled vector of each row."""
    indexed = apply_category_index(df, dictionary, layout.columns, skip_unseen=False, sizes=layout.sizes)
    entries = slot_entries(layout, bidfloor)
    return indexed.select(
        id_col,
        F.lit(layout.total_width).cast("int").alias("width"),
        F.transform(entries, lambda e: e["p"]).alias("positions"),
        F.transform(entries, lambda e: e["v"]).alias("values"),
    )


def label_totals(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: ``n`` rows, ``p`` positives (label 1.0) and ``labels``, the number of distinct labels."""
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col(label) == 1.0).alias("p"),
        F.count_distinct(F.col(label)).alias("labels"),
    )


def chi_square_scores(
    df: DataFrame, dictionary: DataFrame, layout: SlotLayout, label: str = "label", bidfloor: str = "bidfloor"
) -> DataFrame:
    """Pearson chi-squared test of every slot against the label: ``slot, statistic, dof, p_value``.

    ``dictionary`` must carry per-value ``rows`` and ``positives`` counted on
    ``df``.  A one-hot slot's table is 2x2 (value present or not, by label);
    slot 0's table has one row per distinct bidfloor value.  Cells whose
    expected count is zero do not occur; a dof of 0 gives statistic 0 and p 1.
    """
    spark = df.sparkSession
    # One row, read through a single scalar subquery.
    totals = label_totals(df, label).select(F.struct("n", "p", "labels").alias("t")).scalar()
    n = totals["n"].cast("double")
    p = totals["p"].cast("double")
    labels = totals["labels"]
    q = n - p
    dof_labels = labels - 1

    blocks = F.broadcast(layout.table(spark))
    a = F.col("positives").cast("double")
    b = F.col("rows").cast("double") - a
    c = p - a
    d = q - b
    one_hot_stat = n * F.pow(a * d - b * c, 2) / ((a + b) * (c + d) * (a + c) * (b + d))
    one_hot = (
        dictionary.join(blocks, "column_name")
        .where(F.col("index") < F.col("k") - 1)
        .select(
            (F.col("offset") + F.col("index")).cast("int").alias("slot"),
            F.when(dof_labels > 0, one_hot_stat).otherwise(F.lit(0.0)).alias("statistic"),
            (F.when(F.col("rows") < n, F.lit(1)).otherwise(F.lit(0)) * dof_labels).cast("int").alias("dof"),
        )
    )

    per_value = df.groupBy(F.col(bidfloor).alias("_v")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(label) == 1.0).alias("_pos")
    )
    rows_v = F.col("_rows").cast("double")
    pos_v = F.col("_pos").cast("double")
    e_pos = rows_v * p / n
    e_neg = rows_v * q / n
    cell = F.pow(pos_v - e_pos, 2) / e_pos + F.pow((rows_v - pos_v) - e_neg, 2) / e_neg
    first = per_value.agg(
        F.sum(F.when(dof_labels > 0, cell).otherwise(F.lit(0.0))).alias("statistic"),
        ((F.count(F.lit(1)) - 1) * dof_labels).cast("int").alias("dof"),
    ).select(
        F.lit(0).alias("slot"),
        F.coalesce("statistic", F.lit(0.0)).alias("statistic"),
        F.coalesce("dof", F.lit(0)).alias("dof"),
    )

    scores = first.unionByName(one_hot)
    scores = scores.withColumn("statistic", F.when(F.col("dof") > 0, F.col("statistic")).otherwise(F.lit(0.0)))
    # The slot count is known here: give each Python task a bounded batch of slots.
    tasks = max(1, math.ceil(layout.total_width / SLOTS_PER_TASK))
    return scores.repartition(tasks).withColumn("p_value", chi2_pvalue_column(F.col("statistic"), F.col("dof")))


def select_top(scores: DataFrame, num_features: int = 50) -> DataFrame:
    """The ``num_features`` slots with the smallest p-value, lower slot first on ties: ``slot, rank``."""
    order = [F.col("p_value"), F.col("slot")]
    top = scores.orderBy(*order).limit(num_features)
    # At most num_features rows reach this window.
    return top.select("slot", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))


def select_fpr(scores: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Every slot whose p-value is below ``alpha``: ``slot, p_value``."""
    return scores.where(F.col("p_value") < alpha).select("slot", "p_value")


def layout_from(sizes: dict[str, int], cols: Sequence[str]) -> SlotLayout:
    return SlotLayout(tuple(cols), {c: int(sizes.get(c, 0)) for c in cols})
