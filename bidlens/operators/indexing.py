"""Category dictionaries: value -> index by descending frequency, as DataFrames.

A dictionary is a table ``(column_name, value, rows, index)``: for each
category column, its distinct values numbered 0.0, 1.0, ... by descending row
count, ties by ascending code-point order.  Dictionaries are fitted with one
aggregation over all columns at once and stay distributed; applying them is
a join per column, broadcast only when the dictionary's row count is below a
limit, and a shuffle join (with adaptive skew handling) above it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.operators.ranking import number_within_groups

# Dictionaries with at most this many values are broadcast to every task.
BROADCAST_ROWS = 200_000
BROADCAST_BYTES = 64 << 20


def category_entries(df: DataFrame, cols: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Long form ``(column_name, value, *extra)``: one row per input row and column."""
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])
    return df.select(F.inline(entries), *extra)


def rank_counts(counts: DataFrame, out_col: str = "index") -> DataFrame:
    """Number each column's values by descending ``rows``, ties by ascending value."""
    return number_within_groups(counts, "column_name", [F.col("rows").desc(), F.col("value")], out_col)


def category_counts(df: DataFrame, cols: Sequence[str], positive: Column | None = None) -> DataFrame:
    """``(column_name, value, rows[, positives])`` over all rows, repeats counted; null values left out."""
    extra = [positive.cast("int").alias("_pos")] if positive is not None else []
    aggs = [F.count(F.lit(1)).alias("rows")]
    if positive is not None:
        aggs.append(F.sum("_pos").cast("bigint").alias("positives"))
    long = category_entries(df, cols, extra).where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(*aggs)


def fit_category_index(
    df: DataFrame, cols: Sequence[str], min_count: int = 1, positive: Column | None = None
) -> DataFrame:
    """Fit one dictionary per column: ``(column_name, value, rows, [positives,] index)``.

    Only values held by at least ``min_count`` rows get an entry, which bounds
    dictionary size for high-cardinality columns.
    """
    counts = category_counts(df, cols, positive)
    if min_count > 1:
        counts = counts.where(F.col("rows") >= min_count)
    return rank_counts(counts)


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Number of values per column (one small row per column reaches the driver)."""
    return {r["column_name"]: r["n"] for r in dictionary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n")).collect()}


KEY_SEPARATOR = "\u0001"


def entry_key(column_name: Column | str, value: Column) -> Column:
    """Key of a (column, value) entry; null when the value is null."""
    name = F.lit(column_name) if isinstance(column_name, str) else column_name
    return F.concat(name, F.lit(KEY_SEPARATOR), value.cast("string"))


def lookup_table(
    table: DataFrame,
    value_cols: Sequence[str],
    name_col: str = "column_name",
    key_col: str = "value",
    rows_col: str | None = None,
) -> DataFrame:
    """``_key``, ``_col`` and ``_v_<col>`` for each of ``value_cols``: one lookup for every column at once.

    All per-column joins read this same table unchanged, so Spark builds its
    broadcast (or its shuffle) once and reuses it, instead of once per column.
    With ``rows_col`` (the entry's row count) the lookup also carries
    ``_rows``, which lets large lookups treat hot keys separately.
    """
    values = [F.col(v).alias(f"_v_{v}") for v in value_cols]
    extra = [F.col(rows_col).cast("bigint").alias("_rows")] if rows_col else []
    return table.select(
        entry_key(F.col(name_col), F.col(key_col)).alias("_key"), F.col(name_col).alias("_col"), *values, *extra
    )


def _value_columns(lookup: DataFrame) -> list[str]:
    return [c for c in lookup.columns if c.startswith("_v_")]


def _hot_threshold(lookup: DataFrame) -> int:
    """Row count from which a key is hot: its column's rows divided by the shuffle partitions."""
    partitions = int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One row per category column reaches the driver.
    per_column = lookup.groupBy("_col").agg(F.sum("_rows").alias("n")).agg(F.max("n").alias("n")).first()["n"]
    return max(int((per_column or 0) // max(partitions, 1)), 1)


def _key_bytes(lookup: DataFrame) -> int:
    """Bytes that the whole lookup takes in memory, about."""
    return lookup.agg(F.sum(F.octet_length("_key") + 32).alias("bytes")).first()["bytes"] or 0


def _small_columns(lookup: DataFrame, broadcast_rows: int) -> set[str]:
    """Columns whose entries may be broadcast, by number and by the bytes of their keys."""
    sizes = lookup.groupBy("_col").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("_key") + 32).alias("bytes")).collect()
    return {r["_col"] for r in sizes if r["n"] <= broadcast_rows and r["bytes"] <= BROADCAST_BYTES}


def _join_split_hot(out: DataFrame, lookup: DataFrame, c: str, how: str, hot_rows: int) -> DataFrame:
    """Join one column to a large lookup, sending hot keys through a broadcast.

    Hot entries (at most the shuffle-partition count per column) are
    broadcast; the rest is shuffle-joined.  Rows holding a hot value get a
    scattered key for the shuffle join, so they spread over all reducers
    instead of landing on one.
    """
    partitions = int(out.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    values = _value_columns(lookup)
    hot = lookup.where(F.col("_rows") >= hot_rows).select(
        F.col("_key").alias("_hk"), *[F.col(v).alias(f"_h{v}") for v in values]
    )
    cold = lookup.where(F.col("_rows") < hot_rows).select(
        F.col("_key").alias("_ck"), *[F.col(v).alias(f"_c{v}") for v in values]
    )
    key = entry_key(c, F.col(c))
    with_hot = out.join(F.broadcast(hot), key == F.col("_hk"), "left")
    # by the row's own values, so that a task that runs again sends each row to the same place
    scattered = F.concat(F.lit(KEY_SEPARATOR * 2), F.pmod(F.xxhash64(*out.columns), F.lit(partitions)).cast("string"))
    with_hot = with_hot.withColumn("_sk", F.when(F.col("_hk").isNotNull(), scattered).otherwise(key))
    both = with_hot.join(cold, F.col("_sk") == F.col("_ck"), "left")
    found = F.col("_hk").isNotNull() | F.col("_ck").isNotNull()
    if how in ("inner", "left_semi"):
        both = both.where(found)
    merged = both.select(*out.columns, *[F.coalesce(F.col(f"_h{v}"), F.col(f"_c{v}")).alias(v) for v in values])
    return merged if how != "left_semi" else merged.select(*out.columns)


def join_entries(
    df: DataFrame,
    lookup: DataFrame,
    cols: Sequence[str],
    outputs: dict[str, dict[str, str]],
    how: str,
    total_rows: int,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to ``lookup`` once per column of ``cols`` on the column's entry key.

    ``outputs[c]`` maps a lookup value column to the name it takes for column
    ``c``.  The lookup is broadcast when its row count is within
    ``broadcast_rows`` and its keys within ``BROADCAST_BYTES``.  Otherwise a lookup that knows its entries' row counts
    decides per column: small columns are still broadcast, and a large one is
    shuffled against its own entries, with hot keys sent through a small
    broadcast.  A lookup without counts relies on adaptive skew-join splitting.
    """
    values = _value_columns(lookup)
    broadcast = total_rows <= broadcast_rows and _key_bytes(lookup) <= BROADCAST_BYTES
    split_hot = not broadcast and "_rows" in lookup.columns
    hot_rows = _hot_threshold(lookup) if split_hot else 0
    side = F.broadcast(lookup) if broadcast else lookup
    small = _small_columns(lookup, broadcast_rows) if split_hot else set()
    out = df
    for c in cols:
        if split_hot and c not in small:
            out = _join_split_hot(out, lookup.where(F.col("_col") == c), c, how, hot_rows)
        else:
            own = F.broadcast(lookup.where(F.col("_col") == c)) if c in small else side
            out = out.join(own, entry_key(c, F.col(c)) == F.col("_key"), how)
            if how != "left_semi":
                out = out.drop("_key", "_col", "_rows")
        if how != "left_semi":
            for src, dst in outputs.get(c, {}).items():
                out = out.withColumnRenamed(f"_v_{src}", dst)
            out = out.drop(*values)
    return out


def apply_category_index(
    df: DataFrame,
    dictionary: DataFrame,
    cols: Sequence[str],
    skip_unseen: bool = True,
    sizes: dict[str, int] | None = None,
    suffix: str = "Index",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Add ``<col>Index`` for each column from the fitted dictionaries.

    With ``skip_unseen`` a row is dropped when any of its values (or a null)
    is missing from that column's dictionary; otherwise the index is null.
    """
    sizes = sizes if sizes is not None else dictionary_sizes(dictionary)
    lookup = lookup_table(dictionary, ["index"], rows_col="rows")
    outputs = {c: {"index": f"{c}{suffix}"} for c in cols}
    total = sum(sizes.get(c, 0) for c in sizes)
    out = join_entries(df, lookup, cols, outputs, "inner" if skip_unseen else "left", total, broadcast_rows)
    return out.select(*df.columns, *[f"{c}{suffix}" for c in cols])


def keep_seen(
    df: DataFrame, dictionary: DataFrame, cols: Sequence[str], total_rows: int, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Rows whose values in ``cols`` all occur in the dictionaries (a semi-join per column)."""
    return join_entries(df, lookup_table(dictionary, [], rows_col="rows"), cols, {}, "left_semi", total_rows, broadcast_rows)


def _fitting_entries(cols: Sequence[str], sequential: bool) -> Column:
    """For each row, the (column, value) pairs that take part in fitting the dictionaries."""
    entries = []
    for j, c in enumerate(cols):
        needed = cols[: j + 1] if sequential else [c]
        present = F.lit(True)
        for n in needed:
            present = present & F.col(n).isNotNull()
        entries.append(F.when(present, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))))
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def fit_export_index(df: DataFrame, cols: Sequence[str], sequential: bool = True) -> DataFrame:
    """Dictionaries for the index export, all fitted in one pass.

    Sequential fitting numbers column j's values over the rows with no null
    in columns 0..j (each earlier step drops the rows whose value is null);
    joint fitting uses every row with a value in that column.
    """
    long = df.select(F.inline(_fitting_entries(cols, sequential)))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    return rank_counts(counts)


def export_indexed(
    df: DataFrame, cols: Sequence[str], sequential: bool = True, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Replace the category columns by their frequency indices.

    Rows with a null in any of ``cols`` are dropped; the other columns come
    first in input order, then ``<col>Index`` in the order of ``cols``.
    """
    dictionary = fit_export_index(df, cols, sequential)
    complete = df
    for c in cols:
        complete = complete.where(F.col(c).isNotNull())
    indexed = apply_category_index(complete, dictionary, cols, skip_unseen=True, broadcast_rows=broadcast_rows)
    others = [c for c in df.columns if c not in cols]
    return indexed.select(*others, *[f"{c}Index" for c in cols])
