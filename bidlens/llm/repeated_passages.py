"""Remove passages that occur more than once in the corpus.

A passage is a window of ``window`` consecutive words.  Windows are found level
by level: at the first length only a thin selection of short windows is
counted (the smallest hash of each stretch, which both occurrences of a passage
select alike); stretches whose selected window repeats go on to twice the
length, and so on up to the full length, where every surviving position is
judged.  Each level shuffles hashes of what is still a candidate, never whole
texts of documents without one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.words import in_runs, mix, text_buffers, window_hashes
from bidlens.session import discard, materialize, materialize_only

_SPANS = "array<struct<start: int, end: int>>"


def level_lengths(window: int) -> list[int]:
    """Window lengths from about a quarter of ``window`` up, each twice the one before."""
    lengths = [window]
    while lengths[0] > 8 and len(lengths) < 3:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


def _chosen(words: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each full window: position and hash of the smallest window of ``length`` words in it."""
    hashes = window_hashes(words, length)
    stretch = window - length + 1
    if stretch == 1:
        return np.arange(len(hashes)), hashes
    at = np.empty(len(hashes) - stretch + 1, dtype=np.int64)
    for k in range(0, len(at), 1 << 16):  # in blocks: argmin copies what it looks at
        part = sliding_window_view(hashes[k : k + (1 << 16) + stretch - 1], stretch)
        at[k : k + len(part)] = part.argmin(axis=1) + np.arange(k, k + len(part))
    return at, hashes[at]


def _runs(alive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.flatnonzero(np.diff(np.concatenate([[False], alive, [False]])))
    return edge[::2], edge[1::2]


def _alive(row: tuple[np.ndarray, np.ndarray] | None, n: int) -> np.ndarray:
    if row is None:
        return np.ones(n, dtype=bool)
    step = np.zeros(n + 1, dtype=np.int64)
    np.add.at(step, row[0], 1)
    np.add.at(step, row[1], -1)
    return np.cumsum(step[:-1]) > 0


def _spans_of(column: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    value = column[k].values
    return value.field("start").to_numpy(), value.field("end").to_numpy()


def _seeds(batches: Iterable[pa.RecordBatch], length: int, window: int, first: bool) -> Iterator[pa.RecordBatch]:
    """Per text: chosen windows of its candidate stretches, with how often each occurs there, and a hash of all its words."""
    for batch in batches:
        for k, run in in_runs(batch.column(1)):
            hashes, lists, counts, whole = run.hashes(), [], [], []
            for i in range(len(run)):
                words = hashes[run.first[i] : run.first[i + 1]]
                whole.append(int(mix(words + mix(np.arange(len(words), dtype=np.uint64))).sum(dtype=np.uint64)) if first and len(words) >= window else 0)
                if len(words) < window:
                    lists.append(words[:0])
                    counts.append(np.zeros(0, dtype=np.int64))
                    continue
                at, value = _chosen(words, length, window)
                if not first:
                    alive = _alive(_spans_of(batch.column(2), k + i), len(at))
                    at, value = at[alive], value[alive]
                _, once = np.unique(at, return_index=True)
                value, n = np.unique(value[once], return_counts=True)
                lists.append(value)
                counts.append(n)
            at = np.cumsum([0, *map(len, lists)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(k, len(run)),
                    pa.array(np.array(whole, dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(at, np.concatenate(lists).view(np.int64)),
                    pa.ListArray.from_arrays(at, np.concatenate(counts).astype(np.int64)),
                ],
                ["row", "whole", "seeds", "counts"],
            )


def _survivors(batches: Iterable[pa.RecordBatch], length: int, window: int) -> Iterator[pa.RecordBatch]:
    """Stretches of full windows whose chosen window repeats; texts without one go."""
    for batch in batches:
        spans, rows = [], []
        for k, run in in_runs(batch.column(1)):
            hashes = run.hashes()
            for i in range(len(run)):
                words = hashes[run.first[i] : run.first[i + 1]]
                if len(words) < window:
                    continue
                _, value = _chosen(words, length, window)
                alive = np.isin(value, batch.column(3)[k + i].values.to_numpy().view(np.uint64))
                if batch.column(2)[k + i].is_valid:
                    alive &= _alive(_spans_of(batch.column(2), k + i), len(value))
                if alive.any():
                    rows.append(k + i)
                    spans.append([{"start": int(a), "end": int(b)} for a, b in zip(*_runs(alive))])
        if rows:
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([*batch.select([0, 1]).take(pa.array(rows)).columns, pa.array(spans, kind)], ["row", "text", "alive"])


def repeated_windows(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """``id, alive``: for each text with a repeated window, the runs ``[start, end)`` of word positions where one begins.

    A window repeats if its word sequence also starts anywhere else, in the
    same text or another.  Texts that are null or shorter than ``window`` words
    have none.  Ids are expected to be unique and not null.
    """
    source = docs.select(F.col(id).alias("row"), F.col(text).cast("string").alias("text")).where("text is not null and row is not null")
    kind = dict(source.dtypes)["row"]
    state = source.withColumn("alive", F.lit(None).cast(_SPANS))
    copies = None
    for length in level_lengths(window):
        first = copies is None
        seeds = state.select("row", "text", "alive").mapInArrow(
            partial(_seeds, length=length, window=window, first=first), f"row {kind}, whole long, seeds array<long>, counts array<long>"
        )
        seeds = seeds_table = materialize(seeds.where(F.size("seeds") > 0), "seeds")
        if first:
            # equal texts: the first stands for all in later levels, where its windows count twice
            equal = seeds.groupBy("whole").agg(F.min("row").alias("stands"), F.count("*").alias("c")).where("c > 1")
            copies = materialize(seeds.select("row", "whole").join(equal.select("whole", "stands"), "whole").select("row", "stands"), "copies")
            twice = copies.where("row = stands").select("row")
        seeds = seeds.join(twice.withColumn("more", F.lit(1)), "row", "left") if not first else seeds.withColumn("more", F.lit(0))
        each = seeds.select("row", "more", F.explode(F.arrays_zip("seeds", "counts")).alias("s")).select("row", F.col("s.seeds").alias("seed"), (F.col("s.counts") + F.coalesce("more", F.lit(0))).alias("c"))
        repeated = each.groupBy("seed").agg(F.sum("c").alias("c")).where("c > 1").select("seed")
        by_row = each.select("row", "seed").join(repeated.hint("merge"), "seed").groupBy("row").agg(F.collect_list("seed").alias("repeated"))
        if first:
            by_row = by_row.join(copies.where("row <> stands").select("row"), "row", "left_anti")
        before = state
        state = materialize(
            state.join(by_row.hint("merge"), "row").select("row", "text", "alive", "repeated").mapInArrow(partial(_survivors, length=length, window=window), f"row {kind}, text string, alive {_SPANS}"),
            "stretches",
        )
        discard(seeds_table)
        if not first:
            discard(before)
    # a copy shares the stretches of the text that stands for it
    copied = copies.where("row <> stands").join(state.select(F.col("row").alias("stands"), "alive"), "stands").select("row", "alive")
    return state.select("row", "alive").unionByName(copied).withColumnRenamed("row", id)


def _cut(batches: Iterable[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffers(batch.column(1))
        texts, totals, removed = [], [], []
        for k, run in in_runs(batch.column(1)):
            for i in range(len(run)):
                a, b = int(run.first[i]), int(run.first[i + 1])
                totals.append(b - a)
                if not batch.column(2)[k + i].is_valid:
                    removed.append(0)
                    texts.append(batch.column(1)[k + i].as_py())
                    continue
                start, end = _spans_of(batch.column(2), k + i)
                gone = _alive((start, end + window - 1), b - a)
                removed.append(int(gone.sum()))
                base = int(offsets[k])
                text, at, parts = bytes(data[offsets[k + i] : offsets[k + i + 1]]), int(offsets[k + i]) - base, []
                for s, e in zip(*_runs(~gone)):  # what stands between kept words stays as it was
                    parts.append(text[int(run.starts[a + s]) - at : int(run.ends[a + e - 1]) - at])
                texts.append(b" ".join(parts).decode())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), *batch.columns[3:]], ["row", "text", "n_words", "n_removed", *batch.schema.names[3:]])


def _cut_all(docs: DataFrame, text: str, window: int, carry: list[str]) -> DataFrame:
    """``text, n_words, n_removed`` and, in ``rest``, the columns to carry along.

    Each row gets a key of its own, so ids may be null or repeated.
    """
    source = docs.select(F.monotonically_increasing_id().alias("row"), F.col(text).cast("string").alias("text"), F.struct(*carry).alias("rest"))
    source = materialize(source, "rows")
    spans = materialize_only(docs.sparkSession, "spans", lambda: repeated_windows(source, "row", "text", window))
    joined = source.join(spans.hint("merge"), "row", "left").select("row", "text", "alive", "rest")
    schema = f"row long, text string, n_words long, n_removed long, rest {dict(source.dtypes)['rest']}"
    return joined.mapInArrow(partial(_cut, window=window), schema)


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """``id, text, n_words, n_removed``: each text without the words that a repeated window covers.

    Windows are judged on the input.  Texts without a repeated window come
    back unchanged, null as null; elsewhere the gaps close to one space.  A
    text that consists of repeated windows only becomes empty.
    """
    cut = _cut_all(docs, text, window, [id])
    return cut.select(F.col("rest")[id].alias(id), F.col("text").alias(text), "n_words", "n_removed")


def cut_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """The same rows and columns as ``docs``, with texts as :func:`remove_repeated_passages` leaves them."""
    cut = _cut_all(docs, text, window, [id, *(c for c in docs.columns if c not in (id, text))])
    return cut.select(*(F.col("text").alias(c) if c == text else F.col("rest")[c].alias(c) for c in docs.columns))
