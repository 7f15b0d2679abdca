"""Benchmark items inside training documents, edited copies included.

Each item's rarest word pairs in the corpus are its seeds: as many as it takes
for ``HITS`` of them to survive in any copy whose changed words leave it the least
score.  Passages around seeds join the items by seed, and Smith-Waterman alignments of
words find every copy near an item's own seeds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bidlens.llm.words import PUNCTUATION, in_runs, window_hashes
from bidlens.session import materialize

GRAM = 2
#: Seeds of an item that a copy holds at least (fewer for items that have no more to give).
HITS = 3
#: N-grams of the benchmark that are sent to all workers as a filter; a larger benchmark is met by the join alone.
FILTERED_GRAMS = 2_000_000


class GramFilter:
    """Which hashes are in a set: a bit table first, then the sorted set."""

    def __init__(self, grams: np.ndarray):
        self.grams = np.sort(grams)
        self.table = np.zeros(1 << 22, dtype=bool)
        self.table[(grams >> np.uint64(40)) & np.uint64(len(self.table) - 1)] = True

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(self.table[(hashes >> np.uint64(40)) & np.uint64(len(self.table) - 1)])
        found = np.searchsorted(self.grams, hashes[at])
        found[found == len(self.grams)] = 0
        return at[self.grams[found] == hashes[at]] if len(self.grams) else at[:0]


def _items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k, run in in_runs(batch.column(1), PUNCTUATION):
            hashes = run.hashes(lower=True)
            words = [hashes[a:b] for a, b in zip(run.first, run.first[1:])]
            lists = [pa.array([x.view(np.int64) for x in group], pa.list_(pa.int64())) for group in (words, [np.unique(window_hashes(w, GRAM)) for w in words])]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, len(run)), *lists], ["item", "item_words", "grams"])


def _counts(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """How often the benchmark's n-grams occur in a task's texts."""
    for batch in batches:
        for _, run in in_runs(batch.column(0), PUNCTUATION):
            grams = window_hashes(run.hashes(lower=True), GRAM)
            if shared is not None:
                grams = grams[shared.value.positions(grams)]
            grams, n = np.unique(grams, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n.astype(np.int64))], ["gram", "n"])


def _passages(batches: Iterable[pa.RecordBatch], shared, reach: int, hits_needed: int) -> Iterator[pa.RecordBatch]:
    """Stretches of each text around ``hits_needed`` seeds or more, with ``reach`` words on either side."""
    for batch in batches:
        for k, run in in_runs(batch.column(1), PUNCTUATION):
            hashes = run.hashes(lower=True)
            rows, starts, words, grams = [], [], [], []
            all_grams = window_hashes(hashes, GRAM)
            hits = np.arange(len(all_grams)) if shared is None else shared.value.positions(all_grams)
            owner = np.searchsorted(run.first, hits, side="right") - 1
            inside = hits + GRAM <= run.first[owner + 1] if len(hits) else np.zeros(0, dtype=bool)
            hits, owner = hits[inside], owner[inside]
            if len(hits):
                # passages of a text don't overlap, so none sees a part of another's copy
                cuts = np.flatnonzero((np.diff(hits) > 2 * reach + GRAM) | (np.diff(owner) > 0)) + 1
                for group in np.split(np.arange(len(hits)), cuts):
                    seen = np.unique(all_grams[hits[group]])
                    if len(seen) < hits_needed:
                        continue
                    i = owner[group[0]]
                    begin, end = max(run.first[i], hits[group[0]] - reach), min(run.first[i + 1], hits[group[-1]] + GRAM + reach)
                    rows.append(k + i)
                    starts.append(begin - run.first[i])
                    words.append(hashes[begin:end].view(np.int64))
                    grams.append(seen.view(np.int64))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(words, pa.list_(pa.int64())), pa.array(grams, pa.list_(pa.int64()))],
                    ["row", "start", "words", "grams"],
                )


def longest_copy(n_words: int, least: float) -> int:
    """Words that an alignment with an item of ``n_words`` covers at most if it scores ``least``."""
    return int(np.ceil(n_words * (3 - 2 * least)))


def align(item: np.ndarray, words: np.ndarray, least: float) -> list[tuple[float, int, int]]:
    """Local alignments that don't overlap, best first: share of a full match (``least`` or more) and words ``[start, end)``.

    A match scores 2, a substitution, insertion or deletion -1.
    """
    n, steps, need = len(words), np.arange(len(words) + 1), max(1.0, least * 2 * len(item))
    if 2 * n < need:
        return []
    scores = np.zeros((len(item) + 1, n + 1), dtype=np.int64)
    for i, word in enumerate(item, 1):
        best = np.maximum(scores[i - 1] - 1, 0)
        best[1:] = np.maximum(best[1:], scores[i - 1][:-1] + np.where(words == word, 2, -1))
        scores[i] = np.maximum.accumulate(best + steps) - steps
    rows, tops = scores.argmax(axis=0), scores.max(axis=0)
    # where the score only falls by 1 from the word before, an alignment does better to end there
    ends = np.flatnonzero((tops >= need) & (np.diff(tops, prepend=0) > -1))
    found, taken = [], np.zeros(n, dtype=bool)
    for end in ends[np.lexsort((ends, rows[ends], -tops[ends]))].tolist():
        if taken[end - 1]:
            continue
        i, j = int(rows[end]), end
        while i and j and scores[i, j] > 0:
            if scores[i, j] == scores[i - 1, j - 1] + (2 if item[i - 1] == words[j - 1] else -1):
                i, j = i - 1, j - 1
            elif scores[i, j] == scores[i - 1, j] - 1:
                i -= 1
            else:
                j -= 1
        if not taken[j:end].any():
            taken[j:end] = True
            found.append((float(tops[end]) / (2 * len(item)), j, end))
    if found:  # between them, alignments may remain that a better one overlapped in part
        edges = [0, *(x for _, a, b in sorted(found, key=lambda f: f[1]) for x in (a, b)), n]
        for a, b in zip(edges[::2], edges[1::2]):
            if (tops[a + 1 : b + 1] >= need).any():
                found += [(score, a + start, a + end) for score, start, end in align(item, words[a:b], least)]
    return sorted(found, key=lambda f: (-f[0], f[1]))


def copies_near_seeds(item: np.ndarray, words: np.ndarray, seeds: np.ndarray, least: float) -> list[tuple[float, int, int]]:
    """Alignments in the stretches of a passage that a copy around one of the item's seeds can reach."""
    reach = longest_copy(len(item), least)
    hits = np.flatnonzero(np.isin(window_hashes(words.view(np.uint64), GRAM), seeds.view(np.uint64)))
    found = []
    for group in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * reach + GRAM) + 1) if len(hits) else ():
        begin = max(0, int(group[0]) - reach)
        found += [(score, begin + start, begin + end) for score, start, end in align(item, words[begin : int(group[-1]) + GRAM + reach], least)]
    return found


def _align(batches: Iterable[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, found = [], []
        for k, (item, words, seeds, start) in enumerate(zip(*(batch.column(c) for c in ("item_words", "words", "seeds", "start")))):
            for score, begin, end in copies_near_seeds(*(x.values.to_numpy() for x in (item, words, seeds)), least):
                rows.append(k)
                found.append((score, start.as_py() + begin, start.as_py() + end))
        yield pa.RecordBatch.from_arrays(
            [
                *(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("row", "item")),
                *(pa.array([f[k] for f in found], kind) for k, kind in enumerate((pa.float64(), pa.int64(), pa.int64()))),
            ],
            ["row", "item", "score", "start_word", "end_word"],
        )


def find_leaks(docs: DataFrame, items: DataFrame, id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", least: float = 0.5) -> DataFrame:
    """``id, item_id, score, start_word, end_word`` for each copy of an item in a document.

    Words are runs of letters and digits, A-Z as a-z.  ``score`` is the
    alignment's share of a full match and at least ``least`` (0.5 or more): a third
    of the item's words may be changed, or half of it missing.  Only copies that
    are torn apart by inserted words, so that hardly two words stay together, can
    be missed.  Copies of one item in a document don't overlap.  Items that are
    null or have a single word match nothing, nor do null texts.  Repeated items
    and documents give a row each, and other columns are ignored.
    """
    spark = docs.sparkSession
    tests = items.select(F.col(item_id).alias("item"), F.col(item_text).cast("string").alias("text"))
    item_kind = dict(tests.dtypes)["item"]
    tests = materialize(tests.mapInArrow(_items, f"item {item_kind}, item_words array<long>, grams array<long>").where(F.size("grams") > 0).withColumn("copy", F.monotonically_increasing_id()), "items")
    source = docs.select(F.col(id).alias("row"), F.col(text).cast("string").alias("text"))
    grams = tests.select(F.explode("grams").alias("gram")).distinct()

    def filter_for(wanted: DataFrame):
        few = wanted.limit(FILTERED_GRAMS + 1).toPandas()["gram"].to_numpy(dtype=np.int64)
        return spark.sparkContext.broadcast(GramFilter(few.view(np.uint64))) if len(few) <= FILTERED_GRAMS else None

    counts = source.select("text").mapInArrow(partial(_counts, shared=filter_for(grams)), "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("copy").orderBy(F.coalesce("n", F.lit(0)), "gram"))
    # a changed word costs a match and a point more, three quarters of what a full match has per two words
    survive = F.greatest(F.size("grams") - GRAM * F.floor((1 - least) * 2 / 3 * F.size("item_words") + F.lit(1e-9)), F.lit(1))
    hits = F.least(survive, F.lit(HITS)).cast("int").alias("hits")
    seeds = (
        tests.select("copy", "item", "item_words", hits, (F.size("grams") - survive + hits).alias("take"), F.explode("grams").alias("gram"))
        .join(counts, "gram", "left")
        .withColumn("rank", rank)
        .where("rank <= take")
        .select("copy", "item", "item_words", "hits", "gram")
    )
    seeds = materialize(seeds, "seeds")
    longest, fewest = seeds.agg(F.max(F.size("item_words")), F.min("hits")).first()
    reach = longest_copy(longest or 0, least)
    kind = dict(source.dtypes)["row"]
    passages = source.mapInArrow(
        partial(_passages, shared=filter_for(seeds.select("gram").distinct()), reach=reach, hits_needed=fewest or 1), f"row {kind}, start long, words array<long>, grams array<long>"
    )
    passages = materialize(passages.withColumn("passage", F.monotonically_increasing_id()), "passages")
    shared = passages.select("passage", F.explode("grams").alias("gram")).join(seeds.select("copy", "gram"), "gram")
    pairs = shared.groupBy("passage", "copy").agg(F.collect_list("gram").alias("seeds"))
    both = pairs.join(passages.drop("grams"), "passage").join(seeds.select("copy", "item", "item_words", "hits").dropDuplicates(["copy"]), "copy").where("size(seeds) >= hits")
    aligned = both.select("row", "item", "start", "words", "item_words", "seeds").mapInArrow(
        partial(_align, least=least), f"row {kind}, item {item_kind}, score double, start_word long, end_word long"
    )
    return aligned.withColumnsRenamed({"row": id, "item": item_id})
