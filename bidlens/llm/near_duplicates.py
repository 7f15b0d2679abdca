"""Near-duplicate documents by bottom-k sketches and exact Jaccard similarity.

One hash function serves everything.  A document's sketch is the ``SKETCH``
smallest hashes of its word shingles.  Documents are compared if they share one
of the rarest sketch values that any similar pair must share (a prefix filter),
so passages that occur everywhere never form a list.  The documents on one
list and of similar size are gathered around the list's least edited document,
in blocks; estimates on the union of two sketches thin the blocks out, and full
shingle sets confirm every link.  Texts with equal sets are one class, however
many copies there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bidlens.llm.groups import whole_runs
from bidlens.llm.similar_texts import deal_blocks, joined_shingle_sets, linked_components
from bidlens.llm.words import in_runs, mix
from bidlens.session import materialize, materialize_only

SKETCH = 48
#: Chance that a pair exactly at the threshold shares fewer sketch values than the filter asks for.
MISS = 1e-6


def least_shared(k: int, percent: int) -> int:
    """Values that two full sketches of ``k`` share at least, but for a chance of ``MISS``."""
    p, total, t = percent / 100, 0.0, 0
    while (total := total + comb(k, t) * p**t * (1 - p) ** (k - t)) <= MISS:
        t += 1
    return t


def _sums(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """Sum of each text's hashes modulo 2**64, as signed integers."""
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
    return pa.array((sums[at[1:]] - sums[at[:-1]]).view(np.int64))


def _sketch(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    salt = np.uint64(0xA24BAED4963EE407)
    for batch in batches:
        for k, run in in_runs(batch.column(1)):
            values, at = joined_shingle_sets(run, words)
            n = np.diff(at)
            kept = values[np.arange(len(values)) - np.repeat(at[:-1], n) < SKETCH]
            ends = np.cumsum([0, *np.minimum(n, SKETCH)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(k, len(run)),
                    batch.column(2).slice(k, len(run)),
                    pa.array(n, pa.int64()),
                    _sums(mix(values), at),
                    _sums(mix(values ^ salt), at),
                    pa.ListArray.from_arrays(ends, kept.view(np.int64)),
                ],
                ["id", "doc", "n", "h1", "h2", "sketch"],
            )


def _has_partner(sketches: np.ndarray, lengths: np.ndarray, percent: int, enough: int) -> np.ndarray:
    """Which of a block's sketches, joined to one array, have another whose similarity, estimated on the union of both, may suffice."""
    texts = len(lengths)
    values, code = np.unique(sketches, return_inverse=True)
    has = np.zeros((texts, len(values)), dtype=bool)
    has[np.repeat(np.arange(texts), lengths), code] = True
    found = np.zeros(texts, dtype=bool)
    for a in range(texts - 1):
        if found.all():
            break
        others = has[a + 1 :]
        seen = np.cumsum(others | has[a], axis=1)
        shared = (others & has[a] & (seen <= SKETCH)).sum(axis=1)
        size = seen[:, -1]
        near = np.where(size < SKETCH, 100 * shared >= percent * size, shared >= enough)
        found[a + 1 :] |= near
        found[a] |= near.any()
    return found


def _plausible(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Rows of single blocks with a plausible partner in them, and all rows of leaders with several blocks."""
    enough = least_shared(SKETCH, percent)
    for table, starts in whole_runs(batches, 2):
        column = table.column("sketch").combine_chunks()
        at = column.offsets.to_numpy() - column.offsets[0].as_py()
        values, lengths = column.flatten().to_numpy().view(np.uint64), np.diff(at)
        keep = table.column("blocks").to_numpy() > 1
        for a, b in pairwise(starts):
            if not keep[a]:
                keep[a:b] = _has_partner(values[at[a] : at[b]], lengths[a:b], percent, enough)
        if keep.any():
            yield from table.select(["leader", "block", "blocks", "id"]).filter(pa.array(keep)).combine_chunks().to_batches()


def _candidate_rows(classes: DataFrame, percent: int) -> DataFrame:
    """``leader, id``: each text beside the least edited text of every list it stands on."""
    entries = classes.select("id", "n", F.explode("sketch").alias("v"))
    repeated = entries.groupBy("v").agg(F.count("*").alias("freq")).where("freq > 1")
    size = F.least(F.col("n"), F.lit(SKETCH))
    exact = F.ceil(F.col("n") * percent / 100)
    need = F.when(F.col("n") * 100 <= SKETCH * percent, exact).otherwise(F.least(exact, F.lit(least_shared(SKETCH, percent))))
    of_text = Window.partitionBy("id")
    lists = (
        entries.join(repeated.hint("merge"), "v")
        .withColumn("place", F.row_number().over(of_text.orderBy("freq", "v")))
        .withColumn("own", size - F.count("*").over(of_text))
        .where(F.col("place") <= size - need + 1 - F.col("own"))
        # sizes of similar sets fall in one band or in neighbouring ones, so each text stands on the lists of two bands
        .withColumn("band", F.floor(F.log("n") / log(100 / min(percent, 99)) + F.lit(1e-9)))
        .select("id", "own", F.explode(F.array("band", F.col("band") + 1)).alias("band"), "v")
        .select("id", "own", F.xxhash64("v", "band").alias("v"))
    )
    lists = materialize(lists, "lists")
    leaders = (
        lists.groupBy("v")
        .agg(F.min(F.struct("own", F.xxhash64("id").alias("h"), "id")).alias("first"), F.count("*").alias("c"))
        .where("c > 1")
        .select("v", F.col("first.id").alias("leader"))
    )
    return lists.join(leaders, "v").select("leader", "id").distinct()


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more, directly or through others.

    Returns one row per input row: the id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id of its group) and ``kept`` (whether the
    document is that one).  Texts that are null or have no word have an empty
    set and stand alone; a text with fewer than ``words`` words counts as one
    shingle.  Repeated rows give repeated result rows with the same group.  A
    row with a null id is grouped like any other but never leads a group; the
    component of a group without any id is null.  Different texts may share an
    id.  Other columns are ignored.
    """

    def groups_of_rows() -> DataFrame:
        # texts are compared by a key of their row, as ids may be null or repeated
        source = docs.select(F.monotonically_increasing_id().alias("id"), F.col(text).cast("string").alias("text"), F.col(id).cast("long").alias("doc"))
        source = materialize(source, "rows")
        sketches = materialize(
            source.mapInArrow(partial(_sketch, words=words), "id long, doc long, n long, h1 long, h2 long, sketch array<long>"), "sketches"
        )
        key = ["h1", "h2", "n"]
        firsts = sketches.where("n > 0").groupBy(*key).agg(F.min("id").alias("first"), F.min("doc").alias("doc"))
        classes = materialize(sketches.drop("doc").join(firsts.hint("merge"), key).where("id = first").select("id", "n", "sketch"), "classes")
        candidates = materialize(_candidate_rows(classes, percent), "candidates")
        rows = deal_blocks(candidates).join(classes.select("id", "sketch").hint("merge"), "id")
        rows = rows.select("leader", "block", "blocks", "id", "sketch").repartition("leader", "block").sortWithinPartitions("leader", "block")
        rows = materialize(rows.mapInArrow(partial(_plausible, percent=percent), "leader long, block int, blocks int, id long"), "blocks")

        components = linked_components(rows, source.select("id", "text"), words, percent)
        leaders = components.join(firsts.select(F.col("first").alias("node"), "doc"), "node").groupBy("component").agg(F.min("doc").alias("leader"))
        leaders = components.join(leaders, "component").select(F.col("node").alias("first"), "leader")
        groups = firsts.join(leaders, "first", "left").select(*key, F.coalesce("leader", "doc").alias("component"))
        return sketches.select("doc", "n", "h1", "h2").join(groups, key, "left").select("doc", "n", F.coalesce("component", "doc").alias("component"))

    found = materialize_only(docs.sparkSession, "groups", groups_of_rows)
    return found.select(
        F.col("doc").alias(id),
        F.col("n").alias("n_shingles"),
        F.col("component").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc"), F.lit(False)).alias("kept"),
    )
