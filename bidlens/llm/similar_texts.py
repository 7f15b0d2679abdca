"""Confirm links between similar texts among candidates, and join them to groups.

Candidates are gathered around a leader: every two texts beside one leader may
be similar.  They are compared by their whole sets of word shingles, in blocks
of at most ``BLOCK`` texts, so neither a common passage nor a large group of
copies ends in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.groups import connected_components, key_runs
from bidlens.llm.words import Words, in_runs, window_hashes
from bidlens.session import materialize

BLOCK = 256
#: Links that are handed to Spark at a time.
LINKS = 10_000


def joined_shingle_sets(run: Words, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one text after the other, and where each text's begin and the last end.

    A text with fewer words is one shingle.
    """
    hashes = run.hashes(lower=True)
    windows = window_hashes(hashes, words)
    texts = [
        windows[a : b - words + 1] if b - a >= words else window_hashes(hashes[a:b], max(b - a, 1))
        for a, b in pairwise(run.first.tolist())
    ]
    at = np.cumsum([0, *map(len, texts)])
    values = np.concatenate(texts)
    for a, b in pairwise(at.tolist()):
        values[a:b].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[at[:-1][at[:-1] < at[1:]]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[at]


def shingle_sets(run: Words, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text with fewer words is one shingle."""
    values, at = joined_shingle_sets(run, words)
    return [values[a:b] for a, b in pairwise(at.tolist())]


def _links(batches: Iterable[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links that join each block's similar texts, by exact comparison of whole shingle sets.

    The first text is compared with all; then only texts outside its component
    need comparing, since members of one component gain nothing from each other.
    """
    a_ids, b_ids = [], []
    for group in key_runs(batches, 2):
        ids, sets = group.column("id").to_numpy(), []
        for _, run in in_runs(group.column("text").combine_chunks()):
            sets += shingle_sets(run, words)
        sizes = np.array([len(s) for s in sets])
        own = np.repeat(np.arange(len(sets)), sizes)
        values, code = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(sizes)])
        root = np.arange(len(sets))
        first = int(np.argmax(ids == group.column("leader")[0].as_py()))
        for a in [first, *(k for k in range(len(sets)) if k != first)]:
            if a != first and root[a] == root[first]:
                continue
            mark = np.zeros(len(values), dtype=bool)
            mark[code[starts[a] : starts[a + 1]]] = True
            shared = np.bincount(own[mark[code]], minlength=len(sets))
            for b in np.flatnonzero(100 * shared >= percent * (sizes + sizes[a] - shared)).tolist():
                if root[b] != root[a]:
                    root[root == root[b]] = root[a]
                    a_ids.append(ids[a])
                    b_ids.append(ids[b])
        if len(a_ids) >= LINKS:
            yield pa.RecordBatch.from_arrays([pa.array(a_ids, pa.int64()), pa.array(b_ids, pa.int64())], ["a", "b"])
            a_ids, b_ids = [], []
    if a_ids:
        yield pa.RecordBatch.from_arrays([pa.array(a_ids, pa.int64()), pa.array(b_ids, pa.int64())], ["a", "b"])


def deal_blocks(rows: DataFrame) -> DataFrame:
    """Deal each leader's texts into blocks of about ``BLOCK``; the leader stands in every block."""
    blocks = rows.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.array(F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    return rows.join(blocks, "leader").select("leader", F.explode(F.when(F.col("id") == F.col("leader"), every).otherwise(own)).alias("block"), "blocks", "id")


def _visits(rows: DataFrame, components: DataFrame) -> DataFrame:
    """For leaders with several blocks: texts outside the leader's component, beside the members of every block."""
    labelled = rows.where("blocks > 1").join(components.select(F.col("node").alias("id"), "component"), "id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    main = labelled.where("id = leader").select("leader", F.col("component").alias("main")).distinct()
    labelled = labelled.join(main, "leader").where("id <> leader")
    outside = labelled.where("component <> main")
    parts = outside.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    tile = lambda block, part: (F.col(block) * F.col("parts") + F.col(part)).cast("int").alias("block")
    members = labelled.join(parts, "leader").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    visitors = (
        outside.join(parts, "leader")
        .withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
        .withColumn("to", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )
    return members.select("leader", tile("block", "part"), "id").unionByName(visitors.select("leader", tile("to", "part"), "id")).distinct()


def linked_components(rows: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``node, component``: the groups of texts with a Jaccard similarity of ``percent`` or more, directly or through others.

    ``rows`` has candidates as :func:`deal_blocks` returns them, written down;
    ``texts`` has ``id, text``.  Texts without a link are left out.
    """
    # most texts are beside no other; those that are get compared up to twice
    texts = materialize(texts.join(rows.select("id").distinct().hint("merge"), "id", "left_semi"), "candidate-texts")

    def links(of: DataFrame) -> DataFrame:
        blocks = of.select("leader", "block", "id").join(texts.hint("merge"), "id").select("leader", "block", "id", "text")
        blocks = blocks.repartition("leader", "block").sortWithinPartitions("leader", "block")
        return blocks.mapInArrow(partial(_links, words=words, percent=percent), "a long, b long")

    components = connected_components(materialize(links(rows), "links"))
    if not rows.where("blocks > 1").isEmpty():
        visits = materialize(_visits(rows, components), "visits")
        components = connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links(visits)))
    return components
