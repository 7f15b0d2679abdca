"""Jaccard similarity join of documents on word n-grams, by prefixes of token combinations.

Tokens are the hashes of a document's n-grams, and their order is that of the
hashes.  Two similar sets share most tokens of the shorter of their prefixes.
A rare token is indexed by itself.  A frequent one says little, so frequent
tokens are indexed two by two: they are dealt into small classes, and each
class gives the pairs of its tokens.  A class with a single shared token gives
none, so prefixes are longer by one token for each class.  Then every similar
pair shares an indexed token or combination; whole sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidlens.llm.similar_texts import deal_blocks, linked_components, shingle_sets
from bidlens.llm.words import in_runs, mix
from bidlens.session import materialize, materialize_only

#: A token that more prefixes hold is frequent.
RARE = 8
#: Tokens of a whole set per class of frequent tokens.
CLASS_TOKENS = 12


def size_band(n: np.ndarray, percent: int) -> np.ndarray:
    """Bands of set sizes: similar sets are in the same band or in neighbouring ones."""
    return np.floor(np.log(np.maximum(n, 1)) / np.log(100 / min(percent, 99)) + 1e-9).astype(np.int64)


def classes_in(band: np.ndarray, percent: int) -> np.ndarray:
    """Classes that frequent tokens of sets in a band are dealt into."""
    return np.maximum((100 / min(percent, 99)) ** band.astype(np.float64) / CLASS_TOKENS, 1).astype(np.int64)


def may_miss(n: np.ndarray, percent: int) -> np.ndarray:
    """Tokens of a set of ``n`` that a similar set may lack."""
    return n + (-percent * n // 100)


def _prefixes(batches: Iterable[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    salt = np.uint64(0x5851F42D4C957F2D)
    for batch in batches:
        for k, run in in_runs(batch.column(1)):
            sets = [np.sort(mix(s)) for s in shingle_sets(run, words)]
            n = np.array([len(s) for s in sets], dtype=np.int64)
            length = np.minimum(may_miss(n, percent) + 1 + classes_in(size_band(n, percent) + 1, percent), n)
            kept = [s[:p] for s, p in zip(sets, length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(k, len(sets)),
                    batch.column(2).slice(k, len(sets)),
                    pa.array(n),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                    pa.array(np.array([mix(s ^ salt).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(np.cumsum([0, *map(len, kept)], dtype=np.int32), np.concatenate(kept).view(np.int64)),
                ],
                ["id", "doc", "n", "h1", "h2", "prefix"],
            )


def _signatures(batches: Iterable[pa.RecordBatch], percent: int, most: int) -> Iterator[pa.RecordBatch]:
    """Rare tokens, in ``most`` prefixes at most, and pairs of frequent ones of one class, of each set's shared tokens."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        n = table.column("n").to_numpy()
        # a partner holds all but the missing tokens of the shorter prefix: one more than that has classes, at least
        enough = pc.list_value_length(table.column("shared")).to_numpy() > classes_in(size_band(n, percent), percent)
        table = table.filter(pa.array(enough | table.column("seeks").to_numpy())).combine_chunks()
        if not len(table):
            continue
        n = table.column("n").to_numpy()
        shared = table.column("shared").combine_chunks()
        own = np.repeat(np.arange(len(n)), np.diff(shared.offsets.to_numpy()))
        token = shared.flatten().field("v").to_numpy(zero_copy_only=False).view(np.uint64)
        rare = shared.flatten().field("freq").to_numpy(zero_copy_only=False) <= most
        owners, keys = [own[rare]], [token[rare]]
        own, token = own[~rare], token[~rare]
        band = size_band(n, percent)
        for step in (0, 1):
            at = (band + step)[own]
            # the low bits deal tokens into classes; their order is that of the whole hash
            part = (token % classes_in(at, percent).astype(np.uint64)).astype(np.int64)
            order = np.lexsort((token, part, own))
            o, p, t, b = own[order], part[order], token[order], at[order].astype(np.uint64)
            apart = 1
            while apart < len(o):
                together = (o[apart:] == o[:-apart]) & (p[apart:] == p[:-apart])
                if not together.any():
                    break
                first, second = t[:-apart][together], t[apart:][together]
                owners.append(o[apart:][together])
                keys.append(mix(mix(first + b[apart:][together]) * np.uint64(3) + second))
                apart += 1
        owner = np.concatenate(owners)
        yield pa.RecordBatch.from_arrays(
            [
                table.column("id").combine_chunks().take(pa.array(owner)),
                table.column("missing").combine_chunks().take(pa.array(owner)),
                table.column("seeks").combine_chunks().take(pa.array(owner)),
                pa.array(np.concatenate(keys).view(np.int64)),
            ],
            ["id", "missing", "seeks", "key"],
        )


def _candidates(sets: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """``leader, id``: each set beside the leader of every list it stands on."""
    tokens = sets.select("id", F.explode("prefix").alias("v"))
    repeated = tokens.groupBy("v").agg(F.count("*").alias("freq")).where("freq > 1")
    shared = tokens.join(repeated.hint("merge"), "v").groupBy("id").agg(F.collect_list(F.struct("v", "freq")).alias("shared"))
    sizes = sets.select("id", "n", F.size("prefix").alias("length")).join(firsts.select(F.col("first").alias("id")), "id")
    allowed = F.col("n") - F.ceil(F.col("n") * percent / 100)
    shared = (
        sizes.join(shared, "id")
        .withColumn("missing", F.col("length") - F.size("shared"))
        # the set whose prefix ends first finds its partner, and lacks no more tokens than similar sets may
        .withColumn("seeks", F.col("missing") <= allowed)
        .select("id", "n", F.col("missing").cast("long").alias("missing"), "seeks", "shared")
    )
    listed = materialize(shared.mapInArrow(partial(_signatures, percent=percent, most=RARE), "id long, missing long, seeks boolean, key long"), "lists")
    leaders = (
        listed.groupBy("key")
        .agg(F.min(F.struct(~F.col("seeks"), "missing", F.xxhash64("id").alias("h"), "id")).alias("first"), F.count("*").alias("c"), F.max("seeks").alias("sought"))
        .where("c > 1 and sought")
        .select("key", F.col("first.id").alias("leader"))
    )
    return listed.join(leaders, "key").select("leader", "id").distinct()


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``id, n_shingles, component_id`` for every row: the size of its set of n-grams and the smallest id linked with it.

    Two documents link if the Jaccard similarity of their sets is ``percent``
    (above 50) or more; A-Z count as a-z.  A text with fewer than ``words``
    words is one n-gram.  Texts that are null or have no word have an empty set
    and link with nothing.  Rows with equal texts link, repeated rows too, and
    different texts may share an id.  A row with a null id takes part, but
    never names a component: without any id in it, that is null.  Other
    columns are ignored, and an empty table gives no rows.
    """
    if percent <= 50:
        raise ValueError("percent must be above 50")
    spark = docs.sparkSession
    key = ["h1", "h2", "n"]

    def groups() -> DataFrame:
        # texts are compared by a key of their row, as ids may be null or repeated
        rows = docs.select(F.monotonically_increasing_id().alias("id"), F.col(text).cast("string").alias("text"), F.col(id).cast("long").alias("doc"))
        rows = materialize(rows, "rows")
        kinds = "id long, doc long, n long, h1 long, h2 long, prefix array<long>"
        sets = materialize(rows.mapInArrow(partial(_prefixes, words=words, percent=percent), kinds), "prefixes")
        # equal sets are one class; its first row stands for all
        firsts = materialize(sets.where("n > 0").groupBy(*key).agg(F.min("id").alias("first"), F.min("doc").alias("least")), "classes")
        blocks = materialize_only(spark, "blocks", lambda: deal_blocks(materialize(_candidates(sets, firsts, percent), "candidates")))
        components = linked_components(blocks, rows.select("id", "text"), words, percent)
        least = components.join(firsts.select(F.col("first").alias("node"), "least"), "node").groupBy("component").agg(F.min("least").alias("leader"))
        linked = components.join(least, "component").select(F.col("node").alias("first"), "leader")
        classes = firsts.join(linked, "first", "left").select(*key, F.coalesce("leader", "least").alias("component"))
        return sets.select("doc", *key).join(classes, key, "left").select("doc", "n", F.coalesce("component", "doc").alias("component"))

    found = materialize_only(spark, "similar", groups)
    return found.select(F.col("doc").alias(id), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
