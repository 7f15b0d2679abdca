"""Token ids in directly addressable codes.

An id is cut into 8-bit chunks, lowest first.  Level ``k`` holds chunk ``k`` of
every id that has one, a bitmap that says which ids go on to the next level,
and a directory of running counts over that bitmap.  The position of an id's
next chunk is the number of set bits before it, so any token is read with one
look per level and no block is decoded.

Files are Parquet: each row is a segment of whole documents with its ids as one
binary code, in ascending order of document id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bidlens.llm.word_ids import WordIds

SEGMENT_TOKENS = 1 << 20
#: Bits of a bitmap that one directory entry covers.
DIRECTORY_BITS = 512
#: How byte-level vocabularies write a space.
BYTE_SPACE = "\u0120"


def pack(ids: np.ndarray) -> bytes:
    """The code of an array of unsigned 32-bit ids: length, number of levels, then each level's parts."""
    ids, levels = ids.astype(np.uint32), []
    while True:
        more = ids >= 256
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), DIRECTORY_BITS)) if len(more) else np.zeros(0)
        before = np.concatenate([[0], np.cumsum(counts)[:-1]]) if len(counts) else counts
        levels.append((np.uint32(len(ids)), (ids & 255).astype(np.uint8), bits, before.astype("<u4")))
        if not more.any():
            break
        ids = ids[more] >> 8
    head = np.array([len(levels), *(level[0] for level in levels)], dtype="<u4")
    return head.tobytes() + b"".join(part.tobytes() for level in levels for part in level[1:])


class PackedIds:
    """Random access to the ids of one code."""

    def __init__(self, code: bytes):
        n = int(np.frombuffer(code, "<u4", 1)[0])
        at, self.levels = 4 * (n + 1), []
        for size in np.frombuffer(code, "<u4", n, 4).tolist():
            parts = []
            for kind, count in (("u1", size), ("u1", -(-size // 8)), ("<u4", -(-size // DIRECTORY_BITS))):
                parts.append(np.frombuffer(code, kind, count, at))
                at += parts[-1].nbytes
            self.levels.append(parts)

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        value = 0
        for k, (chunks, bits, before) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * k)
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // DIRECTORY_BITS
            word = bits[block * DIRECTORY_BITS // 8 : (i >> 3) + 1]
            i = int(before[block]) + int(np.unpackbits(word, bitorder="little")[: i - block * DIRECTORY_BITS].sum())
        return value

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop``; each level's part is contiguous too."""
        out, to = np.zeros(stop - start, dtype="<u4"), np.arange(stop - start)
        for k, (chunks, bits, before) in enumerate(self.levels):
            out[to] |= chunks[start:stop].astype(np.uint32) << (8 * k)
            more = np.unpackbits(bits[start >> 3 : -(-stop // 8)], bitorder="little")[start & 7 :][: stop - start].astype(bool)
            if not more.any():
                break
            block = start // DIRECTORY_BITS
            head = np.unpackbits(bits[block * DIRECTORY_BITS // 8 : (start >> 3) + 1], bitorder="little")
            start = int(before[block]) + int(head[: start - block * DIRECTORY_BITS].sum())
            stop, to = start + int(more.sum()), to[more]
        return out


class FileTokenizer(WordIds):
    """A tokenizer file's ids, with the strings of special tokens read as ordinary text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(BYTE_SPACE)]] = True

    def direct(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)


@lru_cache(2)
def _tokenizer(shared) -> FileTokenizer:
    return FileTokenizer(shared.value)


def _segments(batches: Iterable[pa.RecordBatch], shared, end: int) -> Iterator[pa.RecordBatch]:
    tokenizer, part, before, size = _tokenizer(shared), TaskContext.get().partitionId(), 0, 0
    rows, lengths, codes, last = [], [], [], np.array([end], dtype=np.uint32)

    def segment() -> pa.RecordBatch:
        docs = pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), pa.concat_arrays(rows))
        counts = pa.array([lengths], pa.list_(pa.int64()))
        code = pack(np.concatenate(codes))
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([size], pa.int64()), docs, counts, pa.array([code], pa.binary())], ["part", "before", "n", "docs", "lengths", "code"])

    for batch in batches:
        for k, ids, at in tokenizer.encode_runs(batch.column(1)):
            for i, (a, b) in enumerate(zip(at.tolist(), at[1:].tolist()), k):
                codes += [ids[a:b], last]
                rows.append(batch.column(0).slice(i, 1))
                lengths.append(b - a + 1)
                size += lengths[-1]
                if size >= SEGMENT_TOKENS:
                    yield segment()
                    before, size, rows, lengths, codes = before + size, 0, [], [], []
    if rows:
        yield segment()


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id: str = "doc_id", text: str = "text", end: int = 0) -> None:
    """Encode whole texts with a tokenizer file and write their ids, each text closed by ``end``, to a new folder.

    Null counts as empty.  Documents stand in ascending order of id, null ids
    first; repeated ids keep a row each.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(spark.read.text(tokenizer, wholetext=True).first().value)
    source = docs.select(F.col(id).alias("row"), F.col(text).cast("string").alias("text"))
    kind = dict(source.dtypes)["row"]
    ordered = source.repartitionByRange("row").sortWithinPartitions("row")
    schema = f"part int, before long, n long, docs array<{kind}>, lengths array<long>, code binary"
    ordered.mapInArrow(partial(_segments, shared=shared, end=end), schema).write.parquet(path)


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(len(batch)):
            rows, lengths = batch.column(1)[k].values, batch.column(2)[k].values.to_numpy()
            ids, stops = PackedIds(batch.column(3)[k].as_py()), np.cumsum(lengths)
            starts = stops - lengths
            parts = [ids.slice(a, b).tobytes() for a, b in zip(starts.tolist(), stops.tolist())]
            yield pa.RecordBatch.from_arrays(
                [rows, pa.array(starts + batch.column(0)[k].as_py()), pa.array(lengths), pa.array([zlib.crc32(x) for x in parts], pa.int64()), pa.array(parts, pa.binary())],
                ["row", "start", "n_tokens", "ids_crc32", "ids"],
            )


def read_token_files(spark: SparkSession, path: str, id: str = "doc_id") -> DataFrame:
    """``id, start, n_tokens, ids_crc32, ids`` of every document in the files; ``start`` counts the ids of all before it."""
    files = spark.read.parquet(path)
    kind = dict(files.dtypes)["docs"].removeprefix("array<").removesuffix(">")
    # one total per file partition: their number is that of the tasks that wrote them
    total, offsets = 0, []
    for part, n in files.groupBy("part").agg(F.sum("n")).orderBy("part").collect():
        offsets.append((part, total))
        total += n
    parts = F.broadcast(spark.createDataFrame(offsets, "part int, offset long"))
    rows = files.join(parts, "part").select((F.col("before") + F.col("offset")).alias("start"), "docs", "lengths", "code")
    return rows.mapInArrow(_documents, f"row {kind}, start long, n_tokens long, ids_crc32 long, ids binary").withColumnRenamed("row", id)
