"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a piece there is exactly one token that a valid encoding of
that prefix can end with.  Storing that last token per prefix gives the
encoding by walking back, lets bytes be appended at the cost of the new bytes
alone, and lets an edit re-encode only from the edited byte on.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.llm.word_ids import WordIds

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct pieces whose ids a worker remembers, and the longest of them in characters.
REMEMBERED = 100_000
REMEMBERED_LENGTH = 64
#: Texts that are decoded at a time.
DECODED_ROWS = 256
#: Above every rank: no merge.
_NEVER = 1 << 60


def parse_ranks(lines: Iterable[str]) -> dict[bytes, int]:
    """Token bytes -> rank from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines))}


class PrefixEncoder:
    """Encode pieces by the last token of each of their prefixes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.matches = ahocorasick.Automaton()  # finds the tokens that end at each byte, the longest first
        for token, rank in ranks.items():
            self.matches.add_word(token.decode("latin-1"), (rank, len(token)))
        self.matches.make_automaton()
        self.follows = lru_cache(1 << 19)(self._follows)
        self.whole = lru_cache(1 << 16)(lambda rank: len(self._merge(self.tokens[rank])) == 1)
        self.ends = lru_cache(1 << 15)(lambda rank: self._chain(rank, -1))
        self.starts = lru_cache(1 << 15)(lambda rank: self._chain(rank, 0))

    def _merge(self, piece: bytes, least: int = 1) -> list[bytes]:
        """Merge a short piece's lowest-ranked neighbours first, down to ``least`` parts at most."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > least:
            rank, i = min((self.ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _chain(self, rank: int, side: int) -> list[tuple[int, bytes]]:
        """The parts that stand at one end of a token while it is merged, from its last byte there to all of it."""
        token = self.tokens[rank]
        chain = [(rank, token)]
        while len(token) > 1:
            token = self._merge(token, 2)[side]
            chain.append((self.ranks[token], token))
        return chain[::-1]

    def _follows(self, left: int, right: int) -> bool:
        """Whether two tokens stay apart: no merge across their border comes before the merges on either side of it."""
        ends, starts, i, j = self.ends(left), self.starts(right), 0, 0
        while True:
            across = self.ranks.get(ends[i][1] + starts[j][1], _NEVER)
            grow_left = ends[i + 1][0] if i + 1 < len(ends) else _NEVER
            grow_right = starts[j + 1][0] if j + 1 < len(starts) else _NEVER
            if across < grow_left and across <= grow_right:
                return False
            if grow_left == grow_right == _NEVER:
                return True
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def extend(self, piece: bytes, last: list[int]) -> list[int]:
        """Fill in the last token of each prefix beyond those in ``last`` (one entry per byte)."""
        begin = max(0, len(last) + 1 - self.longest)
        for end, (rank, length) in self.matches.iter(piece.decode("latin-1"), begin):
            if end == len(last) and (length > end or self.follows(last[end - length], rank)) and self.whole(rank):
                last.append(rank)
        return last

    def edit(self, old: bytes, last: list[int], new: bytes) -> list[int]:
        """Last tokens of ``new``, reusing those of ``old`` up to the first byte that differs."""
        same = next((i for i, (a, b) in enumerate(zip(old, new)) if a != b), min(len(old), len(new)))
        return self.extend(new, last[:same])

    def encode(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        last, at, out = self.extend(piece, []), len(piece), []
        while at:
            out.append(last[at - 1])
            at -= len(self.tokens[last[at - 1]])
        return out[::-1]


class TextEncoder(WordIds):
    """Splits texts by the pattern of the rank files and encodes each distinct piece by its prefixes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pieces, self.encoder, self.memory = regex.compile(PATTERN), PrefixEncoder(ranks), {}
        self.spaced = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self.spaced[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def direct(self, text: str) -> np.ndarray:
        pieces, memory = self.pieces.findall(text), self.memory
        if len(memory) > REMEMBERED:
            memory.clear()
        out = []
        for piece in pieces:
            ids = memory.get(piece)
            if ids is None:
                ids = self.encoder.encode(piece.encode())
                if len(piece) <= REMEMBERED_LENGTH:
                    memory[piece] = ids
            out.append(ids)
        return np.fromiter(chain.from_iterable(out), dtype=np.uint32)


class TokenBytes:
    """Bytes of token ids, looked up for whole arrays."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = tokens

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(1)
def _encoder(shared) -> TextEncoder:
    return TextEncoder(shared.value)


@lru_cache(1)
def _decoder(shared) -> TokenBytes:
    return TokenBytes(shared.value)


def _encode(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(shared)
    for batch in batches:
        for k, ids, at in encoder.encode_runs(batch.column(1)):
            codes = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer((4 * at).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, len(codes)), codes], ["row", "ids"])


def _digest(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    coder = _decoder(shared)
    parts = (batch.slice(k, DECODED_ROWS) for batch in batches for k in range(0, batch.num_rows, DECODED_ROWS))
    for batch in parts:  # a few texts at a time, as ids and bytes take several times their space
        ids = batch.column(1).to_pylist()
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), batch.column(1), pa.array([coder.decode(x) for x in ids], pa.binary())], ["row", "n_tokens", "ids", "decoded"])


def shared_ranks(spark: SparkSession, path: str):
    """The ranks in a file that Spark can read, broadcast to the workers (a vocabulary's size bounds them)."""
    return spark.sparkContext.broadcast(parse_ranks(row.value for row in spark.read.text(path).collect()))


def encode_texts(docs: DataFrame, ranks, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, ids``: token ids of each whole text as little-endian unsigned 32-bit integers; null counts as empty."""
    source = docs.select(F.col(id).alias("row"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(partial(_encode, shared=ranks), f"row {dict(source.dtypes)['row']}, ids binary").withColumnRenamed("row", id)


def decode_ids(encoded: DataFrame, ranks, id: str = "doc_id") -> DataFrame:
    """``id, n_tokens, ids, decoded``: the bytes that the ids stand for."""
    source = encoded.select(F.col(id).alias("row"), "ids")
    kind = dict(source.dtypes)["row"]
    return source.mapInArrow(partial(_digest, shared=ranks), f"row {kind}, n_tokens long, ids binary, decoded binary").withColumnRenamed("row", id)
