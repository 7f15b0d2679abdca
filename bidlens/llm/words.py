"""Words of whole texts as NumPy arrays, straight from Arrow's buffers.

A word is a run of characters other than space and the ASCII controls 9 to 13.
Each word gets a 64-bit hash: a polynomial over its bytes modulo 2**64, taken
from running sums, so the work per byte is a few vector operations and no
Python string is made.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the memory for running sums whatever a text's length.
BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII character but letters and digits separates words: for matching that ignores punctuation.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
_CODES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, BLOCK_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), BLOCK_BYTES + 1)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a one-to-one function)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hash of each span of ``data``; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        begin = starts[i]
        j = max(int(np.searchsorted(ends, begin + BLOCK_BYTES, side="right")), i + 1)
        end = ends[j - 1]
        if end - begin > BLOCK_BYTES:  # one word longer than a block: fold it block by block
            h = 0
            for at in range(int(begin), int(end), BLOCK_BYTES):
                part = codes[data[at : min(at + BLOCK_BYTES, int(end))]]
                h = (h * int(_UP[-1]) + int((part * _UP[: len(part)]).sum(dtype=np.uint64))) % 2**64
            out[i] = h
        else:
            sums = np.zeros(end - begin + 1, dtype=np.uint64)
            np.cumsum(codes[data[begin:end]] * _UP[: end - begin], out=sums[1:])
            s, e = starts[i:j] - begin, ends[i:j] - begin
            out[i:j] = (sums[e] - sums[s]) * _DOWN[s]
        i = j
    return mix(out + (ends - starts).astype(np.uint64) * np.uint64(_WORD_BASE))


class Words:
    """The words of a run of texts.

    ``starts``/``ends`` are byte positions in ``data``; the words of text ``k``
    are numbers ``first[k]`` to ``first[k + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = _SPACE):
        begin, end = int(offsets[0]), int(offsets[-1])
        self.data = data[begin:end]
        offsets = offsets - begin
        solid = ~separators[self.data]
        opens, closes = solid.copy(), solid.copy()
        opens[1:] &= ~solid[:-1]
        closes[:-1] &= ~solid[1:]
        inner = offsets[(offsets > 0) & (offsets < len(solid))]
        opens[inner] = solid[inner]
        closes[inner - 1] = solid[inner - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.first) - 1

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; with ``lower``, A-Z count as a-z."""
        return _hash_spans(self.data, self.starts, self.ends, _LOWER_CODES if lower else _CODES)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), at


def in_runs(column: pa.Array, separators: np.ndarray = _SPACE, run_bytes: int = 4 << 20) -> Iterator[tuple[int, Words]]:
    """The words of a column's texts, a few megabytes of whole texts at a time, with each run's first row."""
    if not len(column):
        return
    data, at = text_buffers(column)
    k = 0
    while k < len(column):
        j = min(max(int(np.searchsorted(at, at[k] + run_bytes, side="right")) - 1, k + 1), len(column))
        yield k, Words(data, at[k : j + 1], separators)
        k = j


def window_hashes(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of each window of ``n`` consecutive word hashes (empty if there are fewer words)."""
    if len(h) < n:
        return np.zeros(0, dtype=np.uint64)
    # doubling: a window of 2m words is two windows of m words side by side
    out, size, done, total = None, 1, 0, h
    m = len(h) - n + 1
    while True:
        if n & size:
            part = total[done : done + m]
            out = part.copy() if out is None else mix(out * np.uint64(_WORD_BASE) + part)
            done += size
        if done == n:
            return out
        total = mix(total[: len(total) - size] * np.uint64(_BASE) + total[size:])
        size *= 2
