"""Token ids of many texts at once: each distinct word of a run of texts is encoded once.

Byte-level vocabularies split a text before every single space, so a word and
the space before it have the same ids wherever they stand.  Arrow finds the
distinct words, the encoder sees the new ones joined in one text, and NumPy puts
the ids back in the order of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from bidlens.llm.words import text_buffers

#: Bytes of text in one run (or one longer text); bounds the memory for its words and ids.
RUN_BYTES = 4 << 20
#: Distinct words that are encoded in one call.
JOINED_WORDS = 2_000
#: Bytes of words and their ids that a worker remembers from one run to the next.
REMEMBERED_BYTES = 32 << 20
#: Unicode white space.
WHITE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


class WordIds:
    """Encodes columns of texts; a subclass says how one text is encoded.

    ``spaced`` tells which ids stand for bytes that begin with a space.
    """

    spaced: np.ndarray
    #: Words encoded before, and their ids one after another with how many each has.
    words: pa.Array = pa.array([], pa.string())
    ids: tuple[np.ndarray, np.ndarray] = (np.zeros(0, dtype=np.uint32), np.zeros(0, dtype=np.int64))

    def direct(self, text: str) -> np.ndarray:
        """Ids of one whole text."""
        raise NotImplementedError

    def _after_spaces(self, words: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of the words, each with a space before it, and how many each has; no word is empty or ends in white space."""
        out = []
        for k in range(0, len(words), JOINED_WORDS):
            part = words[k : k + JOINED_WORDS]
            ids = self.direct(f" {' '.join(part)}")
            at = np.flatnonzero(self.spaced[ids])
            # a vocabulary that marks spaces in another way gets its words one by one
            out.append((ids, np.diff(at, append=len(ids))) if len(at) == len(part) else _joined([self.direct(f" {word}") for word in part]))
        return out

    def _remembered(self, words: pa.Array) -> np.ndarray:
        """Places of distinct words among those encoded so far, which the new ones join."""
        if self.words.nbytes + self.ids[0].nbytes + self.ids[1].nbytes > REMEMBERED_BYTES:
            self.words, self.ids = WordIds.words, WordIds.ids
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        if len(new):
            parts = [self.ids, *self._after_spaces(new.to_pylist())]
            self.ids = tuple(np.concatenate(column) for column in zip(*parts))
            self.words = pa.concat_arrays([self.words, new])
        at = at.to_numpy(zero_copy_only=False)
        missing = np.isnan(at) if at.dtype.kind == "f" else np.zeros(len(at), dtype=bool)
        places = np.where(missing, 0, at).astype(np.int64)
        places[missing] = np.arange(len(self.words) - len(new), len(self.words))
        return places

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the ``len(texts) + 1`` positions where texts begin and end."""
        n, body = len(texts), pc.utf8_rtrim(texts, characters=WHITE)
        # where a space continues other white space, words can't be told apart: such a text is encoded as one
        whole = pc.match_substring_regex(body, f"^ |[{WHITE}] ")
        words = pc.split_pattern(pc.if_else(whole, "", body), " ")
        flat, first = words.flatten(), words.offsets.to_numpy().astype(np.int64)
        inner = np.ones(len(flat), dtype=bool)
        inner[first[:-1]] = False
        distinct = flat.filter(pa.array(inner)).dictionary_encode()
        heads = pc.if_else(whole, texts, flat.take(pa.array(first[:-1]))).to_pylist()
        tails = [""] * n
        for i in np.flatnonzero(pc.and_(pc.invert(whole), pc.not_equal(texts, body)).to_numpy(zero_copy_only=False)).tolist():
            tails[i] = texts[i].as_py()[len(body[i].as_py()) :]
        ends = {tail: self.direct(tail) for tail in set(tails)}
        places = self._remembered(distinct.dictionary)
        parts = [self.ids, _joined([self.direct(head) for head in heads]), _joined([ends[tail] for tail in tails])]
        ids, counts = (np.concatenate(column) for column in zip(*parts))
        # each text is its head, its words and its tail, as numbers of parts
        each, known = np.arange(n), len(self.words)
        part = np.empty(len(flat) + n, dtype=np.int64)
        part[(np.arange(len(flat)) + np.repeat(each, np.diff(first)))[inner]] = places[distinct.indices.to_numpy()]
        part[first[:-1] + each], part[first[1:] + each] = known + each, known + n + each
        size, begin = counts[part], (np.cumsum(counts) - counts)[part]
        stop = np.cumsum(size)
        out = ids[np.repeat(begin - stop + size, size) + np.arange(stop[-1] if len(stop) else 0)]
        return out, np.concatenate([[0], stop])[first + np.arange(n + 1)]

    def encode_runs(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The first row, ids and positions of each run of a column's texts; null counts as empty."""
        column, k = pc.fill_null(column, ""), 0
        at = text_buffers(column)[1]
        while k < len(column):
            j = max(int(np.searchsorted(at, at[k] + RUN_BYTES, side="right")) - 1, k + 1)
            yield k, *self.encode(column.slice(k, j - k))
            k = min(j, len(column))


def _joined(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.zeros(0, dtype=np.uint32), *parts]), np.array([len(x) for x in parts], dtype=np.int64)
