"""Language identification from known words, backing off to character n-grams.

A known word adds its log frequency in each language.  An unseen word is
scored by its longest character n-grams that training saw, from ``LONGEST``
letters down to one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST = 4
#: Distinct words whose scores a worker remembers.
REMEMBERED = 400_000
_WORD = regex.compile(r"\p{L}+")


def _piece(word: Column, n: int) -> Callable[[Column], Column]:
    return lambda start: F.substring(word, start, F.lit(n))


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 1000) -> dict:
    """Log frequencies of words and n-grams per language.

    The model is fitted on a sample of about ``per_language`` whole texts of
    each language (all, if there are fewer), chosen by a hash of the text; this
    bounds what reaches the driver.
    """
    rows = labelled.select(F.col(text).cast("string").alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("texts"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) * F.col("texts") < per_language * 1_000_000
    words = (
        rows.join(F.broadcast(sizes), "lang")
        .where(chance)
        .select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("part"))
        .groupBy("lang", "part")
        .agg(F.count("*").alias("n"))
    )
    marked, grams = F.concat(F.lit("^"), "part", F.lit("$")), []
    for n in range(1, LONGEST + 1):
        pieces = F.transform(F.sequence(F.lit(1), F.length(marked) - n + 1), _piece(marked, n))
        grams.append(words.where(F.length(marked) >= n).select("lang", F.lit(n).alias("size"), F.explode(pieces).alias("part"), "n"))
    parts = words.where("n > 1").select("lang", F.lit(0).alias("size"), "part", "n")
    for of_size in grams:
        parts = parts.unionByName(of_size)
    counts = parts.groupBy("lang", "size", "part").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    tables = []
    for size in range(LONGEST + 1):
        one = counts[counts["size"] == size]
        keys, at = np.unique(one["part"].to_numpy(dtype=object).astype(str), return_inverse=True)
        seen = np.full((len(keys), len(langs)), 0.5)
        seen[at, np.searchsorted(langs, one["lang"].to_numpy(dtype=object).astype(str))] += one["n"].to_numpy()
        tables.append(dict(zip(keys.tolist(), np.log(seen / seen.sum(axis=0)).astype(np.float32))))
    return {"langs": langs, "tables": tables}


class WordScores(dict):
    """Row of a word in a growing table of scores per language."""

    def __init__(self, model: dict):
        super().__init__()
        self.langs, self.tables = model["langs"], model["tables"]
        self.scores = np.zeros((1024, len(self.langs)), dtype=np.float32)

    def score(self, word: str) -> np.ndarray:
        if word in self.tables[0]:
            return self.tables[0][word]
        marked = f"^{word}$"
        for n in range(min(LONGEST, len(marked)), 0, -1):
            found = [s for i in range(len(marked) - n + 1) if (s := self.tables[n].get(marked[i : i + n])) is not None]
            if found and (n > 1 or len(found) > 2):
                return np.mean(found, axis=0)
        return np.zeros(len(self.langs), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        self.scores[row] = self.score(word)
        self[word] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        words = _WORD.findall(text.lower()) if text else []
        if not words or not self.langs:
            return "und", 0.0
        if len(self) > REMEMBERED:
            self.clear()
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        total = self.scores[rows].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.langs[best], float(1 / np.exp(total - total[best]).sum())


@lru_cache(2)
def _scores(shared) -> WordScores:
    return WordScores(shared.value)


def _predict(batches: Iterable[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    scores = _scores(shared)
    for batch in batches:
        found = [scores.predict(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["row", "lang_pred", "score"])


def predict_languages(docs: DataFrame, model: dict, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, lang_pred, score`` for every row, from its whole text only.

    Null texts and texts without a letter are ``und`` with score 0; ties go to
    the first language in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(F.col(id).alias("row"), F.col(text).cast("string").alias("text"))
    kind = dict(source.dtypes)["row"]
    return source.mapInArrow(partial(_predict, shared=shared), f"row {kind}, lang_pred string, score double").withColumnRenamed("row", id)
