"""The similarity join against a comparison of all pairs, on invented texts with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from bidlens.llm import jaccard_join, similar_texts
from bidlens.session import share_package

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, n long, component string, id string"


def smallest_linked(texts: list[tuple[int | None, str | None]], words: int, percent: int) -> Counter:
    sets = []
    for _, text in texts:
        found = WORD.findall((text or "").lower())
        sets.append({tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((texts[k][0] for k in range(len(texts)) if group[k] == g and texts[k][0] is not None), default=None) for g in group}
    return Counter((doc, len(s), least[g]) for (doc, _), s, g in zip(texts, sets, group))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Made-up texts of 1 to 400 words: copies edited again and again, a passage that many share, and odd ones."""
    pick = random.Random(8)
    word = lambda: "".join(pick.choices("abcdefgh", k=3))
    passage = [word() for _ in range(30)]
    docs = [[word() for _ in range(pick.choice([1, 4, 5, 6, 12, 60, 400]))] for _ in range(30)]
    docs += [[word() for _ in range(40)] + passage for _ in range(15)]
    for _ in range(150):
        copy = list(pick.choice(docs))
        for _ in range(pick.randrange(1 + len(copy) // 40 + 1)):
            at = pick.randrange(len(copy) + 1)
            copy[at : at + pick.randrange(2)] = [word()] * pick.randrange(2) or copy[at : at + 1]
        docs.append(copy or ["empty"])
    out = [(k, " ".join(doc)) for k, doc in enumerate(docs)]
    pick.shuffle(out)
    return out + [out[0], (7, out[5][1]), (None, out[9][1]), (None, "alone here"), (500, None), (501, ""), (502, " \n\t"), (503, "One two"), (504, "one TWO")]


@pytest.mark.parametrize(("words", "percent", "rare"), [(5, 80, 8), (2, 80, 1), (1, 60, 2), (2, 100, 1)])
def test_components_match_all_pairs(spark, texts, monkeypatch, words, percent, rare):
    share_package(spark)
    monkeypatch.setattr(jaccard_join, "RARE", rare)
    monkeypatch.setattr(similar_texts, "BLOCK", 16)
    docs = spark.createDataFrame([(k, text, 1, "clash", "x") for k, text in texts], SCHEMA).repartition(3)
    found = jaccard_join.similar_documents(docs, words=words, percent=percent).collect()
    assert Counter(map(tuple, found)) == smallest_linked(texts, words, percent)


def test_frequent_tokens_are_indexed_by_pairs_that_similar_sets_share():
    import numpy as np
    import pyarrow as pa

    pick, kind = np.random.default_rng(2), pa.list_(pa.struct([("v", pa.int64()), ("freq", pa.int64())]))
    for n in (5, 9, 30, 200, 1000):
        may = int(jaccard_join.may_miss(np.array([n]), 80)[0])
        for _ in range(20):
            base = np.sort(pick.integers(0, 2**62, n))
            other = np.sort(np.delete(base, pick.choice(n, may, replace=False)))
            rows = []
            for k, tokens in enumerate((base, other)):
                size = np.array([len(tokens)])
                p = int(jaccard_join.may_miss(size, 80)[0] + 1 + jaccard_join.classes_in(jaccard_join.size_band(size, 80) + 1, 80)[0])
                rows.append({"id": k, "n": len(tokens), "missing": 0, "seeks": True, "shared": [{"v": int(v), "freq": 1000} for v in tokens[:p]]})
            schema = pa.schema([("id", pa.int64()), ("n", pa.int64()), ("missing", pa.int64()), ("seeks", pa.bool_()), ("shared", kind)])
            (batch,) = jaccard_join._signatures([pa.RecordBatch.from_pylist(rows, schema)], 80, 8)
            keys = [{r["key"] for r in batch.to_pylist() if r["id"] == k} for k in (0, 1)]
            assert keys[0] & keys[1]


def test_empty_table_and_low_threshold(spark):
    share_package(spark)
    empty = spark.createDataFrame([], SCHEMA)
    assert jaccard_join.similar_documents(empty).collect() == []
    with pytest.raises(ValueError):
        jaccard_join.similar_documents(empty, percent=50)
