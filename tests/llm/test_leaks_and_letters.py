"""Edited benchmark copies against plain alignments, and texts without a letter."""

from __future__ import annotations

import random

import pytest

from bidlens.llm import benchmark_leaks, language
from bidlens.session import share_package


def best_share(item: list[str], words: list[str]) -> float:
    """Best local alignment as a share of a full match, cell by cell."""
    before, best = [0] * (len(words) + 1), 0
    for a in item:
        row = [0]
        for j, b in enumerate(words, 1):
            row.append(max(0, before[j - 1] + (2 if a == b else -1), before[j] - 1, row[-1] - 1))
        before, best = row, max(best, *row)
    return best / (2 * len(item))


@pytest.mark.parametrize("changed", [0, 3, 6, 9, 10])
def test_every_edited_copy_from_half_a_match_up_is_found(spark, changed):
    """Made-up items of 30 words, copied with words replaced at random places."""
    share_package(spark)
    pick = random.Random(changed)
    word = lambda: "".join(pick.choices("abcdefghij", k=4))
    items = [[word() for _ in range(30)] for _ in range(40)]
    docs = []
    for item in items:
        copy = list(item)
        for at in pick.sample(range(30), changed):
            copy[at] = word()
        docs.append([word() for _ in range(50)] + copy + [word() for _ in range(50)])
    docs += [[word() for _ in range(130)] for _ in range(40)]
    tables = [spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(rows)], f"{name} long, text string") for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    found = {(r.doc_id, r.item_id): r.score for r in benchmark_leaks.find_leaks(*tables).collect()}
    expected = {(d, d): best_share(items[d], docs[d]) for d in range(40)}
    assert found == pytest.approx({pair: share for pair, share in expected.items() if share >= 0.5})
    assert len(found) == 40


def test_texts_without_a_letter_have_no_language(spark):
    share_package(spark)
    model = language.fit_languages(spark.createDataFrame([("the cat sat on the mat", "en"), ("die Katze saß auf der Matte", "de")], "text string, lang string"))
    texts = ["²", "½ ①", "12 _", "", None, "the mat²"]
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "und", 4: "und", 5: "en"}
