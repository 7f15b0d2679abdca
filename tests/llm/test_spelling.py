"""Spelling variants against a comparison of all pairs of words, on invented words."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from bidlens.llm import spelling


def one_letter_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    form, near = {}, {}
    for word, n in counts.items():
        others = sorted((other for other in counts if one_letter_apart(word, other)), key=lambda o: (-counts[o], o))
        near[word] = len(others)
        form[word] = others[0] if others and counts[others[0]] >= 5 * n else None
    rows = set()
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, near[word], counts.get(form[word])))
    return rows


@pytest.fixture(scope="module")
def counts() -> dict[str, int]:
    """Made-up words: edited again and again, with accents, ties, and one longer than any real word."""
    pick, letters = random.Random(3), "abcdeéÿ"
    words = ["".join(pick.choices(letters, k=pick.choice([6, 7, 8, 13]))) for _ in range(25)] + ["x" * 3000]
    for _ in range(300):
        word = pick.choice(words)
        at = pick.randrange(len(word))
        words.append(word[:at] + pick.choice(["", pick.choice(letters), word[at] + pick.choice(letters)]) + word[at + 1 :])
    return {word: pick.choice([5, 5, 6, 30, 200, 1500]) for word in words if len(word) > 4}


def test_variants_match_all_pairs(spark, counts):
    table = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long")
    rows = spelling.spelling_variants(table).collect()
    assert len(rows) == len(counts) and {tuple(r) for r in rows} == expected(counts)


def test_crowded_chunks_are_cut_further_without_losing_a_pair(spark, counts, monkeypatch):
    monkeypatch.setattr(spelling, "PAIRS", 3)
    found = spelling.near_pairs(spark.createDataFrame([(word,) for word in counts], "word string")).collect()
    pairs = {(a, b) for a in counts for b in counts if one_letter_apart(a, b)}
    assert len(found) == len(pairs) and {tuple(r) for r in found} == pairs


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Letter LETTER letter-letter", "État letter état1état", None, "", "  ", "x" * 70_000, "letter " * 30_000]
    docs = spark.createDataFrame([(text, "word", 1) for text in texts], "text string, word string, n long")
    found = {r.word: r.n for r in spelling.count_words(docs, least_length=4, least_count=1).collect()}
    assert found == Counter({"letter": 30_005, "État": 1, "état": 2, "x" * 70_000: 1})
    assert spelling.spelling_variants(spelling.count_words(docs.limit(0))).collect() == []
