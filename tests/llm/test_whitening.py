"""Whitening against NumPy's eigenvectors, on small invented vectors with odd ones among them."""

from __future__ import annotations

import numpy as np
import pytest

from bidlens.llm import whitening
from bidlens.session import share_package

SCHEMA = "vec_id long, embedding array<float>, n long, component string"


@pytest.fixture(scope="module")
def table(spark):
    """Made-up vectors: correlated, repeated, with a null id, and some that can't be used."""
    share_package(spark)
    pick = np.random.default_rng(5)
    good = (pick.normal(size=(300, 12)) @ pick.normal(size=(12, 12)) * np.logspace(0, -3, 12)).astype(np.float32)
    good[100:200] = good[7]
    rows = [(k, v.tolist(), 1, "clash") for k, v in enumerate(good)]
    rows[3] = (None, *rows[3][1:])
    odd = [None, [], [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [0.0] * 11]
    return good, spark.createDataFrame(rows + [(1000 + k, v, 1, "odd") for k, v in enumerate(odd)], SCHEMA).repartition(5)


def test_components_match_the_covariance_and_deviations_are_exact(table):
    good, df = table
    x = np.floor(1024 * good.astype(np.float64)) + 100_000
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1], vectors[:, ::-1][:, :5]
    model = whitening.fit_whitening(df, components=5)
    assert model.n == len(good) and model.explained == pytest.approx(values[:5] / values.sum(), rel=1e-9)
    assert whitening.identity_error(df, model) < 1e-9
    rows = whitening.whiten(df, model).collect()
    assert len(rows) == 5 * len(good)
    expected = centred @ vectors / np.sqrt(values[:5])
    found = np.array([[r.whitened for r in sorted((r for r in rows if r.vec_id == k), key=lambda r: r.component)] for k in range(4, 300)])
    signs = np.sign((found * expected[4:]).sum(axis=0))
    assert found * signs == pytest.approx(expected[4:], abs=1e-6)
    exact = [sum(int(d) ** 2 for d in row) for row in len(x) * x.astype(np.int64) - x.sum(axis=0).astype(np.int64)]
    assert {(r.vec_id, int(r.deviation)) for r in rows if r.vec_id is not None} == {(k, exact[k]) for k in range(300) if k != 3}


def test_large_deviations_stay_exact():
    x = np.array([[100_000, 5], [0, 7]])
    n, sums = 10**9, np.array([3 * 10**13, 4 * 10**9])
    assert whitening._squares(x, n, sums) == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]


def test_directions_without_variance_have_no_component(spark):
    flat = spark.createDataFrame([(k, [float(k), float(-k), 2.0, 0.5], 1, "") for k in range(40)], SCHEMA)
    model = whitening.fit_whitening(flat)
    assert model.explained == pytest.approx([1.0]) and whitening.whiten(flat, model).count() == 40
    same = spark.createDataFrame([(k, [1.0, 2.0], 1, "") for k in range(3)], SCHEMA)
    assert whitening.whiten(same, whitening.fit_whitening(same)).count() == 0


def test_empty_table_gives_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whitening.fit_whitening(empty) is None
    assert whitening.whiten(empty, None).collect() == []
