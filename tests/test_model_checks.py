"""Model queries without reference SQL, checked against brute-force computations on the small tables."""

from __future__ import annotations

import math

import numpy as np
import pytest

from bidlens.plans import prepare, training
from bidlens.schema import CATEGORY_COLUMNS


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return prepare.training_table(spark, data_dir).toPandas()


def _brute_force_slots(table):
    """Slot layout and per-slot indicator columns, built directly from the rows."""
    slots = [("bidfloor", None)]
    for c in CATEGORY_COLUMNS:
        counts = table[c].value_counts()
        order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        slots += [(c, v) for v, _ in order[:-1]]
    return slots


def _chi2(x: np.ndarray, y: np.ndarray) -> tuple[float, int]:
    xs, ys = np.unique(x), np.unique(y)
    obs = np.array([[np.sum((x == a) & (y == b)) for b in ys] for a in xs], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    dof = (len(xs) - 1) * (len(ys) - 1)
    return (float(((obs - exp) ** 2 / exp).sum()) if dof else 0.0), dof


def test_chi_square_scores_brute_force(spark, data_dir, table):
    scores = {r.slot: r for r in training.chi_square_scores(spark, data_dir).collect()}
    slots = _brute_force_slots(table)
    assert sorted(scores) == list(range(len(slots)))
    y = table["label"].to_numpy()
    expected = {}
    for slot, (feature, category) in enumerate(slots):
        x = table["bidfloor"].to_numpy() if slot == 0 else (table[feature] == category).to_numpy().astype(float)
        stat, dof = _chi2(x, y)
        got = scores[slot]
        assert got.dof == dof
        assert got.statistic == pytest.approx(stat, rel=1e-9, abs=1e-9)
        if dof == 1:
            # Upper tail of one degree of freedom, computed as 1 - cdf.
            assert got.p_value == pytest.approx(1.0 - math.erf(math.sqrt(stat / 2.0)), rel=1e-9, abs=1e-12)
        expected[slot] = got.p_value
    top = [r.slot for r in training.select_top_features(spark, data_dir).orderBy("rank").collect()]
    assert top == sorted(expected, key=lambda s: (expected[s], s))[:50]


def test_weighted_logistic_is_the_maximiser(spark, data_dir, table):
    coefs = {r.term: r.coefficient for r in training.fit_weighted_logistic(spark, data_dir).collect()}
    x = np.column_stack(
        [
            np.ones(len(table)),
            table["bidfloor"].to_numpy(dtype=float),
            (table["appOrSite"] == "site").to_numpy(dtype=float),
            (table["period"] == "Morning").to_numpy(dtype=float),
            (table["period"] == "Afternoon").to_numpy(dtype=float),
        ]
    )
    beta = np.array([coefs[t] for t in ("intercept", "bidfloor", "site", "morning", "afternoon")])
    w = table["classWeightCol"].to_numpy(dtype=float)
    y = table["label"].to_numpy(dtype=float)
    p = 1.0 / (1.0 + np.exp(-x @ beta))
    gradient = x.T @ (w * (y - p))
    assert np.max(np.abs(gradient)) < 1e-4 * w.sum()
