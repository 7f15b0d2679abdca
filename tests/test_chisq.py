"""Chi-squared tail probabilities against tabulated quantiles and limits."""

from __future__ import annotations

import numpy as np
import pytest

from bidlens.functions.chisq import chi2_pvalue


def test_tabulated_quantiles():
    table = {1: 3.841458820694124, 2: 5.991464547107979, 3: 7.814727903251179, 10: 18.307038053275146, 100: 124.34211340400407}
    assert chi2_pvalue(np.array(list(table.values())), np.array(list(table))) == pytest.approx([0.05] * len(table), abs=1e-12)


def test_many_degrees_of_freedom_approach_the_normal_distribution():
    dof = 1e9
    found = chi2_pvalue(dof + np.array([-1e7, 0, 1.959963985 * (2 * dof) ** 0.5, 1e7]), np.full(4, dof))
    assert found == pytest.approx([1, 0.5, 0.025, 0], abs=1e-4)


def test_limits():
    assert chi2_pvalue(np.array([0.0, -1, 5, np.nan, np.inf, 1e4]), np.array([1, 1, 0, 1, 1, 1])).tolist() == [1, 1, 1, 1, 0, 0]
    assert chi2_pvalue(np.array([]), np.array([])).tolist() == []
