"""Upper-tail probability of the chi-squared distribution, with numpy.

Degrees of freedom are whole numbers, for which the tail is a finite sum: the
regularised incomplete gamma function at 1/2 or 1 and one term for every two
further degrees (NIST Digital Library of Mathematical Functions, 8.4 and 8.8).
The result is computed as ``1 - cdf``, so very strong statistics give exactly
0.0 and rank by slot order among themselves.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _tail(x: float, dof: int) -> float:
    """Q(dof / 2, x) for positive finite ``x``.

    The terms are those of a Poisson distribution with mean ``x``; those more
    than ten standard deviations and fifty from the mean are left out, as they
    are too small to count.
    """
    start = 0.5 if dof % 2 else 1.0
    first = math.erfc(math.sqrt(x)) if dof % 2 else math.exp(-x)
    reach = 10 * math.sqrt(x) + 50
    low = start + max(0, math.floor(x - reach))
    powers = np.arange(low, min(dof / 2, x + reach))
    if not len(powers):
        return first
    log_factorials = math.lgamma(low + 1) + np.append(0.0, np.cumsum(np.log(powers[1:])))
    return first + float(np.exp(powers * math.log(x) - x - log_factorials).sum())


def chi2_pvalue(statistic: np.ndarray, dof: np.ndarray) -> np.ndarray:
    """``1 - cdf`` of a chi-squared variable with ``dof`` degrees of freedom at ``statistic``.

    ``dof`` of 0 or a statistic of 0 (or less) gives 1.0.
    """
    x, dof = np.asarray(statistic, dtype=float) / 2.0, np.asarray(dof, dtype=float)
    p = np.where((dof > 0) & np.isposinf(x), 0.0, 1.0)
    usable = (dof > 0) & (x > 0) & np.isfinite(x)
    tails = np.array([_tail(v, int(d)) for v, d in zip(x[usable], dof[usable])], dtype=float)
    p[usable] = 1.0 - np.clip(1.0 - tails, 0.0, 1.0)
    return p


@F.pandas_udf(T.DoubleType())
def _chi2_pvalue_batch(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(chi2_pvalue(statistic.to_numpy(dtype=float), dof.to_numpy(dtype=float)))


def chi2_pvalue_column(statistic: Column, dof: Column) -> Column:
    """Chi-squared upper-tail probability as a column, computed one Arrow batch of slots at a time."""
    return _chi2_pvalue_batch(statistic, dof)
