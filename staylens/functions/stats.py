"""Statistics as aggregate expressions, plus the few scalar helpers that need Python.

Everything here is a Spark ``Column`` except ``t_test_pvalue``, which is a vectorised pandas
function applied to small aggregated tables (one row per column pair).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from staylens.functions.text import col_of

# Rank error of approximate quantiles: percentile_approx has relative rank error 1/accuracy.
APPROX_ACCURACY = 100_000


def quantile(c, p, exact: bool = True) -> Column:
    """Quantile with linear interpolation between order statistics at (n-1)·p.

    ``exact`` uses Spark's ``percentile`` (its buffer holds one entry per distinct value and is
    merged map-side); ``exact=False`` uses ``percentile_approx`` for very large continuous
    columns, with rank error ``1/APPROX_ACCURACY``.
    """
    if exact:
        return F.percentile(col_of(c), p)
    approx = F.percentile_approx(col_of(c), p, APPROX_ACCURACY)
    return approx.cast("array<double>" if isinstance(p, (list, tuple)) else "double")


def both(x, y):
    """Mask a pair of columns to the rows where both are non-null."""
    x, y = col_of(x), col_of(y)
    ok = x.isNotNull() & y.isNotNull()
    return F.when(ok, x), F.when(ok, y)


def pearson(x, y, complete_pairs: bool = True) -> Column:
    """Pearson r over rows where both values are present; null when either side is constant.

    Spark's ``corr`` raises on a constant column under ANSI mode, so the ratio is guarded.
    """
    if complete_pairs:
        x, y = both(x, y)
    else:
        x, y = col_of(x), col_of(y)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    # Clamp the last-bit overshoot so |r| never exceeds 1.
    return F.when(r > 1.0, F.lit(1.0)).when(r < -1.0, F.lit(-1.0)).otherwise(r)


def pair_count(x, y) -> Column:
    return F.count_if(col_of(x).isNotNull() & col_of(y).isNotNull())


def skewness_unbiased(c) -> Column:
    """Bias-corrected sample skewness; 0 for a constant column, null when n < 3."""
    x = col_of(c)
    n = F.count(x).cast("double")
    g1 = F.skewness(x)
    adj = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n < 3, F.lit(None).cast("double")).otherwise(F.coalesce(adj, F.lit(0.0)))


def kurtosis_unbiased(c) -> Column:
    """Bias-corrected excess kurtosis; 0 for a constant column, null when n < 4."""
    x = col_of(c)
    n = F.count(x).cast("double")
    g2 = F.kurtosis(x)
    adj = ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))
    return F.when(n < 4, F.lit(None).cast("double")).otherwise(F.coalesce(adj, F.lit(0.0)))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction of the regularised incomplete beta (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_test_pvalue_scalar(r, n) -> float | None:
    """Two-sided p of Pearson r with n - 2 degrees of freedom; 0 when |r| = 1."""
    if r is None or n is None or (isinstance(r, float) and math.isnan(r)):
        return None
    n = float(n)
    if n <= 2:
        return None
    if abs(r) >= 1.0:
        return 0.0
    nu = n - 2.0
    t2 = r * r * nu / (1.0 - r * r)
    return betainc(nu / 2.0, 0.5, nu / (nu + t2))


@F.pandas_udf(DoubleType())
def t_test_pvalue(r: pd.Series, n: pd.Series) -> pd.Series:
    """Vectorised wrapper of ``t_test_pvalue_scalar`` for small aggregated tables."""
    out = [
        t_test_pvalue_scalar(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b))
        for a, b in zip(r, n)
    ]
    return pd.Series(out, dtype="float64")


def digamma(x: np.ndarray) -> np.ndarray:
    """Digamma for positive arguments (recurrence to x >= 6, then the asymptotic series)."""
    x = np.asarray(x, dtype="float64").copy()
    result = np.zeros_like(x)
    small = x < 6
    while small.any():
        result[small] -= 1.0 / x[small]
        x[small] += 1.0
        small = x < 6
    inv = 1.0 / x
    inv2 = inv * inv
    series = inv2 * (1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132))))
    return result + np.log(x) - 0.5 * inv - series
