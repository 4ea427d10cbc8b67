"""Significance tests as Column expressions.

Test statistics are ordinary Spark arithmetic over per-group sufficient
statistics (counts, means, variances).  Only the distribution tails need
special functions that Spark lacks (the complementary error function and
the regularized incomplete beta function); those are vectorised pandas UDFs
applied to the one-row-per-group result, never to raw rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def chi2_2x2(a, b, c, d) -> Column:
    """Pearson chi-square of a 2x2 table without continuity correction:
    ``N(ad - bc)^2 / ((a+b)(c+d)(a+c)(b+d))``, computed in doubles so the
    products cannot overflow."""
    a, b, c, d = [x.cast("double") for x in (a, b, c, d)]
    n = a + b + c + d
    return F.try_divide(n * F.pow(a * d - b * c, 2),
                        (a + b) * (c + d) * (a + c) * (b + d))


def _erfc_series(x: pd.Series) -> pd.Series:
    out = np.full(len(x), np.nan)
    vals = x.to_numpy(dtype="float64", na_value=np.nan)
    ok = ~np.isnan(vals)
    out[ok] = [math.erfc(v) for v in vals[ok]]
    return pd.Series(out)


@pandas_udf(DoubleType())
def erfc(x: pd.Series) -> pd.Series:
    """Complementary error function."""
    return _erfc_series(x)


def chi2_p_1df(stat: Column) -> Column:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    return erfc(F.sqrt(stat / 2.0))


def normal_p_two_sided(z: Column) -> Column:
    """Two-sided normal p-value of a z statistic."""
    return erfc(F.abs(z) / math.sqrt(2.0))


def _betacf(a: float, b: float, x: float) -> float:
    """Continued fraction for the incomplete beta function (modified Lentz)."""
    tiny, eps = 1e-300, 1e-16
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, 10000):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta function I_x(a, b)."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _betacf(a, b, x) / a
    return 1.0 - front * _betacf(b, a, 1.0 - x) / b


def t_p_two_sided_value(t: float, df: float) -> float:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or math.isnan(t) or math.isnan(df) or df <= 0:
        return float("nan")
    return betainc(df / 2.0, 0.5, df / (df + t * t))


@pandas_udf(DoubleType())
def t_p_two_sided(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student t p-value, vectorised over groups."""
    tv = t.to_numpy(dtype="float64", na_value=np.nan)
    dv = df.to_numpy(dtype="float64", na_value=np.nan)
    return pd.Series([t_p_two_sided_value(a, b) for a, b in zip(tv, dv)])


def welch_t(m1, v1, n1, m2, v2, n2) -> tuple[Column, Column]:
    """Welch's t statistic of (m1 - m2) and its Welch-Satterthwaite degrees
    of freedom, from means, sample variances and counts."""
    s1, s2 = v1 / n1, v2 / n2
    se2 = s1 + s2
    t = F.try_divide(m1 - m2, F.sqrt(se2))
    df = F.try_divide(se2 * se2, s1 * s1 / (n1 - 1) + s2 * s2 / (n2 - 1))
    return t, df
