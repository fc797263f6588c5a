"""Distribution functions for p-values, without SciPy.

The regularised incomplete beta ``I(x; a, b)`` is evaluated by its continued
fraction (modified Lentz method), vectorised over NumPy arrays.  Pearson and
F-test p-values are both expressed through it.  ``pearson_p_value`` wraps it
as an Arrow-batched pandas UDF for use on aggregated rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TINY = 1e-300
_LGAMMA = np.frompyfunc(math.lgamma, 1, 1)


def _lgamma(x: np.ndarray) -> np.ndarray:
    return _LGAMMA(np.asarray(x, dtype=float)).astype(float)


def _beta_cf(a: np.ndarray, b: np.ndarray, x: np.ndarray, max_iter: int = 2000,
             eps: float = 1e-15) -> np.ndarray:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    for m in range(1, max_iter + 1):
        m2 = 2.0 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = h * d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        step = d * c
        h = h * step
        if np.all(np.abs(step - 1.0) < eps):
            break
    return h


def betainc(x, a, b) -> np.ndarray:
    """Regularised incomplete beta ``I(x; a, b)`` for arrays (NaN where undefined)."""
    x = np.atleast_1d(np.asarray(x, dtype=float))
    a = np.broadcast_to(np.asarray(a, dtype=float), x.shape).copy()
    b = np.broadcast_to(np.asarray(b, dtype=float), x.shape).copy()
    out = np.full(x.shape, np.nan)
    ok = np.isfinite(x) & np.isfinite(a) & np.isfinite(b) & (a > 0) & (b > 0)
    out[ok & (x <= 0)] = 0.0
    out[ok & (x >= 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if not mid.any():
        return out
    xm, am, bm = x[mid], a[mid], b[mid]
    flip = xm > (am + 1.0) / (am + bm + 2.0)
    xs = np.where(flip, 1.0 - xm, xm)
    as_ = np.where(flip, bm, am)
    bs = np.where(flip, am, bm)
    lbeta = _lgamma(as_ + bs) - _lgamma(as_) - _lgamma(bs)
    front = np.exp(as_ * np.log(xs) + bs * np.log1p(-xs) + lbeta) / as_
    val = front * _beta_cf(as_, bs, xs)
    out[mid] = np.where(flip, 1.0 - val, val)
    return out


def pearson_p(r, n) -> np.ndarray:
    """Two-sided p-value of Pearson ``r`` on ``n`` pairs: ``I(1 - r^2; (n-2)/2, 1/2)``."""
    r = np.asarray(r, dtype=float)
    n = np.asarray(n, dtype=float)
    x = np.clip(1.0 - r * r, 0.0, 1.0)
    return betainc(x, (n - 2.0) / 2.0, 0.5)


def f_test_p(f, d1, d2) -> np.ndarray:
    """Upper-tail p-value of ``F(d1, d2)``: ``I(d2 / (d2 + d1 F); d2/2, d1/2)``."""
    f = np.asarray(f, dtype=float)
    d1 = np.asarray(d1, dtype=float)
    d2 = np.asarray(d2, dtype=float)
    return betainc(d2 / (d2 + d1 * f), d2 / 2.0, d1 / 2.0)


@F.pandas_udf(T.DoubleType())
def _pearson_p_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series(pearson_p(r.to_numpy(dtype=float), n.to_numpy(dtype=float)))


def pearson_p_value(r: Column, n: Column) -> Column:
    """Column form of :func:`pearson_p` (Arrow-batched)."""
    return _pearson_p_udf(r.cast("double"), n.cast("double"))
