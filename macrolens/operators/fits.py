"""Per-group numerical fits run as Arrow-batched grouped pandas functions.

Each fit sees one small, calendar-bounded group (one entity-series or one
entity-pair), so the group always fits in a task's memory; Spark spreads the
groups across executors.  The helpers here are the NumPy kernels and thin
``applyInPandas`` wrappers around them.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


@lru_cache(maxsize=64)
def _hp_factors(n: int, lamb: float) -> tuple[list[float], list[float], list[float]]:
    """Factors L and d of ``I + lamb D'D = L diag(d) L'``: d and the two bands below L's diagonal."""
    second = np.zeros((3, n))  # the diagonal of D'D and the two above it, each from its row's first column on
    for shift, products in enumerate(([1.0, 4.0, 1.0], [-2.0, -2.0], [1.0])):
        for start, value in enumerate(products):
            second[shift, start:start + n - 2] += value
    diagonal, near, far = (lamb * second + np.array([[1.0], [0.0], [0.0]])).tolist()
    d, one, two = [0.0] * n, [0.0] * n, [0.0] * n
    for i in range(n):
        d[i] = diagonal[i] - (one[i - 1] ** 2 * d[i - 1] if i else 0) - (two[i - 2] ** 2 * d[i - 2] if i > 1 else 0)
        one[i] = (near[i] - (one[i - 1] * two[i - 1] * d[i - 1] if i else 0)) / d[i]
        two[i] = far[i] / d[i]
    return d, one, two


def hp_trend(y: np.ndarray, lamb: float = 1600.0) -> np.ndarray:
    """Hodrick-Prescott trend: the solution of ``(I + lamb D'D) t = y``.

    ``D`` is the ``(n - 2) x n`` second-difference matrix, so the system has five bands and is
    solved in time and memory proportional to ``n``.  Fewer than three points are their own trend.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 3:
        return y.copy()
    d, one, two = _hp_factors(n, lamb)
    t = y.tolist()
    for i in range(1, n):
        t[i] -= one[i - 1] * t[i - 1] + (two[i - 2] * t[i - 2] if i > 1 else 0)
    for i in range(n - 1, -1, -1):
        t[i] = t[i] / d[i] - (one[i] * t[i + 1] if i + 1 < n else 0) - (two[i] * t[i + 2] if i + 2 < n else 0)
    return np.array(t)


def hp_filter(df: DataFrame, keys: Sequence[str], order: str, value: str = "value",
              lamb: float = 1600.0, min_points: int = 0) -> DataFrame:
    """Add ``trend`` and ``cycle`` to each group's ordered series.

    Groups with fewer than ``min_points`` rows get a NULL trend and cycle.
    """
    keys = list(keys)
    fields = [f for f in df.schema.fields]
    schema = T.StructType(fields + [T.StructField("trend", T.DoubleType()),
                                    T.StructField("cycle", T.DoubleType())])

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order).reset_index(drop=True)
        y = pdf[value].to_numpy(dtype=float)
        if len(y) < min_points:
            pdf["trend"] = np.nan
            pdf["cycle"] = np.nan
        else:
            t = hp_trend(y, lamb)
            pdf["trend"] = t
            pdf["cycle"] = y - t
        pdf["trend"] = pdf["trend"].astype(float)
        pdf["cycle"] = pdf["cycle"].astype(float)
        return pdf

    return df.groupBy(*keys).applyInPandas(fit, schema)
