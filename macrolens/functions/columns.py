"""NULL-safe column expressions shared by the operators.

Spark's ``greatest``/``least`` skip NULL, and division by zero raises under
ANSI mode, so clipping and ratios are spelled out here once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(c: Column) -> Column:
    """True when a double is NULL or NaN."""
    return c.isNull() | F.isnan(c)


def clip(c: Column, lo: float | None, hi: float | None) -> Column:
    """Clip to ``[lo, hi]``, keeping NULL as NULL.

    ``greatest``/``least`` skip NULL, so the bounds are applied only to a
    non-NULL value; ``c`` is referenced twice at most, so a costly input
    expression is not copied into a deep tree.
    """
    out = c
    if lo is not None:
        out = F.greatest(out, F.lit(float(lo)))
    if hi is not None:
        out = F.least(out, F.lit(float(hi)))
    return F.when(c.isNotNull(), out)


def rnd(c, digits: int) -> Column:
    """Round half away from zero after scaling: ``round(x * 10^d) / 10^d`` in doubles.

    The scaled value is rounded as a double, so a reading just below a half
    (such as 4.475, stored as 4.47499...) rounds down, as embedded SQL
    engines do, rather than by its shortest decimal text.
    """
    col = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def ratio_pct(x: Column, base: Column) -> Column:
    """``(x / base - 1) * 100``; NULL when either side is NULL or the base is 0."""
    return (F.try_divide(x, F.when(base != 0, base)) - F.lit(1.0)) * F.lit(100.0)


def band(c: Column, bands: Sequence[tuple[float, str]], top: str,
         null_label: str | None = None) -> Column:
    """Map a number to a label by ordered ``value < bound`` thresholds."""
    expr = None
    for bound, label in bands:
        cond = c < F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    expr = expr.otherwise(F.lit(top))
    if null_label is None:
        return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(expr)
    return F.when(c.isNull(), F.lit(null_label)).otherwise(expr)


def edge_index(c: Column, edges: Sequence[float]) -> Column:
    """Index of the first edge with ``value < edge``, else ``len(edges)``."""
    expr = None
    for i, edge in enumerate(edges):
        cond = c < F.lit(float(edge))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    expr = expr.otherwise(F.lit(len(edges)))
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(expr)
