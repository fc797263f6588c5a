"""Column-level helpers built from Spark's built-in functions."""

from macrolens.functions.columns import (
    band,
    clip,
    edge_index,
    is_missing,
    ratio_pct,
    rnd,
)

__all__ = ["band", "clip", "edge_index", "is_missing", "ratio_pct", "rnd"]
