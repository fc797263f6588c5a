"""Default indicator catalog, composite-index specification and bands.

These are the fixed definitions every analysis shares.  Callers may pass their
own lists; the defaults reproduce the standard nine-series U.S. panel.
"""

from __future__ import annotations

# The nine indicator ids of the default panel, in catalog order.
PANEL_SERIES = [
    "GDP", "CPIAUCSL", "UNRATE", "FEDFUNDS", "T10Y2Y", "HOUST", "RSXFS", "USREC", "PAYEMS",
]

# The eight non-flag ids (everything but the USREC recession flag).
INDICATOR_SERIES = [
    "GDP", "CPIAUCSL", "UNRATE", "FEDFUNDS", "T10Y2Y", "HOUST", "RSXFS", "PAYEMS",
]

# Trending series analysed as year-on-year percent change; the rest are levels.
YOY_SERIES = ["GDP", "RSXFS", "CPIAUCSL", "HOUST", "PAYEMS"]
LEVEL_SERIES = ["UNRATE", "FEDFUNDS", "T10Y2Y"]

# Composite conditions index: (series, category, weight, inverted).
INDEX_SPEC = [
    ("GDP", "Growth", 1.2, False),
    ("RSXFS", "Growth", 1.0, False),
    ("UNRATE", "Labor Market", 1.2, True),
    ("PAYEMS", "Labor Market", 1.0, False),
    ("CPIAUCSL", "Inflation", 1.0, True),
    ("T10Y2Y", "Financial Conditions", 1.5, False),
    ("FEDFUNDS", "Financial Conditions", 0.8, True),
    ("HOUST", "Housing", 1.0, False),
]

# Category names in display order, with their output column names.
CATEGORIES = ["Growth", "Labor Market", "Inflation", "Financial Conditions", "Housing"]


def category_column(name: str) -> str:
    """Column name for a category score: lower case, spaces as underscores."""
    return name.lower().replace(" ", "_")


# Rolling z-score window and minimum count of values, in months; z clip.
ZSCORE_WINDOW = 120
ZSCORE_MIN_PERIODS = 36
ZSCORE_CLIP = 3.5

# Scenario input fields and the series each one stands for.
SCENARIO_FIELDS = [
    ("fedfunds", "FEDFUNDS"),
    ("cpi_yoy", "CPIAUCSL"),
    ("gdp_yoy", "GDP"),
    ("unrate", "UNRATE"),
    ("t10y2y", "T10Y2Y"),
    ("houst_yoy", "HOUST"),
    ("rsxfs_yoy", "RSXFS"),
]
REQUIRED_SCENARIO_FIELDS = ["fedfunds", "cpi_yoy", "gdp_yoy", "unrate", "t10y2y"]

# Bands: ordered (upper bound, label) pairs, first `value < bound` wins; the
# final label applies above the last bound.
COMPOSITE_BANDS = [
    (-1.0, "Contraction"),
    (-0.5, "Slowdown"),
    (-0.25, "Below Trend"),
    (0.25, "Neutral"),
    (0.75, "Moderate Growth"),
]
COMPOSITE_TOP = "Expansion"

# Category score label index edges (index 0 worst to 4 best).
CATEGORY_EDGES = [-1.0, -0.3, 0.3, 1.0]

# Recession classifier features, in model order.
RECESSION_FEATURES = [
    "t10y2y", "t10y2y_3m_chg", "t10y2y_inv_months", "unrate", "unrate_3m_chg",
    "unrate_6m_chg", "fedfunds", "fedfunds_6m_chg", "fedfunds_12m_chg", "houst_6m_pct",
    "cpi_yoy", "gdp_yoy",
]

# Regime clustering features, in profile order.
REGIME_FEATURES = [
    "CPI_yoy", "GDP_growth", "RSXFS_yoy", "HOUST_yoy", "UNRATE", "UNRATE_3m_chg",
    "FEDFUNDS", "FEDFUNDS_12m_chg", "T10Y2Y",
]

# Seven stationary series searched for lead/lag structure, in pair order.
CORRELATION_SERIES = ["GDP", "CPIAUCSL", "UNRATE", "FEDFUNDS", "T10Y2Y", "HOUST", "RSXFS"]

# Granger (cause, effect) pairs tested on levels.
GRANGER_PAIRS = [
    ("FEDFUNDS", "UNRATE"),
    ("FEDFUNDS", "CPIAUCSL"),
    ("T10Y2Y", "HOUST"),
    ("FEDFUNDS", "HOUST"),
    ("T10Y2Y", "UNRATE"),
    ("CPIAUCSL", "FEDFUNDS"),
]

# Lagged scatter (cause, effect, lag in months) triples.
SCATTER_TRIPLES = [
    ("FEDFUNDS", "UNRATE", 9),
    ("T10Y2Y", "HOUST", 12),
    ("FEDFUNDS", "CPIAUCSL", 18),
]
