"""Panel time-series analytics for economic indicators on Spark.

Operators take and return DataFrames keyed by ``entity_id`` (a country, region
or metro area) and, for long tables, ``series_id``.  Every window, grouped fit
and join is keyed on those columns so the work spreads across entities.
"""

__version__ = "0.1.0"
