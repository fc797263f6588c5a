"""Reading, validating and loading source data, and persisted model and lineage tables."""
