"""DataFrame-in, DataFrame-out operators on observation and panel tables."""
