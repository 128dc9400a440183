"""DataFrame operators: reshaping, lookups, ranking, aggregation, raking, sampling,
least squares and encoding. Each takes and returns DataFrames."""
