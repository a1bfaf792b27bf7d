"""DataFrame operators: each takes and returns DataFrames with fixed schemas."""
