"""DataFrame operators: each takes and returns DataFrames and runs entirely on Spark."""
