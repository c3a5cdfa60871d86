"""Storage-agnostic transformations that take DataFrames and column names."""
