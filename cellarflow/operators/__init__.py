"""Table operators: plain functions that take DataFrames and return a DataFrame."""
