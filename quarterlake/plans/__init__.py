"""Metric plans and load jobs, each a function from DataFrames to a DataFrame."""
