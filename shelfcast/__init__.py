"""Retail sales, stock and demand-forecast jobs on Spark DataFrames, MLlib and Structured Streaming."""
