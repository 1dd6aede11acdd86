"""The star schema as DataFrames: dimensions, facts, indicators and data quality metrics."""
