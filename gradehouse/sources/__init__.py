"""Readers for the operational tables, from Parquet files or a relational database."""
