"""Readers and writers for lake tables, databases, Parquet exports and CSV files."""
