"""E-commerce analytics, organized by domain.

Each domain package contains DataFrame transformations, a `queries` module that runs them on a directory of raw
tables, and a `sql` directory of equivalent DuckDB queries that the tests use as reference implementations.
"""
