"""A PySpark e-commerce lakehouse: ingestion, cleaning, reporting, streaming and models."""

__version__ = "0.1.0"
