"""Data quality audits for issues that would distort reports."""
