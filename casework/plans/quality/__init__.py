"""Data quality checks on source data and loaded tables."""
