"""Validation and ingestion of delivered CSV files, and CSV export."""
