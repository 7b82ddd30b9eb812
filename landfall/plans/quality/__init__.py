"""Data quality: key and foreign key checks, profiling, and load reconciliation."""
