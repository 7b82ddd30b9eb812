"""Estimation, prediction and clustering models trained on warehouse data."""
