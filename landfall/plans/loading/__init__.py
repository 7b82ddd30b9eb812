"""Warehouse loading: the five source loads, the star schema and their orchestration."""
