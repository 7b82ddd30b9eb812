"""Landfall: a data warehouse of travel arrivals, built and queried with PySpark."""
