"""Registry of named queries that run against a directory of raw tables."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QueryFunction = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "deliveries",
    "cleaning",
    "loading",
    "records",
    "quality",
    "travel",
    "places",
    "climate",
    "models",
)


def discover_queries(package: str) -> dict[str, QueryFunction]:
    """Return the public `(spark, data_dir)` functions in a package's `queries` module, in order."""
    module = importlib.import_module(f"landfall.plans.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_queries() -> dict[str, QueryFunction]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in discover_queries(package).items()
    }
