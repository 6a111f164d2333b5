"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    "ingest",
    "log",
    "segments",
    "recordings",
    "features",
    "models",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in `QUERY_MODULES`, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in QUERY_MODULES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
