"""All named queries. Each takes a session and a data folder, and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "extract",
    "load",
    "models",
    "quality",
    "plans",
    "inspection",
    "streaming",
    "analytics",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """The public functions of each area's ``queries`` module, by name."""
    modules = [import_module(f"shelftrace.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
