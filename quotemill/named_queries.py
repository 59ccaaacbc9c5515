"""Registry of named queries, discovered from the public functions of each package's `queries` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "operators",
    "quality",
    "reports",
    "indicators",
    "correlation",
    "models",
    "plans",
    "streaming",
)


def named_queries() -> dict[str, Query]:
    """Return the query functions by name. Each takes a SparkSession and a feed directory."""
    modules = (import_module(f"quotemill.{package}.queries") for package in _PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
