"""Registry of dataset queries, discovered from the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "sources",
    "profiling",
    "quality",
    "modelling",
    "plans",
    "reports",
    "streaming",
    "insights",
)


def get_dataset_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query functions by name. Each takes a SparkSession and a dataset folder and returns a DataFrame."""
    modules = (
        import_module(f"tillhouse.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
