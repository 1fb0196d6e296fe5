"""The ready-made queries by name, for the command line."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "quality",
    "history",
    "currency",
    "analytics",
    "products",
    "models",
    "sources",
    "operators",
    "sinks",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function in the packages' `queries` modules. Each takes a session and a folder of stacked tables."""
    modules = [import_module(f"adweave.{package}.queries") for package in PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
