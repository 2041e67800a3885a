"""Query registry. Each query takes a SparkSession and a dataset folder and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "jobs",
    "quality",
    "maintenance",
    "privacy",
    "analytics",
    "network",
    "learning",
    "streaming",
)


def discover_queries(package: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module, in source order."""
    module = import_module(f"claque.{package}.queries")
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in discover_queries(package).items()
}
