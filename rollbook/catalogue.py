"""Registry of all queries, keyed by function name, for the CLI and tests."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "plans",
    "jobs",
    "audits",
    "insights",
    "estimates",
    "models",
    "streaming",
    "listings",
)


def _is_query(function: Callable) -> bool:
    """Check if a function is public, takes ``spark`` and ``source`` and returns a DataFrame."""
    signature = inspect.signature(function)
    return (
        not function.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation in (DataFrame, "DataFrame")
    )


def _discover_queries(package: str) -> Iterator[Callable[..., DataFrame]]:
    for module in pkgutil.iter_modules(import_module(package).__path__, f"{package}."):
        for _, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            if function.__module__ == module.name and _is_query(function):
                yield function


QUERIES = {
    query.__name__: query
    for package in PACKAGES
    for query in _discover_queries(f"rollbook.{package}")
}
