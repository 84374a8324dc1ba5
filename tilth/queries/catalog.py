"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tilth.queries import (
    averages,
    cleaning,
    coverage,
    deliveries,
    enrichment,
    models,
    quality,
    runs,
    streams,
    tables,
    uploads,
)

_MODULES = (
    runs,
    uploads,
    deliveries,
    cleaning,
    enrichment,
    averages,
    coverage,
    quality,
    tables,
    streams,
    models,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query_fn
        for module in _MODULES
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }
