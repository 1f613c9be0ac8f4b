"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from lakemart.queries import (
    changes,
    dashboards,
    layers,
    marts,
    monitoring,
    predictions,
    quality,
    retail,
    steps,
    stored,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    marts,
    dashboards,
    predictions,
    layers,
    changes,
    monitoring,
    quality,
    retail,
    steps,
    stored,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None if it has no exact equivalent."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
