"""Predefined queries and jobs over a directory containing the standard tables.

Every public function takes ``(spark, data_dir)`` and returns a DataFrame. Those that write output use a new
scratch directory; use :mod:`overpaint.plans` and :mod:`overpaint.streaming` to choose the locations yourself.
The ``*_sql`` modules contain equivalent DuckDB queries, and the tests compare the results of the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "catalog",
    "datasets",
    "pictures",
    "models",
    "metrics",
    "retrieval",
    "streams",
)


def by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by function name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
