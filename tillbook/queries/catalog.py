"""Query discovery and reference SQL lookup."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tillbook.queries

Query = Callable[[SparkSession, str], DataFrame]

_SUPPORT_MODULES = ("catalog", "inputs")


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions defined in the query modules, by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(tillbook.queries.__path__):
        if module_info.name in _SUPPORT_MODULES:
            continue
        module = importlib.import_module(
            f"{tillbook.queries.__name__}.{module_info.name}"
        )
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_definition and list(
                inspect.signature(function).parameters
            ) == ["spark", "data_dir"]:
                queries[name] = function
    return queries


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB SQL for the query's expected result, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
