"""Registry of built-in queries: the library's ``(spark, data_dir)`` functions, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from footfall import models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return all queries by name, ordered by package and module."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming, models)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the queries defined in ``module``, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if _is_query(function)
    }


def _is_query(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    is_helper = function.__name__.startswith(("_", "read_"))
    return parameters[:2] == ["spark", "data_dir"] and not is_helper
