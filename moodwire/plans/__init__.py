"""Named queries: functions of ``(spark, data_dir)`` that read a directory of input tables.

A query that wraps a job runs it with its outputs in shared scratch space and returns what the
job wrote. Each ``*_sql`` module holds the equivalent DuckDB SQL for the matching query module.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

QUERY_MODULES = ("feed", "articles", "scored", "exports", "comments", "streams")


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the modules in ``QUERY_MODULES``, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
