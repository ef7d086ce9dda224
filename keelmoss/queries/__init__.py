"""Predefined queries: functions of ``(spark, data_dir)`` that compute one result from an input directory.

Queries that write tables use a temporary warehouse and return the data read back from it. Each topic
also includes plain DuckDB SQL for the same results, which the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "stages",
    "updates",
    "audits",
    "reports",
    "studies",
    "ocean",
    "networks",
    "models",
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions of all topic modules, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
