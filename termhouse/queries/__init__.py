"""Predefined queries over a snapshot folder. Each query is a function taking ``(spark, folder)``.

Queries that write data use a new warehouse in the shared scratch folder and never modify the snapshot.
Each module has a companion ``*_sql.py`` with equivalent DuckDB SQL, which the tests use as a reference.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module`` whose first parameter is ``spark``, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if next(iter(inspect.signature(function).parameters), None) == "spark"
    }
