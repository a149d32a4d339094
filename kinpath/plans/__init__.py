"""Named queries over a directory of input tables, each a function of ``(spark, data_dir)``.

Queries that write output run their job in a new scratch directory. To choose the output path, call
the job directly. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the
tests use as a reference implementation.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by function name."""
    module_names = (module.name for module in pkgutil.iter_modules(__path__))
    modules = [
        importlib.import_module(f"{__name__}.{n}")
        for n in module_names
        if not n.endswith("_sql")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
