"""Named queries: functions of ``(spark, data_dir)`` that run one operator or job on a directory of datasets.

Queries that write use scratch space and return the data read back, so the input datasets are never modified.
Each module's ``_sql`` counterpart defines equivalent DuckDB queries, which the tests use as a reference.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions in this package's query modules, keyed by name."""
    module_names = [
        info.name
        for info in pkgutil.iter_modules(__path__)
        if not info.name.endswith("_sql")
    ]
    modules = [
        importlib.import_module(f"{__name__}.{name}")
        for name in module_names
        if name != "workspace"
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
