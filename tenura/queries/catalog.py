"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tenura.queries import (
    dashboard,
    estimates,
    evaluation,
    loading,
    models,
    preparation,
    quality,
    reports,
    statistics,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    quality,
    reports,
    statistics,
    preparation,
    models,
    evaluation,
    dashboard,
    estimates,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
