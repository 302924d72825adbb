"""Registry of the built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotemill.queries import (
    analytics,
    audits,
    charts,
    correlation,
    loading,
    models,
    streams,
    terminal,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        loading,
        upkeep,
        charts,
        terminal,
        audits,
        analytics,
        correlation,
        streams,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
