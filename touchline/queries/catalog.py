"""Look up query functions by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.queries import (
    events,
    jobs,
    models,
    payloads,
    quality,
    ratings,
    reports,
    standings,
    streams,
    teams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    payloads,
    reports,
    teams,
    standings,
    events,
    quality,
    streams,
    ratings,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and "data_dir" in inspect.signature(function).parameters
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)
