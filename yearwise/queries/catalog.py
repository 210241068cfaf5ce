"""Discover the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yearwise.queries import (
    changes,
    forecasts,
    loading,
    models,
    profiles,
    reads,
    reports,
    series,
    streams,
)

QUERY_MODULES = (
    reports,
    reads,
    series,
    profiles,
    loading,
    changes,
    models,
    forecasts,
    streams,
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in ``QUERY_MODULES``, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
