"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillmark.plans import (
    audiences,
    estimates,
    fits,
    historical,
    loading,
    predictions,
    preparation,
    profiles,
    segments,
    text,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    preparation,
    text,
    profiles,
    segments,
    historical,
    predictions,
    fits,
    audiences,
    upkeep,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
