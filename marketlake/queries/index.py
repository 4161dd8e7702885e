"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlake.queries import (
    analytics,
    feed,
    history,
    lake,
    models,
    prices,
    publishing,
    quality,
    streams,
    symbols,
)

_MODULES = (
    feed,
    history,
    symbols,
    prices,
    quality,
    publishing,
    lake,
    analytics,
    models,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
