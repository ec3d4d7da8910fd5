"""Look up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from demandloom.queries import (
    diagnostics,
    evaluation,
    files,
    forecasts,
    panels,
    published,
    segments,
    selection,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    files,
    panels,
    selection,
    forecasts,
    segments,
    published,
    evaluation,
    diagnostics,
    updates,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
