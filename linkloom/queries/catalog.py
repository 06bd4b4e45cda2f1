"""Look up the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.queries import (
    dumps,
    estimates,
    feeds,
    links,
    models,
    rankings,
    snapshots,
    stored_graphs,
    structure,
)

QUERY_MODULES = (
    dumps,
    links,
    stored_graphs,
    snapshots,
    rankings,
    structure,
    estimates,
    models,
    feeds,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
