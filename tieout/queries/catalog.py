"""Registry of the built-in jobs."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tieout.queries import (
    bookkeeping,
    exports,
    intake,
    leftovers,
    map_upkeep,
    monitoring,
    predictions,
    reconciliation,
    streams,
)

_JOB_MODULES = (
    intake,
    reconciliation,
    map_upkeep,
    bookkeeping,
    leftovers,
    monitoring,
    exports,
    streams,
    predictions,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }
