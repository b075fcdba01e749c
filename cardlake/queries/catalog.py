"""Query lookup by name for the CLI."""

import inspect

from cardlake.queries import (
    bronze,
    dashboard,
    evaluation,
    features,
    gold,
    labels,
    profiling,
    publishing,
    scoring,
    silver,
    streams,
    training,
)
from cardlake.queries.support import Query

_MODULES = (
    publishing,
    streams,
    bronze,
    silver,
    features,
    profiling,
    labels,
    training,
    scoring,
    evaluation,
    gold,
    dashboard,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
