"""Named queries that run the library's jobs and reports against a folder of input tables.

Each query is a function `(spark, folder) -> DataFrame` that treats the folder as read-only. Queries
that write output also accept `out`, which defaults to a new folder under `spark.checkpoint.dir`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rungboard.plans import (
    exports,
    factions,
    ladder,
    learning,
    players,
    ratings,
    state,
    streams,
    venues,
)

_QUERY_MODULES = (
    exports,
    ladder,
    state,
    ratings,
    players,
    venues,
    factions,
    learning,
    streams,
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
