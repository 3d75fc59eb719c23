"""Registry of named queries."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from visitsift.plans import (
    evaluation,
    ingest,
    preparation,
    replies,
    scoring,
    serving,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (
            ingest,
            preparation,
            evaluation,
            training,
            scoring,
            serving,
            replies,
        )
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
