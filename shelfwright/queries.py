"""Registry of named queries, each a function that takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwright.plans.books import queries as books
from shelfwright.plans.catalog import queries as catalog
from shelfwright.plans.gaps import queries as gaps
from shelfwright.plans.index import queries as index
from shelfwright.plans.labels import queries as labels
from shelfwright.plans.learning import queries as learning
from shelfwright.plans.marking import queries as marking
from shelfwright.plans.monitoring import queries as monitoring
from shelfwright.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    gaps,
    catalog,
    books,
    index,
    labels,
    learning,
    marking,
    monitoring,
    streaming,
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }
