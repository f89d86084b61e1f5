"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emberline.plans import (
    airflow,
    ingestion,
    learning,
    live,
    matching,
    monitoring,
    overheating,
    reports,
    series,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    monitoring,
    live,
    ingestion,
    matching,
    overheating,
    reports,
    series,
    airflow,
    learning,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no exact SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
