"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coldcount.queries import (
    cleaning,
    dimensions,
    inbox,
    ledger,
    loads,
    lots,
    models,
    stock,
    streams,
    validation,
)

_QUERY_MODULES = (
    loads,
    inbox,
    ledger,
    validation,
    cleaning,
    dimensions,
    stock,
    lots,
    streams,
    models,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
