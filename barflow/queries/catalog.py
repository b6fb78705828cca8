"""Look up and run built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barflow.queries import (
    features,
    lake,
    live,
    loading,
    market,
    messages,
    models,
    quality,
    serving,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in (
            messages,
            lake,
            loading,
            features,
            quality,
            market,
            serving,
            live,
            models,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, tables: str) -> DataFrame:
    """Run a built-in query on a directory of the standard input tables."""
    queries = all_queries()
    if name not in queries:
        raise LookupError(
            f"There is no query {name!r}. Choose from: {', '.join(sorted(queries))}"
        )
    return queries[name](spark, tables)
