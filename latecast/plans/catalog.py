"""Discovery and execution of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from latecast.errors import LatecastError
from latecast.plans import (
    exports,
    models,
    monitoring,
    orders,
    preparation,
    profiling,
    stores,
    streams,
    validation,
)
from latecast.sources.tables import write_table

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    exports,
    orders,
    profiling,
    preparation,
    models,
    validation,
    monitoring,
    streams,
    stores,
)


def get_named_queries() -> dict[str, Query]:
    """Return all named queries, keyed by function name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a named query on the tables in ``data_dir``, writing to ``output`` if it is given."""
    queries = get_named_queries()
    if name not in queries:
        raise LatecastError(
            f"There is no query {name}. Choose from: {', '.join(queries)}."
        )
    result_df = queries[name](spark, data_dir)
    return result_df if output is None else write_table(result_df, output)
