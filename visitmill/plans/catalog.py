"""Registry of built-in queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from visitmill.plans import (
    estimates,
    exports,
    pages,
    predictions,
    reports,
    streams,
    traffic,
    visitors,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: value
    for module in (
        reports,
        exports,
        traffic,
        pages,
        visitors,
        streams,
        estimates,
        predictions,
    )
    for name, value in vars(module).items()
    if isfunction(value)
    and value.__module__ == module.__name__
    and not name.startswith("_")
}
