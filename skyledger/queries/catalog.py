"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    audits,
    collection,
    learning,
    loading,
    steps,
    streams,
    texts,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions with a DataFrame return annotation, keyed by name."""
    return {
        name: function
        for module in (
            collection,
            loading,
            audits,
            weather,
            texts,
            learning,
            streams,
            steps,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
