"""Predefined queries. Each takes a SparkSession and a landing folder, and returns one flat DataFrame.

They run the operators and jobs with fixed settings and show how to combine them. A query that wraps a job directs
its output to a new folder under `spark.checkpoint.dir` and reads the result back from there.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rillmap.queries import (
    analysis,
    changes,
    enrichment,
    events,
    extraction,
    graph,
    publication,
    shop,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    modules = (
        extraction,
        enrichment,
        graph,
        analysis,
        events,
        publication,
        changes,
        shop,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
