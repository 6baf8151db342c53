"""Predefined queries. Each takes a SparkSession and an input directory, and returns a DataFrame.

Queries only connect input tables to operators and jobs. Any output is written to a new directory
under the cluster's shared work directory.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stockcurves.plans import (
    curves,
    estimates,
    lookups,
    models,
    reports,
    runs,
    scores,
    streams,
)

_QUERY_MODULES = [scores, runs, lookups, curves, reports, streams, estimates, models]


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
