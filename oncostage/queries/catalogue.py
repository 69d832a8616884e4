"""Catalogue of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from oncostage.queries import (
    biomarkers,
    cohorts,
    evidence,
    landing,
    patients,
    publishing,
    reports,
    staging,
    stored,
    studies,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    biomarkers,
    cohorts,
    evidence,
    landing,
    patients,
    publishing,
    reports,
    staging,
    stored,
    studies,
)


def discover_queries(*modules: ModuleType) -> list[Query]:
    """Return the public functions defined in `modules`."""
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


QUERIES = {query.__name__: query for query in discover_queries(*_QUERY_MODULES)}
