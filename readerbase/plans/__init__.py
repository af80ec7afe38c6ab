"""Predefined queries. Each takes a session and a Parquet feed directory and returns a DataFrame.

Queries that write data use a scratch warehouse in the cluster's shared directory, so they preview a
job's output without modifying a tenant or the feeds.

Where a query can be expressed in plain SQL, ``sql/<name>.sql`` holds the DuckDB equivalent. These
statements document the expected result and serve as the reference for the tests.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "loading",
    "identity",
    "features",
    "reports",
    "quality",
    "segmentation",
    "scoring",
    "campaigns",
    "streams",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in the ``AREAS`` modules, keyed by name."""
    queries = {}
    for area in AREAS:
        module = import_module(f".{area}", __name__)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            if parameters == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = function
    return queries


def render_sql(name: str) -> str:
    """Load a SQL statement, recursively inlining each ``{{other}}`` reference as a subquery."""
    template = (resources.files(__name__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_sql(match[1])})", template
    )
