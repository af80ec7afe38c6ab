"""Spark session configuration and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Merge session windows within each partition first, so a hot session key shuffles few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Avoid launching one file listing task per directory for a year of daily partitions.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "16",
    # Recording Python call sites costs a dozen JVM calls per column of a 64-column plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "readerbase") -> SparkSession.Builder:
    """Return a builder with the library's options; callers set master, memory and partitions."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_OPTIONS)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action per item concurrently, so small tables do not queue behind large ones.

    Threads inherit the caller's job group and tags. All actions finish before this returns or
    raises.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
