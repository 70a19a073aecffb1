"""Spark session builders for CLI and local use, and a helper for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

APP_NAME = "reloadable"


def submitted_session() -> SparkSession:
    """Return the session configured by ``spark-submit``. The library needs no extra config."""
    return SparkSession.builder.appName(APP_NAME).getOrCreate()


def create_local_session(
    cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session sized for ``cores``; ``settings`` override the defaults."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        # Per-file overhead dominates small writes, so parallelize them across all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # Listing local directories on the driver is faster than scheduling a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        # Capturing the Python call site costs several JVM calls per column.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Loads reuse the same few plans, so cache generated code and share it across sessions.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName(APP_NAME)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run each task in its own thread, wait for all of them, and return the results in order.

    The first failure is raised after all tasks have finished. Threads inherit the caller's job
    group and tags, so cancelling the caller's jobs also cancels theirs.
    """
    targets = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
