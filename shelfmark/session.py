"""Create a Spark session and run independent actions on it concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_ACTIONS = 9


def open_session(
    app_name: str = "shelfmark", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master or remote endpoint comes from spark-submit or `settings`."""
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Record accurate sizes for skewed blocks in very wide shuffles, so that AQE can split them.
        "spark.shuffle.accurateBlockSkewedFactor": "5",
        # Recording the Python call site of every column expression costs more than planning a small job.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Iterative jobs generate the same code in every iteration, and it exceeds the default codegen cache size.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # No job adds artifacts, and a per-session class loader makes compiling generated code much slower.
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def changed_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def parallelism(spark: SparkSession) -> int:
    """Return the shuffle partition count, used as the number of tasks needed to saturate the cluster."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small tables don't queue behind large ones.

    Results are returned in input order. The first error is raised once the running actions have finished.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(MAX_PARALLEL_ACTIONS) as pool:
        # Wrap each action separately: each thread needs its own copy of the caller's job group and tags.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently using `map_in_parallel`."""
    return map_in_parallel(spark, lambda action: action(), actions)
