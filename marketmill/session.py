"""Spark session configuration and concurrent execution of independent Spark actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12

# By default, AQE skips skew join optimisation when it would introduce an extra shuffle.
# One order, customer or seller can account for a large share of a table, so the shuffle is always worth it here.
SESSION_DEFAULTS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def get_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Cluster sizing is left to ``spark-submit``."""
    builder = (
        SparkSession.builder.appName("marketmill")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config(map=dict(options or {}))
    )
    return apply_session_defaults(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_session_defaults(spark: SparkSession) -> SparkSession:
    """Apply :data:`SESSION_DEFAULTS` to a session without overriding options that are already set."""
    for name, value in SESSION_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Set session options within a ``with`` block, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in options}
    for name, value in options.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    after: Mapping[Item, Iterable[Item]] | None = None,
) -> dict[Item, Result]:
    """Run ``action`` on the items concurrently, so that small jobs don't leave the cluster idle.

    ``after`` maps an item to its dependencies, which must precede it in ``items``. An item waits for its dependencies
    and is skipped if any of them fails. All other actions run to completion before the first failure is raised.
    Worker threads inherit job groups and tags.
    """
    futures: dict[Item, Future] = {}

    def run_after_dependencies(item: Item) -> Result:
        for dependency in (after or {}).get(item, ()):
            futures[dependency].result()
        return action(item)

    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        for item in items:
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(run_after_dependencies), item
            )
    return {item: future.result() for item, future in futures.items()}
