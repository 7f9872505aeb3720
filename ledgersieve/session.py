"""SparkSession setup and tuning helpers. The jobs in this package also run in any other session."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs write a checkpoint per iteration; let Spark clean up the unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes building a wide plan four times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each application uses a single session, so disable isolation to avoid remote class lookups during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgersieve").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which the jobs use as a hint of the expected scale."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(
    spark: SparkSession, n_rows: int, least_rows: int, most_rows: int
) -> int:
    """Return a partition count for ``n_rows`` rows, with a minimum of two.

    Uses one partition per ``least_rows`` rows up to the core count, and more if needed to keep the average
    partition size within ``most_rows``.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(n_rows / least_rows)
    )
    return max(2, parallelism, math.ceil(n_rows / most_rows))


def round_up_to_cores(spark: SparkSession, n_tasks: int) -> int:
    """Round ``n_tasks`` up to a multiple of the core count if it exceeds it, to avoid idle cores in the last wave."""
    cores = min(spark.sparkContext.defaultParallelism, n_tasks)
    return cores * math.ceil(n_tasks / cores)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def fixed_partitioning(
    spark: SparkSession, n_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily apply settings for a job whose tables are all co-partitioned.

    With adaptive execution disabled, a checkpoint preserves its partitioning, so the next step can join it
    to the job's cached tables without shuffling either side.
    """
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.requireAllClusterKeysForCoPartition": "false",
    }
    return session_settings(spark, settings)


def high_cardinality_agg_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily disable the two-level aggregate hash map, whose first level mostly misses on near-unique keys."""
    return session_settings(
        spark, {"spark.sql.codegen.aggregate.map.twolevel.enabled": "false"}
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, so independent Spark jobs can use otherwise idle cores."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
