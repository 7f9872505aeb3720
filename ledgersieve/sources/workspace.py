"""Intermediate results, stored under ``spark.checkpoint.dir`` so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgersieve.session import session_settings
from ledgersieve.sources.files import temporary_folder, unique_name

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Applied while writing a step of a long job: force skew join optimization regardless of the session config,
# and delete the step's shuffle files as soon as its output is written.
STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **SHUFFLE_CLEANUP,
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's checkpoint directory. Only local sessions may leave it unconfigured."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        # Spark qualifies the path with a scheme and adds a subdirectory for the application.
        if f"{urlparse(configured_dir).path.rstrip('/')}/" not in (current_dir or ""):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgersieve-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(prefix)}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the checkpoint directory and truncate the lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def snapshot(rows: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet, which allows column pruning and gives the planner size statistics."""
    spark = rows.sparkSession
    path = f"{parent_dir or get_checkpoint_dir(spark)}/{unique_name('snapshot')}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Attach SQL aggregates that are evaluated by the first action on the returned DataFrame. Nulls become 0."""
    observation = Observation()
    metrics = [
        F.expr(f"coalesce({aggregate}, 0) AS {name}")
        for name, aggregate in aggregates.items()
    ]
    return rows.observe(observation, *metrics), observation


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate SQL aggregates over them in the same pass."""
    rows, observation = observe_metrics(rows, **aggregates)
    return checkpoint(rows), observation.get


class ScratchSpace(ExitStack):
    """Context manager that stores a job's intermediate results as snapshots and deletes them on exit."""

    def __init__(self) -> None:
        super().__init__()
        self._folders: dict[DataFrame, ExitStack] = {}

    def write(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a snapshot that stays readable until it is released or the context exits."""
        spark = rows.sparkSession
        cleanup_stack = self.enter_context(ExitStack())
        with session_settings(spark, STEP_SETTINGS):
            snapshot_df = snapshot(
                rows,
                cleanup_stack.enter_context(
                    temporary_folder(spark, get_checkpoint_dir(spark))
                ),
            )
        self._folders[snapshot_df] = cleanup_stack
        return snapshot_df

    def write_counting(
        self, rows: DataFrame, condition: str = "true"
    ) -> tuple[DataFrame, int]:
        """Like :meth:`write`, but also count the rows matching a SQL condition in the same pass."""
        rows, observation = observe_metrics(rows, n_rows=f"count_if({condition})")
        return self.write(rows), observation.get["n_rows"]

    def cache(self, rows: DataFrame) -> DataFrame:
        """Cache ``rows`` until the context exits. Unlike :meth:`write`, this preserves partitioning."""
        return self.enter_context(cached(rows))

    def release(self, *snapshots: DataFrame) -> None:
        """Delete snapshots that are no longer needed. DataFrames not written by this instance are ignored."""
        for snapshot_df in snapshots:
            if snapshot_df in self._folders:
                self._folders.pop(snapshot_df).close()

    @staticmethod
    def result(rows: DataFrame) -> DataFrame:
        """Write the final result as a snapshot that is not deleted on exit."""
        with session_settings(rows.sparkSession, STEP_SETTINGS):
            return snapshot(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize_cache(rows: DataFrame) -> DataFrame:
    """Materialize a cached DataFrame. Downstream plans only know its partitioning once it is materialized."""
    rows.select().write.format("noop").mode("append").save()
    return rows


def drop_shuffle_files(rows: DataFrame) -> None:
    """Delete the shuffle files upstream of a cached DataFrame. They are recomputed from lineage if the cache is lost."""
    rdd = rows.select()._jdf.queryExecution().toRdd()
    while not rdd.getStorageLevel().isValid() and rdd.dependencies().nonEmpty():
        rdd = rdd.dependencies().head().rdd()
    rdd.cleanShuffleDependencies(True)


@contextmanager
def superseding(cache_stack: ExitStack, rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and, on exit, release the earlier caches in ``cache_stack``.

    The ``with`` block must materialize the new cache.
    """
    with cache_stack.pop_all():
        yield cache_stack.enter_context(cached(rows))
        drop_shuffle_files(rows)
