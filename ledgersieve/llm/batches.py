"""Helpers for applying Python functions to a text column in size-bounded Arrow slices."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

Model = TypeVar("Model")

# A slice holds about this many bytes plus one text, so that working memory does not depend on Spark's batch size.
MAX_SLICE_BYTES = 1 << 19
# Spark keeps several off-heap copies of each batch. At the 64 MB default, these use more memory than all the slices.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set ``BATCH_SETTING`` on the session if unset. It is not restored, because Spark reads it at execution time."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive, non-empty slices of a string or binary array."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    starts = np.flatnonzero(
        np.diff(cumulative_bytes // MAX_SLICE_BYTES, prepend=-1)
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]


def map_slices(
    func: Callable[[pa.Array], pa.Array], texts: Column, return_type: str
) -> Column:
    """Apply ``func`` to each slice in an Arrow UDF. It must return one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_slices(batch))

    return F.arrow_udf(process_batches, return_type)(texts)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as an empty string."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def share(spark: SparkSession, model: Model) -> Broadcast[Model]:
    """Broadcast a bounded-size object together with its code, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_SelfContainedFunction(model))


class _SelfContainedFunction:
    def __init__(self, model: Any):
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
