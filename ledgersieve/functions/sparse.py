"""Sparse vectors stored as arrays of non-zero ``(position, value)`` entries, sorted by position.

The vector size is not stored per row. Functions take and return SQL strings, except ``to_ml_vector``, which
returns a Column.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def entry(position: str | int, value: str) -> str:
    return f"named_struct('position', {position}, 'value', {value})"


def filter_nonzero(entries: str) -> str:
    return f"filter({entries}, entry -> entry.value <> 0)"


def from_dense(values: str, start: int = 0) -> str:
    """Convert a dense array to sparse entries, numbering positions from ``start``."""
    return filter_nonzero(
        f"transform({values}, (element, i) -> {entry(f'{start} + i', 'element')})"
    )


def to_dense(entries: str, size: int, zero: str = "0D") -> str:
    """Convert to a dense array of length ``size`` in linear time by zero-filling the gap before each entry."""
    gap = f"entry.position - coalesce(get({entries}, i - 1).position, -1) - 1"
    filled = f"flatten(transform({entries}, (entry, i) -> array_append(array_repeat({zero}, {gap}), entry.value)))"
    n_trailing_zeros = (
        f"{size} - coalesce(try_element_at({entries}, -1).position, -1) - 1"
    )
    return f"concat({filled}, array_repeat({zero}, {n_trailing_zeros}))"


def one_hot(position: str, size: int) -> str:
    """One-hot encode ``position`` as a dense array of length ``size``. A null position gives all zeros."""
    encoded = f"concat(array_repeat(0D, {position}), array(1D), array_repeat(0D, {size} - {position} - 1))"
    return f"coalesce({encoded}, array_repeat(0D, {size}))"


def to_ml_vector(entries: str, size: int) -> Column:
    """Convert entries to an MLlib ``SparseVector`` via JSON, as no other Spark built-in function can create one."""
    fields = f"'type', 0Y, 'size', {size}, 'indices', {entries}.position, 'values', {entries}.value"
    vector_json = F.expr(f"to_json(named_struct('vector', named_struct({fields})))")
    return F.from_json(vector_json, StructType([StructField("vector", VectorUDT())]))[
        "vector"
    ]
