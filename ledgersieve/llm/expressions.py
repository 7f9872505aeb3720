"""Column expressions shared by the text operators. All of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at every use inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>`` that is sent to the JVM in a single call, regardless of its length."""
    return F.from_json(F.lit(str([int(value) for value in values])), "array<bigint>")


def count_at_most(sorted_array: Column, value: Column) -> Column:
    """Count the elements ``<= value`` in an ascending array using binary search. Returns 0 for a null value."""
    highest_bit = F.log2(F.greatest(F.size(sorted_array), F.lit(1)) + 0.5).cast("int")

    def search_step(count: Column, bit: Column) -> Column:
        next_count = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.get(sorted_array, next_count - 1) <= value, next_count
        ).otherwise(count)

    return F.aggregate(F.sequence(highest_bit, F.lit(0)), F.lit(0), search_step)


def intersection_size(a: Column, b: Column) -> Column:
    """Count the elements common to two duplicate-free arrays.

    Uses ``array_except``, which builds one hash set, whereas ``array_intersect`` builds two.
    """
    return (F.size(a) - F.size(F.array_except(a, b))).cast("bigint")


def unpack_ids(packed: Column) -> Column:
    """Decode token ids to ``array<bigint>`` from the little-endian uint32 format that the tokenizers write."""

    def decode_token(hex_digits: Column) -> Column:
        return F.conv(
            F.concat(*(F.substring(hex_digits, start, 2) for start in (7, 5, 3, 1))),
            16,
            10,
        ).cast("bigint")

    return F.transform(
        F.regexp_extract_all(F.hex(packed), F.lit(".{8}"), 0), decode_token
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
