"""Duplicate detection for large sets of mostly unique hashes."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.operators.skew import HotKeys, bounded_task_settings
from ledgersieve.session import session_settings
from ledgersieve.sources.workspace import ScratchSpace

# Target number of hashes per list, small enough to sort within the CPU cache.
LIST_HASHES = 1 << 15
# By default, a task that collects more than 128 lists falls back to sort-based aggregation.
_OBJECT_HASH_AGG_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": str(1 << 17)
}


def find_duplicate_hashes(
    hashes_df: DataFrame, n_rows: int, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return a ``(bucket, size)`` row for each hash that occurs more than once across all columns, and the row count.

    Grouping by value would create a group and shuffle a row for nearly every hash. Instead, hashes are partitioned
    into lists and sorted so that duplicates are adjacent. Hot keys would skew the lists, so they are counted by value.
    """
    n_lists = max(1, math.ceil(n_rows * len(hashes_df.columns) / LIST_HASHES))
    with bounded_task_settings(hashes_df), session_settings(
        hashes_df.sparkSession, _OBJECT_HASH_AGG_CONF
    ):
        is_hot = HotKeys(hashes_df, hashes_df.columns).covers("bucket")
        values_df = hashes_df.select(
            F.stack(F.lit(len(hashes_df.columns)), *hashes_df.columns).alias("bucket")
        ).dropna()
        tagged_df = values_df.select(
            "bucket", F.when(is_hot, F.col("bucket")).alias("hot")
        )
        lists_df = tagged_df.groupBy("hot", F.pmod("bucket", F.lit(n_lists))).agg(
            F.expr("count(hot) AS n_hot"),
            F.expr("sort_array(collect_list(if(hot IS NULL, bucket, NULL))) AS sorted"),
        )
        duplicates_df = lists_df.selectExpr(
            "*", "posexplode_outer(sorted) AS (place, value)"
        ).filter("hot IS NOT NULL OR value = get(sorted, place - 1)")
        grouped_by_hash = duplicates_df.groupBy(
            F.coalesce("hot", "value").alias("bucket")
        )
        counts_df = grouped_by_hash.agg(
            F.expr("1 + sum(if(hot IS NULL, 1, n_hot - 1)) AS size")
        )
        return scratch.write_counting(counts_df.filter("size > 1"))
