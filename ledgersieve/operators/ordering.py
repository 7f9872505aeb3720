"""Running totals, row numbering and top-k for groups too large for a single task.

A plain window function processes a whole group in one task. Here each group is first split into ordered buckets:
the window runs within each bucket, and offsets for preceding buckets are joined from a small table of bucket totals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.session import shuffle_partitions
from ledgersieve.sources.workspace import ScratchSpace, checkpoint_with_metrics

BUCKETS_PER_PARTITION = 4
MAX_BUCKETS = 1 << 15
SAMPLES_PER_BUCKET = 16
SORTED_BUCKET_ROWS = 50_000


def running_totals(
    rows: DataFrame, group: Sequence[str], value_col: str, measure_cols: Sequence[str]
) -> DataFrame:
    """Compute cumulative sums of ``measure_cols`` per group, in descending order of ``value_col``.

    Values must be unique within each group. For each measure ``m`` this adds ``m_running``, the sum over rows
    with an equal or greater value, and ``m_total``, the sum over the whole group. Bucket boundaries come from a
    bounded sample, so buckets are balanced regardless of the value distribution. Results are exact.
    """
    rows, metrics = checkpoint_with_metrics(rows, n_rows="count(*)")
    sample_fraction = min(
        1.0, SAMPLES_PER_BUCKET * _bucket_count(rows) / max(metrics["n_rows"], 1)
    )
    boundaries = sorted(
        row[0]
        for row in rows.select(value_col).sample(sample_fraction, seed=0).collect()
    )[::SAMPLES_PER_BUCKET]
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    bucketed = Bucketizer(
        splits=splits, inputCol=value_col, outputCol="_bucket"
    ).transform(rows)
    return _bucketed_running_totals(
        bucketed.withColumn("_bucket", F.expr("-int(_bucket)")),
        group,
        [F.desc(value_col)],
        measure_cols,
    )


def random_sort_key_sql(key: str, seed: int) -> str:
    """Return SQL for the seeded hash that :func:`add_shuffled_positions` sorts by. Ties are broken by the key."""
    return f"xxhash64({int(seed)}L, {key})"


def add_shuffled_positions(
    rows: DataFrame, group: Sequence[str], key: str, seed: int
) -> DataFrame:
    """Add a zero-based ``position`` within each group, in a pseudo-random order derived from the unique ``key``.

    The order depends only on the keys and seed, not on input partitioning. ``rows`` is read twice.
    """
    bucket_bits = (_bucket_count(rows) - 1).bit_length()
    sort_key_sql = random_sort_key_sql(key, seed)
    bucketed = rows.selectExpr(
        "*",
        f"{sort_key_sql} AS _draw",
        f"shiftright({sort_key_sql}, {64 - bucket_bits}) AS _bucket",
        "1L AS _row",
    )
    numbered = _bucketed_running_totals(bucketed, group, ["_draw", key], ["_row"])
    return numbered.select(*rows.columns, F.expr("_row_running - 1 AS position"))


def add_sorted_positions(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    n_rows: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add a zero-based ``position`` within each group. ``order_by`` must have no ties and group keys must be non-null.

    The ``n_rows`` rows are range-partitioned, which works for keys of any type. Range boundaries depend on sampling,
    so the partitions are materialised in ``scratch`` before they are counted and numbered. Results are exact.
    """
    n_buckets = min(math.ceil(n_rows / SORTED_BUCKET_ROWS), _bucket_count(rows))
    if n_buckets <= 1:
        row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
        return rows.withColumn("position", row_number.cast("bigint") - 1)
    bucketed = rows.repartitionByRange(n_buckets, *group, *order_by).withColumn(
        "_bucket", F.spark_partition_id()
    )
    numbered = _bucketed_running_totals(
        scratch.write(bucketed).withColumn("_row", F.lit(1)), group, order_by, ["_row"]
    )
    return numbered.select(*rows.columns, F.expr("_row_running - 1 AS position"))


def top_k_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark keeps only the top ``k`` rows per group
    in each input partition before the shuffle. For larger ``k``, a partial top-k per salted key is applied explicitly.
    """

    def take_top_k(
        candidates: DataFrame, partition_cols: Sequence[Column | str]
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)

    spark = rows.sparkSession
    if k > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(shuffle_partitions(spark)))
        rows = take_top_k(rows, [*group, salt])
    return take_top_k(rows, group)


def _bucket_count(rows: DataFrame) -> int:
    return min(
        BUCKETS_PER_PARTITION * shuffle_partitions(rows.sparkSession), MAX_BUCKETS
    )


def _bucketed_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    measure_cols: Sequence[str],
) -> DataFrame:
    bucket_keys = [*group, "_bucket"]
    group_window = Window.partitionBy(*group)
    preceding_buckets_window = group_window.orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        rows.groupBy(*bucket_keys)
        .agg(*(F.sum(name).alias(name) for name in measure_cols))
        .select(
            *bucket_keys,
            *(
                F.sum(name).over(preceding_buckets_window).alias(f"{name}_before")
                for name in measure_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measure_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"{name}_running": F.coalesce(f"{name}_before", F.lit(0))
        + F.sum(name).over(running_window)
        for name in measure_cols
    }
    return (
        rows.join(offsets, bucket_keys)
        .withColumns(running_cols)
        .drop("_bucket", *(f"{name}_before" for name in measure_cols))
    )
