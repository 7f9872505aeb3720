"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from ledgersieve.session import session_settings, shuffle_partitions
from ledgersieve.sources.workspace import SHUFFLE_CLEANUP, checkpoint_with_metrics

# Fraction of rows sampled to detect hot keys. Sampling only affects partitioning, never results.
SAMPLE_SHARE = 0.01
# Minimum target shard size for a hot key. A single task processes this many rows almost instantly.
MIN_SHARD_ROWS = 25_000
# Safety factor applied to size estimates from compressed files before comparing them with the broadcast threshold.
COMPRESSION_FACTOR = 20

# Target size of a stored table's hash buckets, and bounds on the bucket count.
BUCKET_BYTES = 256 << 20
LEAST_BUCKETS, MOST_BUCKETS = 16, 1 << 14

# Compressed rows expand about 10x in a sort or hash table. A task with this much input does not spill.
TASK_BYTES = 16 << 20
_TASK_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# Each key sets four bits in one 64-bit word of a Bloom filter. The false positive rate is about 1 in 200 at
# KEYS_PER_WORD. Above MOST_KEYS_PER_WORD it reaches 1 in 6, which no longer justifies a second scan of the rows.
KEYS_PER_WORD, MOST_KEYS_PER_WORD = 4, 16
_WORD_ROW_BYTES = 16

SALT = "_salt"
ACCOUNT_COLUMN_PREFIXES = {"from_acct": "from_", "to_acct": "to_"}


class HotKeys:
    """Shard counts for salting the hot values of the key columns, so that no shard dominates a shuffle.

    With P shuffle partitions, only the P most frequent keys can exceed the average partition size, so at most P
    keys are recorded and broadcast regardless of data volume. Detection is lazy: it runs once, and only if a join
    needs it. Detect hot keys on a job's stored input and reuse them for every join in that job.
    """

    def __init__(
        self, rows: DataFrame, columns: Iterable[str] = ACCOUNT_COLUMN_PREFIXES
    ):
        if rows.isStreaming:
            raise ValueError(
                "a stream cannot be sampled; pass the hot keys of its stored history"
            )
        self._keys = rows.select(*columns)
        self._partitions = shuffle_partitions(rows.sparkSession)

    @cached_property
    def shards(self) -> dict[object, int]:
        top_keys = (
            self._rows_per_key()
            .toDF("key", "n_rows")
            .orderBy(F.desc("n_rows"))
            .take(self._partitions)
        )
        target_size = sum(count for _, count in top_keys) / (4 * self._partitions)
        shard_size = max(target_size, MIN_SHARD_ROWS)
        return {
            key: math.ceil(count / shard_size)
            for key, count in top_keys
            if count > shard_size
        }

    def _rows_per_key(self) -> DataFrame:
        sampled_keys = self._keys.sample(SAMPLE_SHARE, seed=0).select(
            F.explode(F.array("*"))
        )
        return sampled_keys.dropna().groupBy("col").agg(F.count("*") / SAMPLE_SHARE)

    @cached_property
    def _table(self) -> DataFrame:
        entries_json = json.dumps(
            [
                {"_hot_key": key, "_shards": n_shards}
                for key, n_shards in self.shards.items()
            ]
        )
        parsed = F.from_json(
            F.lit(entries_json),
            f"array<struct<_hot_key {self._keys.dtypes[0][1]}, _shards int>>",
        )
        return F.broadcast(
            self._keys.sparkSession.range(1, numPartitions=1).select(F.inline(parsed))
        )

    def covers(self, key: str) -> Column:
        """Return a predicate matching hot keys and null keys, since nulls can also cause skew."""
        return F.isnull(key) | F.col(key).isin(list(self.shards))

    def spread(self, rows: DataFrame, key: str, by: Column) -> DataFrame:
        """Add a salt column that assigns each row to one shard of its key. Null keys are salted as well."""
        n_shards = F.when(F.isnull(key), self._partitions).otherwise(F.col("_shards"))
        return (
            self._with_shards(rows, key)
            .withColumn(SALT, F.pmod(by, n_shards).cast("int"))
            .drop("_shards")
        )

    def replicate(self, table: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        salts = F.expr("explode(sequence(0, int(_shards) - 1))")
        return self._with_shards(table, key).withColumn(SALT, salts).drop("_shards")

    def _with_shards(self, rows: DataFrame, key: str) -> DataFrame:
        if not self.shards:
            return rows.withColumn("_shards", F.lit(1))
        joined = rows.join(self._table, F.col(key) == F.col("_hot_key"), "left")
        return joined.drop("_hot_key").fillna({"_shards": 1})


class ExactHotKeys(HotKeys):
    """Hot keys derived from a table of exact row counts per key instead of a sample."""

    def __init__(self, counts: DataFrame):
        super().__init__(counts, counts.columns[:1])
        self._counts = counts

    def _rows_per_key(self) -> DataFrame:
        return self._counts


class LookupTable:
    """A lookup table with one row per key, prepared for joins against data with skewed keys.

    The table is broadcast if it fits within ``spark.sql.autoBroadcastJoinThreshold``. Unless its files are tiny,
    its size is measured while checkpointing it. A larger table uses a shuffle join with the hot keys salted.
    Set ``reused`` to force a checkpoint if ``table`` will be read again afterwards.

    Set ``selective`` if most rows match no key in the table. If it is too large to broadcast, a Bloom filter of its
    keys is broadcast instead, and only the rows that pass are shuffled. A left join then scans the rows twice.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str = "acct",
        reused: bool = False,
        selective: bool = False,
    ):
        broadcast_threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
        self.key = key
        self.table = table
        self.is_small = (
            not reused
            and estimated_bytes(table) * COMPRESSION_FACTOR <= broadcast_threshold
        )
        self._filter_words = 0
        if not self.is_small:
            row_bytes_sql = " + ".join(
                _value_bytes_sql(column) for column in table.schema
            )
            self.table, metrics = checkpoint_with_metrics(
                table, n_bytes=f"sum({row_bytes_sql})", n_keys="count(*)"
            )
            self.is_small = metrics["n_bytes"] <= broadcast_threshold
            n_words = min(
                math.ceil(metrics["n_keys"] / KEYS_PER_WORD),
                broadcast_threshold // _WORD_ROW_BYTES,
            )
            if (
                selective
                and not self.is_small
                and metrics["n_keys"] <= n_words * MOST_KEYS_PER_WORD
            ):
                self._filter_words = n_words

    def attach(
        self,
        rows: DataFrame,
        on: str | None = None,
        how: str = "left",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join the table's non-key columns onto ``rows``, using column ``on`` as the join key."""
        return self.attach_each(rows, {on or self.key: ""}, how, hot)

    def attach_each(
        self,
        rows: DataFrame,
        prefixes: Mapping[str, str] = ACCOUNT_COLUMN_PREFIXES,
        how: str = "left",
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join the table once per join key in ``prefixes``, naming the added columns with that key's prefix.

        If ``hot`` is omitted, hot keys are detected from ``rows``, which evaluates ``rows`` an extra time.
        """
        hot_keys = None if self.is_small else hot or HotKeys(rows, prefixes)
        if not self._can_filter(rows, prefixes, how):
            return self._joined(rows, prefixes, how, hot_keys)
        flagged = self._mark_possible(rows, prefixes)
        joined = self._joined(
            flagged.filter("_possible").drop("_possible"), prefixes, how, hot_keys
        )
        if how != "left":
            return joined
        return joined.unionByName(
            flagged.filter("NOT _possible").drop("_possible"), allowMissingColumns=True
        )

    def _can_filter(self, rows: DataFrame, join_keys: Iterable[str], how: str) -> bool:
        """Check whether the Bloom filter applies. Key types must match for equal values to have equal hashes."""
        if not self._filter_words or how not in ("left", "inner", "left_semi"):
            return False
        return all(
            column.dataType == self.table.schema[self.key].dataType
            for column in rows.select(*join_keys).schema
        )

    def _mark_possible(self, rows: DataFrame, join_keys: Iterable[str]) -> DataFrame:
        """Probe the Bloom filter and add ``_possible``, which is false only if none of the row's keys is in the table."""

        def word_index(key: str) -> Column:
            return F.expr(
                f"pmod(shiftright(xxhash64({key}), 24), {self._filter_words})"
            )

        def bit_mask(key: str) -> Column:
            return F.expr(
                " | ".join(
                    f"shiftleft(1L, int(xxhash64({key}) >> {6 * n} & 63))"
                    for n in range(4)
                )
            )

        bloom_filter = self.table.groupBy(word_index(self.key).alias("_word")).agg(
            F.bit_or(bit_mask(self.key)).alias("_bits")
        )
        rows = rows.withColumn("_possible", F.lit(False))
        for key in join_keys:
            might_contain = F.isnotnull(key) & bit_mask(key).bitwiseAND(
                F.bitwise_not("_bits")
            ).eqNullSafe(0)
            probed = rows.join(
                F.broadcast(bloom_filter), word_index(key) == F.col("_word"), "left"
            )
            rows = probed.withColumn(
                "_possible", F.col("_possible") | might_contain
            ).drop("_word", "_bits")
        return rows

    def _joined(
        self,
        rows: DataFrame,
        prefixes: Mapping[str, str],
        how: str,
        hot_keys: HotKeys | None,
    ) -> DataFrame:
        for join_key, prefix in prefixes.items():
            table = self.table.toDF(
                *(
                    "_key" if name == self.key else prefix + name
                    for name in self.table.columns
                )
            )
            if hot_keys is None:
                rows = rows.join(F.broadcast(table), F.expr(f"{join_key} = _key"), how)
            else:
                # Salting by input partition ID also distributes duplicate rows, and is deterministic on task retry.
                table = hot_keys.replicate(table, "_key").withColumnRenamed(
                    SALT, "_key_salt"
                )
                rows = hot_keys.spread(rows, join_key, by=F.spark_partition_id())
                rows = rows.join(
                    table, F.expr(f"{join_key} = _key AND {SALT} = _key_salt"), how
                )
            rows = rows.drop("_key", "_key_salt", SALT)
        return rows


def estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def partitions_by_size(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, or more for large input files, whose size a shuffle doubles."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    relations = (scan.relation() for scan in scans)
    n_bytes = sum(
        relation.sizeInBytes()
        for relation in relations
        if relation.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return max(
        shuffle_partitions(rows.sparkSession), math.ceil(2 * n_bytes / TASK_BYTES)
    )


def bounded_task_settings(rows: DataFrame) -> AbstractContextManager[None]:
    """Temporarily cap task size, scale the partition count with ``rows``, and delete shuffle files after each action."""
    partition_conf = {"spark.sql.shuffle.partitions": str(partitions_by_size(rows))}
    return session_settings(
        rows.sparkSession,
        _capped_task_sizes(rows.sparkSession) | partition_conf | SHUFFLE_CLEANUP,
    )


def small_task_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file scan partitions and coalesced shuffle partitions at ``TASK_BYTES``."""
    return session_settings(spark, _capped_task_sizes(spark))


def _capped_task_sizes(spark: SparkSession) -> dict[str, str]:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    configured_sizes = {
        name: spark.conf.get(name, None) or str(TASK_BYTES)
        for name in _TASK_SIZE_SETTINGS
    }
    return {
        name: str(min(parse_bytes(size), TASK_BYTES))
        for name, size in configured_sizes.items()
    }


def estimate_bucket_count(stored_df: DataFrame) -> int:
    """Estimate the number of account hash buckets for a table expected to reach the size of ``stored_df``."""
    return min(
        max(LEAST_BUCKETS, math.ceil(estimated_bytes(stored_df) / BUCKET_BYTES)),
        MOST_BUCKETS,
    )


def _value_bytes_sql(column: StructField) -> str:
    """Build SQL that estimates the size in bytes of one value in a broadcast row."""
    name = f"`{column.name}`"
    data_type = column.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({name}), 0)"
    if isinstance(data_type, AtomicType):
        return "8L"
    element_type = data_type.elementType if isinstance(data_type, ArrayType) else None
    if isinstance(element_type, NumericType):
        return f"16L + 8L * coalesce(array_size({name}), 0)"
    if isinstance(element_type, StructType) and all(
        isinstance(field.dataType, NumericType) for field in element_type
    ):
        return f"16L + {16 + 8 * len(element_type)}L * coalesce(array_size({name}), 0)"
    return f"16L + coalesce(octet_length(to_json({name})), 0)"
