"""Balanced, stable sharding using Maglev consistent hashing (Eisenbud et al., 2016)."""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.expressions import long_array, unique_column_name

# With at least 100 slots per shard, the slot counts of any two shards differ by at most 1%.
DEFAULT_TABLE_SIZE = 65_537
# Keeps the broadcast lookup table under 100 MB.
MAX_TABLE_SIZE = 1 << 21


def build_lookup_table(
    shards: Sequence[int], size: int = DEFAULT_TABLE_SIZE
) -> list[int]:
    """Return the shard for each slot. In round-robin order, each shard takes the next free slot in its preference list.

    Slot counts differ by at most one between shards. A shard's preference list depends only on its id, so
    adding or removing a shard reassigns few slots other than its own.
    """
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % divisor == 0 for divisor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(f"there must be between 1 and {size} shards, all different")
    slot_to_shard: dict[int, int] = {}
    round_robin = itertools.cycle(
        [(shard, _iter_preferred_slots(shard, size)) for shard in sorted(shards)]
    )
    for shard, preferences in itertools.islice(round_robin, size):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[int],
    key_cols: Sequence[str] = ("doc_id",),
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Add ``slot``, derived from a hash of the key columns, and the ``shard`` it maps to. No shuffle is required.

    Rows with equal keys get the same shard. Null is treated as an ordinary key value.
    """
    slot_col = unique_column_name(df, "slot")
    shard_col = unique_column_name(df, "shard")
    entries = F.posexplode(long_array(build_lookup_table(shards, table_size)))
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        entries.alias(slot_col, shard_col)
    )
    joined_df = df.join(
        F.broadcast(lookup_df),
        F.pmod(F.xxhash64(*key_cols), F.lit(table_size)) == F.col(slot_col),
    )
    return joined_df.withColumns(
        {"slot": F.col(slot_col), "shard": F.col(shard_col).cast("int")}
    ).drop(slot_col, shard_col)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned into one ``shard=N`` directory per shard.

    Large shards are split across several tasks and files. Fails if ``output_dir`` already exists.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(output_dir)


def _iter_preferred_slots(shard: int, size: int) -> Iterator[int]:
    """Iterate over a shard's preference list. The fixed stride visits every slot once because ``size`` is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))
