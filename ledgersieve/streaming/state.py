"""Streaming state stored in a table, bucketed by account so that a micro-batch only touches the buckets it needs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.sources.store import StoredTable

N_BUCKETS = 16


class AccountState:
    """State keyed by ``acct`` and optional extra columns, hash-bucketed by account.

    An existing table keeps the ``n_buckets`` it was created with.
    """

    def __init__(
        self,
        table: StoredTable,
        key: Sequence[str] = ("acct",),
        n_buckets: int = N_BUCKETS,
    ):
        self.table = table
        self._key = key
        self._n_buckets = table.notes.get("n_buckets", n_buckets)
        self._bucket = F.pmod(F.xxhash64("acct"), F.lit(self._n_buckets))

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows matching ``keys_df``, which must include ``acct``. Other buckets are pruned."""
        buckets = [
            bucket for (bucket,) in keys_df.select(self._bucket).distinct().collect()
        ]
        return self.table.read(buckets, matching=keys_df.distinct())

    def with_stored(self, updates_df: DataFrame) -> DataFrame:
        """Union ``updates_df`` with the stored rows that have the same keys."""
        return (
            updates_df.unionByName(self.rows_for(updates_df.select(*self._key)))
            if self.table.exists()
            else updates_df
        )

    def update(self, df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            df, self._key, self._bucket, batch_id=batch_id, n_buckets=self._n_buckets
        )
