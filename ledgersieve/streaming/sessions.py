"""Streaming sessionization: group each payer's transfers into sessions separated by inactivity gaps.

Spark's session windows either drop late rows or re-emit every session with each micro-batch. This job uses the
stored sessions as its state instead: each micro-batch re-merges only the sessions of the payers it contains, so
an arbitrarily late row can still merge two sessions.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgersieve.config import BASE_DATE, LedgerSettings
from ledgersieve.functions.clock import to_timestamp
from ledgersieve.operators.ledger import normalise
from ledgersieve.operators.patterns import merge_sessions, session_fragments
from ledgersieve.sources.store import StoredTable
from ledgersieve.sources.workspace import cached
from ledgersieve.streaming.sinks import for_each_batch, lacks_batch
from ledgersieve.streaming.state import N_BUCKETS, AccountState


def track_sessions(
    transfers: DataFrame,
    ledger_settings: LedgerSettings,
    table: StoredTable,
    max_gap_seconds: int = 1800,
    n_buckets: int = N_BUCKETS,
) -> DataStreamWriter:
    """Maintain every payer's sessions, including short ones, since later transfers may extend them."""
    state = AccountState(table, n_buckets=n_buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not lacks_batch(table, batch_id):
            return
        with cached(session_fragments(batch_df, max_gap_seconds)) as fragments:
            state.update(
                merge_sessions(state.with_stored(fragments), max_gap_seconds), batch_id
            )

    return for_each_batch(normalise(transfers, ledger_settings), table, process_batch)


def busy_sessions(
    table: StoredTable, min_transfers: int = 3, base_date: datetime.date = BASE_DATE
) -> DataFrame:
    """Return the stored sessions with at least ``min_transfers`` transfers."""
    timestamp_cols = (
        to_timestamp(F.col(f"{bound}_instant"), base_date).alias(f"{bound}_at")
        for bound in ("first", "last")
    )
    return (
        table.read()
        .filter(F.col("n_rows") >= min_transfers)
        .select("acct", *timestamp_cols, "n_rows", "amt_sum")
    )
