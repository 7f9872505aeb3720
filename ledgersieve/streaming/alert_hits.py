"""Screen a stream of transfers against a stream of alerts.

An alert may arrive after the transfers it applies to, or move an account's alert day earlier. A stream-stream
join would have to keep every transfer in state to handle that, so this job stores daily totals per account instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgersieve.config import LedgerSettings
from ledgersieve.functions.aggregates import total
from ledgersieve.operators.ledger import explode_distinct_endpoints, normalise
from ledgersieve.sources.store import Warehouse
from ledgersieve.sources.workspace import cached
from ledgersieve.streaming.sinks import for_each_batch, lacks_batch
from ledgersieve.streaming.state import N_BUCKETS, AccountState

_WATCHLIST = "alert_watchlist"


def screen_transfers(
    transfers: DataFrame,
    alerts: DataFrame,
    ledger_settings: LedgerSettings,
    warehouse: Warehouse,
    n_buckets: int = N_BUCKETS,
) -> DataStreamWriter:
    """Maintain totals of the transfers each alerted account sent or received on or after its alert day."""
    watchlist = warehouse.table(_WATCHLIST)
    activity_state = AccountState(
        warehouse.table("daily_activity"), ("acct", "day"), n_buckets
    )
    events = (
        explode_distinct_endpoints(normalise(transfers, ledger_settings))
        .selectExpr(
            "acct",
            "txn_date AS day",
            "false AS is_alert",
            "1L AS n_rows",
            "txn_amt_ntd AS amt",
        )
        .union(alerts.selectExpr("acct", "event_date", "true", "0L", "NULL"))
        .dropna(subset=["acct", "day"])
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not lacks_batch(watchlist, batch_id):
            return
        with cached(_daily_totals(batch_df)) as daily_df:
            if lacks_batch(activity_state.table, batch_id):
                activity_state.update(
                    _daily_totals(activity_state.with_stored(daily_df)), batch_id
                )
            watchlist.upsert(
                _build_watchlist_rows(activity_state.rows_for(daily_df.select("acct"))),
                key=["acct"],
                batch_id=batch_id,
            )

    return for_each_batch(events, watchlist, process_batch)


def post_alert_hits(warehouse: Warehouse) -> DataFrame:
    """Return accounts with transfers on or after their alert day, as recorded so far by :func:`screen_transfers`."""
    return warehouse.table(_WATCHLIST).read().filter("n_hits > 0")


def _daily_totals(events: DataFrame) -> DataFrame:
    aggregates = (
        F.bool_or("is_alert").alias("is_alert"),
        F.sum("n_rows").alias("n_rows"),
        total("amt").alias("amt"),
    )
    return events.groupBy("acct", "day").agg(*aggregates)


def _build_watchlist_rows(daily_df: DataFrame) -> DataFrame:
    """Build watchlist rows from the full history of a set of accounts, with at most one row per account and day."""
    with_alert_day = daily_df.withColumn(
        "alert_day", F.expr("min(if(is_alert, day, NULL)) OVER (PARTITION BY acct)")
    )
    aggregates = (
        "sum(n_rows) AS n_hits",
        "sum(amt) AS hit_amt",
        "max(if(n_rows > 0, day, NULL)) AS last_hit_day",
    )
    return (
        with_alert_day.filter("day >= alert_day")
        .groupBy("acct", "alert_day")
        .agg(*map(F.expr, aggregates))
    )
