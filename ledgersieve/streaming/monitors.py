"""Running aggregates over a stream of transfers.

Transfers can arrive weeks late and must not be dropped, so there is no watermark: a late row updates the
group it belongs to. Each micro-batch is partially aggregated on the map side before it reaches the state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ledgersieve.config import LedgerSettings, RiskSettings
from ledgersieve.functions.aggregates import total
from ledgersieve.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, to_timestamp
from ledgersieve.operators.ledger import (
    add_risk_signals,
    filter_non_self_transfers,
    normalise,
    prepare_ledger,
)
from ledgersieve.operators.partners import with_pair_key
from ledgersieve.operators.profiles import amount_stats, profile_by_side
from ledgersieve.operators.skew import HotKeys
from ledgersieve.sources.store import StoredTable
from ledgersieve.streaming.sinks import upsert_updates


def account_profiles(
    transfers: DataFrame,
    alerts: DataFrame,
    ledger_settings: LedgerSettings,
    risk_settings: RiskSettings,
    hot_keys: HotKeys,
    table: StoredTable,
) -> DataStreamWriter:
    """Maintain amount statistics and risk ratios per account and side, over the transfers kept by ``prepare_ledger``.

    ``hot_keys`` are the high-volume accounts in the stored history, used to mitigate join skew in ``prepare_ledger``.
    """
    aggregates = {
        "n_rows": F.expr("count(*)"),
        **amount_stats(),
        # Channel codes have low cardinality, so the set stays small even for a high-volume account.
        "ch_nuniq": F.expr("bigint(size(collect_set(channel_type)))"),
        "off_hours_ratio": F.avg("is_safe_hour"),
        "small_ratio": F.avg("is_small_txn"),
    }
    ledger = add_risk_signals(
        prepare_ledger(transfers, alerts, ledger_settings, hot_keys), risk_settings
    )
    return upsert_updates(
        profile_by_side(ledger, aggregates), table, key=["acct", "side"]
    )


def hourly_risk_volume(
    transfers: DataFrame,
    ledger_settings: LedgerSettings,
    risk_settings: RiskSettings,
    table: StoredTable,
) -> DataStreamWriter:
    """Maintain volume, high-risk currency counts and cross-bank counts per channel and event-time hour."""
    ledger = add_risk_signals(
        normalise(transfers.filter("txn_date IS NOT NULL"), ledger_settings),
        risk_settings,
    )
    hour_start_seconds = F.expr(
        f"txn_date * {SECONDS_PER_DAY}L + txn_hour * {SECONDS_PER_HOUR}"
    )
    volumes = ledger.groupBy(
        to_timestamp(hour_start_seconds, ledger_settings.base_date).alias("hour_start"),
        "channel_type",
    ).agg(
        F.expr("count(*) AS n_rows"),
        total("txn_amt_ntd").alias("amt_sum"),
        F.sum("is_high_risk_curr").alias("n_high_risk"),
        F.sum("is_cross_bank").alias("n_cross_bank"),
    )
    return upsert_updates(volumes, table, key=["hour_start", "channel_type"])


def partner_pairs(transfers: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Maintain each payer-payee pair's first and last transfer day, and the day it became bidirectional.

    Both directions share one state row, so the first reverse transfer updates both without a join.
    """
    keyed_transfers = with_pair_key(
        filter_non_self_transfers(transfers.filter("txn_date IS NOT NULL"))
    )
    pairs = keyed_transfers.groupBy("acct_lo", "acct_hi").agg(
        *(
            F.expr(
                f"{agg_func}(if({condition}, txn_date, NULL)) AS {direction}_{agg_func}"
            )
            for direction, condition in (
                ("fwd", "is_forward"),
                ("back", "NOT is_forward"),
            )
            for agg_func in ("count", "min", "max")
        )
    )
    directed_pairs = pairs.selectExpr(
        "stack(2, acct_lo, acct_hi, fwd_count, fwd_min, fwd_max, acct_hi, acct_lo, back_count, back_min, back_max)"
        " AS (from_acct, to_acct, n_rows, first_day, last_day)",
        "if(fwd_count > 0 AND back_count > 0, greatest(fwd_min, back_min), NULL) AS mutual_since",
    )
    return upsert_updates(
        directed_pairs.filter("n_rows > 0"), table, key=["from_acct", "to_acct"]
    )
