"""Approximate queries that run in bounded memory, used to size a job before running it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.operators import sketches
from ledgersieve.operators.ledger import drop_post_alert_transfers
from ledgersieve.queries.common import candidates, converted_ledger, guarded_transfers
from ledgersieve.sources.store import Warehouse
from ledgersieve.sources.tables import Tables


def approx_partner_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct payees and payers per account."""
    return sketches.approx_partner_counts(guarded_transfers(Tables(spark, data_dir)))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles, grouped by channel and by whether an alerted account is involved."""
    tables = Tables(spark, data_dir)
    group_cols = ["channel_type", F.expr("from_alerted OR to_alerted AS touches_alert")]
    return sketches.approx_amount_quantiles(
        drop_post_alert_transfers(converted_ledger(tables), tables.alerts), group_cols
    )


def approx_hub_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that send or receive at least 0.2% of all transfers."""
    return sketches.approx_hub_accounts(Tables(spark, data_dir).transfers)


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of accounts within two hops of each alerted or target account."""
    tables = Tables(spark, data_dir)
    return sketches.approx_two_hop_reach(guarded_transfers(tables), candidates(tables))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative active accounts from stored daily summaries."""
    summaries = sketches.daily_activity_summaries(Tables(spark, data_dir).transfers)
    summary_table = (
        Warehouse.scratch(spark, "activity").table("daily_summaries").replace(summaries)
    )
    return sketches.active_accounts(summary_table.read())
