"""Data quality and alert investigation reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators import activity, audits, partners, patterns
from ledgersieve.operators.ledger import drop_post_alert_transfers
from ledgersieve.operators.skew import bounded_task_settings
from ledgersieve.plans.registers import backfill_profiles
from ledgersieve.queries.common import converted_ledger, guarded_ledger
from ledgersieve.sources.store import Warehouse
from ledgersieve.sources.tables import Tables

SNAPSHOT_DAYS = (30, 60, 90, 120)


def ledger_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers affected by missing values, silently applied defaults and duplicates."""
    tables = Tables(spark, data_dir)
    report = audits.ledger_quality(
        tables.transfers, tables.ledger_rules, tables.channel_rules
    )
    with bounded_task_settings(tables.transfers):
        return (
            Warehouse.scratch(spark, "quality")
            .table("ledger_quality")
            .replace(report)
            .read()
        )


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts by conditions that can bias training, such as label leakage through graph membership."""
    tables = Tables(spark, data_dir)
    return audits.label_leakage(tables.transfers, tables.alerts, tables.targets)


def risk_volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of leakage-filtered volume and alerted-account involvement by channel, currency and hour."""
    tables = Tables(spark, data_dir)
    return audits.risk_volume_cube(
        drop_post_alert_transfers(converted_ledger(tables), tables.alerts)
    )


def post_alert_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each alerted account's transfers on or after its alert day."""
    tables = Tables(spark, data_dir)
    return activity.post_alert_activity(converted_ledger(tables), tables.alerts)


def activity_gap_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute min and max amounts and gaps between active days per account and side, to detect dormancy."""
    return activity.activity_gaps(guarded_ledger(Tables(spark, data_dir)))


def point_in_time_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill account profiles and labels as of each day in ``SNAPSHOT_DAYS``, without using later data."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "snapshots")
    return backfill_profiles(
        warehouse, guarded_ledger(tables), tables.alerts, SNAPSHOT_DAYS
    )


def rolling_account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day transfer counts, amounts and distinct payers per account and active day."""
    return activity.rolling_velocity(converted_ledger(Tables(spark, data_dir)))


def structuring_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payers that send five or more small transfers within 24 hours."""
    return patterns.structuring_bursts(converted_ledger(Tables(spark, data_dir)))


def rapid_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each payer's outgoing transfers made within an hour after an incoming transfer."""
    return patterns.rapid_pass_through(converted_ledger(Tables(spark, data_dir)))


def top_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top three payees and payers by amount, with their share of the total sent or received."""
    tables = Tables(spark, data_dir)
    return partners.top_counterparties(converted_ledger(tables), tables.alerts)
