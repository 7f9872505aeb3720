"""Ingest CSV deliveries into warehouse tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from ledgersieve.config import LedgerSettings
from ledgersieve.operators.accounts import label_accounts, flag_members
from ledgersieve.operators.audits import stage_counts
from ledgersieve.operators.ledger import attach_alert_dates, precedes_alerts
from ledgersieve.operators.profiles import (
    amount_stats,
    with_flow_balance,
    join_profiles,
    profile_sides,
)
from ledgersieve.schemas import FEEDS
from ledgersieve.session import map_concurrently
from ledgersieve.sources.deliveries import Delivery, read_delivery, require_files
from ledgersieve.sources.files import temporary_folder
from ledgersieve.sources.store import Warehouse
from ledgersieve.sources.workspace import get_checkpoint_dir

log = logging.getLogger(__name__)


def ingest_feed(
    warehouse: Warehouse, feed: str, path: str, rules: LedgerSettings = LedgerSettings()
) -> Delivery:
    """Load one feed's files into the ``<feed>`` and ``<feed>_quarantine`` tables and return the stored data."""
    spark = warehouse.spark
    with temporary_folder(spark, get_checkpoint_dir(spark)) as scratch_dir:
        delivery = read_delivery(spark, path, feed, rules, scratch_dir)
        quarantine_table = warehouse.table(f"{feed}_quarantine").replace(
            delivery.quarantine
        )
        feed_table = warehouse.table(feed).replace(delivery.rows)
    return replace(delivery, rows=feed_table.read(), quarantine=quarantine_table.read())


def ingest_all(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    rules: LedgerSettings = LedgerSettings(),
) -> dict[str, Delivery]:
    """Load all three feeds concurrently, after checking that each has at least one file."""
    for feed in FEEDS:
        require_files(warehouse.spark, paths[feed], feed)
    deliveries = map_concurrently(
        warehouse.spark,
        lambda feed: ingest_feed(warehouse, feed, paths[feed], rules),
        FEEDS,
    )
    return dict(zip(FEEDS, deliveries))


def profile_delivery(
    warehouse: Warehouse,
    paths: Mapping[str, str],
    rules: LedgerSettings = LedgerSettings(),
) -> DataFrame:
    """Ingest the three CSV feeds and write each account's pre-alert flows to the ``account_profiles`` table.

    The ``delivery_audit`` table counts the rows that were read, rejected and dropped by the leakage filter.
    """
    deliveries = ingest_all(warehouse, paths, rules)
    transfers, alerts, targets = (deliveries[feed].rows for feed in FEEDS)
    ledger = attach_alert_dates(transfers, alerts)
    aggregations = {name: amount_stats()[name] for name in ("txn_cnt", "amt_sum")}
    flows = with_flow_balance(
        join_profiles(*profile_sides(ledger.filter(precedes_alerts()), aggregations))
    ).drop("io_ratio")
    profiles = flag_members(label_accounts(flows, alerts), targets, "is_target")
    profiles_table = warehouse.table("account_profiles").replace(profiles)

    audit_dfs = {"transfers_dropped_by_guard": ledger.filter(~precedes_alerts())}
    for feed, delivery in deliveries.items():
        audit_dfs[f"{feed}_read"] = delivery.rows.select("file_id").union(
            delivery.quarantine.select("file_id")
        )
        audit_dfs[f"{feed}_rejected"] = delivery.quarantine
    audit_table = warehouse.table("delivery_audit").replace(
        stage_counts(audit_dfs).drop("n_cols")
    )
    log.info("delivered lines: %s", dict(sorted(audit_table.read().collect())))
    return profiles_table.read()
