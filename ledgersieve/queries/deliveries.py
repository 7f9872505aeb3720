"""Queries that ingest delivered CSV files and merge them into stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.plans.ingestion import ingest_all, ingest_feed, profile_delivery
from ledgersieve.plans.registers import (
    AccountStatistics,
    AlertRegister,
    retract_transfers,
)
from ledgersieve.plans.stages import prepare_stage
from ledgersieve.queries.common import (
    read_valid_feed_rows,
    restore_feed_files,
    split_into_batches,
)
from ledgersieve.sources import files
from ledgersieve.sources.deliveries import read_delivery
from ledgersieve.sources.landing import (
    OTHER_FEEDS,
    by_file_feed,
    file_feeds,
    land_lines,
)
from ledgersieve.sources.store import Warehouse
from ledgersieve.sources.tables import Tables


def load_input_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all three feeds and report each file's column count and valid and invalid row counts.

    Files from any other feed are validated as account lists and reported, but not loaded.
    """
    lines = Tables(spark, data_dir).csv_lines
    warehouse = Warehouse.scratch(spark, "delivery")
    feeds = file_feeds(lines)
    paths = land_lines(by_file_feed(lines, feeds), warehouse.path("files"))
    reports = [delivery.report() for delivery in ingest_all(warehouse, paths).values()]
    if files.exists(spark, paths[OTHER_FEEDS]):
        other_delivery = read_delivery(spark, paths[OTHER_FEEDS], "targets")
        warehouse.table(f"{OTHER_FEEDS}_quarantine").replace(other_delivery.quarantine)
        reports.append(
            other_delivery.report().drop("feed").join(feeds.table, "file_id")
        )
    return reduce(DataFrame.unionByName, reports)


def ingest_transfer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transfer files with differing schemas into one typed table, converting amounts to NTD."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "transfers")
    return ingest_feed(
        warehouse,
        "transfers",
        restore_feed_files(tables, "transfers"),
        tables.ledger_rules,
    ).rows


def ingest_alert_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest alert files, with or without alert dates, into one typed table."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "alerts")
    return ingest_feed(warehouse, "alerts", restore_feed_files(tables, "alerts")).rows


def ingest_target_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the lists of accounts to score into one table, keeping duplicates and dropping any label column."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "targets")
    return ingest_feed(warehouse, "targets", restore_feed_files(tables, "targets")).rows


def profile_accounts_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sent and received totals per account from raw delivered files, excluding post-alert transfers."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "delivery")
    return profile_delivery(
        warehouse,
        land_lines(tables.csv_lines, warehouse.path("files")),
        tables.ledger_rules,
    )


def merge_alert_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered alerts into the register of existing alerts and return the merge outcome per account."""
    tables = Tables(spark, data_dir)
    register = AlertRegister(Warehouse.scratch(spark, "alerts"))
    register.merge(tables.alerts)
    return register.merge(read_valid_feed_rows(tables, "alerts"))


def merge_transfer_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account statistics from the ledger, then update them incrementally with batches of delivered files."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "statistics")
    statistics = AccountStatistics(warehouse, tables.alerts, tables.ledger_rules)
    statistics.start(tables.transfers)
    for batch in split_into_batches(ingest_transfer_files(spark, data_dir), "file_id"):
        statistics.merge(batch)
    return statistics.read()


def retract_after_new_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete transfers invalidated by new alerts from the stored ledger and return the affected accounts."""
    tables = Tables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "ledger")
    prepare_stage(warehouse, tables.transfers, tables.alerts, tables.ledger_rules)
    return retract_transfers(warehouse, read_valid_feed_rows(tables, "alerts"))
