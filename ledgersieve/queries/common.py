"""Intermediate results shared by many queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.config import LedgerSettings, Settings
from ledgersieve.operators.ledger import (
    get_earliest_alert_days,
    convert_currency,
    add_default_columns,
    drop_post_alert_transfers,
    normalise,
    prepare_ledger,
)
from ledgersieve.operators.matrix import FeatureMatrix
from ledgersieve.operators.skew import HotKeys, LookupTable
from ledgersieve.operators.subgraph import TransferGraph, candidate_graph, seed_accounts
from ledgersieve.plans.vectors import build_labelled_vectors
from ledgersieve.sources.deliveries import read_delivery
from ledgersieve.sources.landing import land_lines
from ledgersieve.sources.tables import Tables
from ledgersieve.sources.workspace import checkpoint, new_temp_path
from ledgersieve.streaming.sources import batch_number

MERGE_BATCHES = 2


def converted_ledger(tables: Tables) -> DataFrame:
    """Return all transfers with NTD amounts and hours, without applying the leakage filter."""
    return normalise(tables.transfers, tables.ledger_rules)


def guarded_ledger(tables: Tables) -> DataFrame:
    """Return the transfers that precede any alert on either account, with NTD amounts and hours."""
    return prepare_ledger(tables.transfers, tables.alerts, tables.ledger_rules)


def guarded_transfers(tables: Tables) -> DataFrame:
    """Return the same rows as :func:`guarded_ledger`, for queries that do not need currency conversion."""
    return drop_post_alert_transfers(
        add_default_columns(tables.transfers), tables.alerts
    )


def labelled_matrix(tables: Tables, settings: Settings = Settings()) -> FeatureMatrix:
    """Build and materialise the label and tabular feature vector of every account."""
    settings = tables.configured(settings)
    ledger = prepare_ledger(tables.transfers, tables.alerts, settings.ledger)
    return build_labelled_vectors(ledger, tables.alerts, settings.risk)


def current_transfers(tables: Tables) -> DataFrame:
    """Union the historical and newly delivered transfers, each with its NTD amount."""
    history = convert_currency(
        add_default_columns(tables.transfers), tables.ledger_rules.rates
    )
    return history.unionByName(
        read_valid_feed_rows(tables, "transfers"), allowMissingColumns=True
    )


def candidates(tables: Tables) -> DataFrame:
    return seed_accounts(tables.alerts, tables.targets)


def transfer_graph(
    tables: Tables, filtered_ledger: DataFrame | None = None
) -> TransferGraph:
    """Build the leakage-filtered one-hop subgraph around alerted and target accounts.

    By default, ``from_acct`` and ``to_acct`` are the only ledger columns kept on the edges.
    """
    if filtered_ledger is None:
        filtered_ledger = guarded_transfers(tables).select("from_acct", "to_acct")
    # The edges are evaluated lazily, so materialise with a checkpoint, which Spark cleans up once it is unreferenced.
    reusable_ledger = (
        filtered_ledger
        if LookupTable(get_earliest_alert_days(tables.alerts)).is_small
        else checkpoint(filtered_ledger)
    )
    return candidate_graph(
        reusable_ledger, candidates(tables), HotKeys(tables.transfers)
    )


def restore_feed_files(tables: Tables, feed: str) -> str:
    """Restore one feed's CSV files from ``csv_lines`` into a new directory and return its path."""
    return land_lines(
        tables.csv_lines.filter(F.col("feed") == feed),
        new_temp_path(tables.spark, "delivery"),
    )[feed]


def read_valid_feed_rows(tables: Tables, feed: str) -> DataFrame:
    """Read the valid rows from one feed's CSV files."""
    rules = tables.ledger_rules if feed == "transfers" else LedgerSettings()
    return read_delivery(
        tables.spark, restore_feed_files(tables, feed), feed, rules
    ).rows


def split_into_batches(df: DataFrame, key: str) -> list[DataFrame]:
    """Split ``df`` into batches, keeping rows with the same ``key`` in the same batch."""
    return [
        df.filter(batch_number(MERGE_BATCHES, key) == batch)
        for batch in range(MERGE_BATCHES)
    ]
