"""Queries for transfer-level risk signals, account-level features and model input vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.operators import evaluation, matrix, partners, profiles
from ledgersieve.operators.accounts import label_accounts
from ledgersieve.operators.ledger import (
    add_currency_signals,
    add_risk_signals,
    filter_complete_transfers,
)
from ledgersieve.operators.skew import HotKeys, bounded_task_settings
from ledgersieve.operators.vocabulary import (
    CATEGORY_COLUMNS,
    category_count_rows,
    fit_vocabulary,
)
from ledgersieve.plans.vectors import prepare_for_reuse
from ledgersieve.queries.common import (
    guarded_ledger,
    guarded_transfers,
    labelled_matrix,
)
from ledgersieve.sources.store import Warehouse
from ledgersieve.sources.tables import Tables
from ledgersieve.sources.workspace import ScratchSpace


def transfer_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leakage-filtered transfer with its currency, hour, channel, cross-bank and small-amount signals."""
    tables = Tables(spark, data_dir)
    return add_risk_signals(guarded_ledger(tables), tables.risk_rules).select(
        "from_acct",
        "to_acct",
        "txn_date",
        "txn_amt_ntd",
        "is_high_risk_curr",
        "curr_country_risk",
        "is_safe_hour",
        "channel_risk_score",
        "is_cross_bank",
        "is_small_txn",
    )


def account_flow_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's sent and received transfers: amounts, mean hour, channels, currencies and net flow."""
    with ScratchSpace() as scratch:
        return scratch.result(
            profiles.flow_profile(
                guarded_ledger(Tables(spark, data_dir)), scratch.cache
            )
        )


def account_category_counts(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count transfers by account, side and category value, and store the observed values as a vocabulary."""
    tables = Tables(spark, data_dir)
    with ScratchSpace() as scratch, bounded_task_settings(tables.transfers):
        transfers = guarded_transfers(tables).select(
            "from_acct", "to_acct", *CATEGORY_COLUMNS
        )
        ledger = prepare_for_reuse(transfers, tables.alerts, scratch)
        fit_vocabulary(ledger, path=vocabulary_path)
        return scratch.result(category_count_rows(ledger))


def category_vocabulary(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each category value in the leakage-filtered ledger with its vocabulary index and transfer count."""
    return fit_vocabulary(
        guarded_transfers(Tables(spark, data_dir)), path=vocabulary_path
    ).entries


def currency_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's share of transfers in high-risk currencies and its country risk."""
    tables = Tables(spark, data_dir)
    ledger = add_currency_signals(guarded_transfers(tables), tables.currency_rules)
    return profiles.join_profiles(
        *profiles.profile_sides(ledger, profiles.currency_risk_profile())
    )


def behaviour_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate off-hours, cross-bank and small transfers and channel risk per account."""
    tables = Tables(spark, data_dir)
    ledger = add_risk_signals(guarded_ledger(tables), tables.channel_rules)
    return profiles.join_profiles(
        *profiles.profile_sides(ledger, profiles.behaviour_profile())
    )


def partner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's distinct payees and payers, and compute the share that are other accounts."""
    return partners.partner_counts(guarded_transfers(Tables(spark, data_dir)))


def unreciprocated_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's payees and payers that have no transfer in the opposite direction."""
    ledger = filter_complete_transfers(guarded_transfers(Tables(spark, data_dir)))
    return partners.partner_counts(ledger, "unreciprocated").selectExpr(
        "acct",
        "from_total_partners AS n_payees",
        "to_total_partners AS n_payers",
        "from_oneway_partners AS oneway_payees",
        "to_oneway_partners AS oneway_payers",
        "from_oneway_ratio",
        "to_oneway_ratio",
    )


def account_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate leakage-filtered transfers by account pair, with totals per direction and a mutual-flow flag."""
    return partners.account_pairs(guarded_ledger(Tables(spark, data_dir)))


def model_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's label and feature vector, and write the feature order to the ``feature_names`` table."""
    feature_matrix = labelled_matrix(Tables(spark, data_dir))
    Warehouse.scratch(spark, "matrix", output_dir).table("feature_names").replace(
        feature_matrix.layout.names()
    )
    return feature_matrix.dense()


def feature_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's vector index and the number of accounts, total and alerted, with a non-zero value."""
    return matrix.feature_coverage(labelled_matrix(Tables(spark, data_dir)))


def target_scoring_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target row's feature vector in training order, zero-filled for accounts without history."""
    tables = Tables(spark, data_dir)
    return matrix.build_scoring_matrix(tables.targets, labelled_matrix(tables)).dense()


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class means and univariate ROC AUC for each named feature, with alerted accounts as positives."""
    tables = Tables(spark, data_dir)
    with ScratchSpace() as scratch, bounded_task_settings(tables.transfers):
        ledger = prepare_for_reuse(guarded_ledger(tables), tables.alerts, scratch)
        features = profiles.build_features_with_vocabulary(
            ledger, tables.risk_rules, None, scratch.cache, HotKeys(ledger)
        )
        return scratch.result(
            evaluation.feature_separation(label_accounts(features, tables.alerts))
        )
