"""Build materialised feature vectors from a leakage-filtered ledger, cleaning up all intermediate data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersieve.config import RiskSettings
from ledgersieve.operators.accounts import label_accounts
from ledgersieve.operators.ledger import get_earliest_alert_days
from ledgersieve.operators.matrix import FeatureMatrix, build_feature_matrix
from ledgersieve.operators.profiles import account_features
from ledgersieve.operators.skew import HotKeys, LookupTable, bounded_task_settings
from ledgersieve.session import high_cardinality_agg_settings, session_settings
from ledgersieve.sources.workspace import ScratchSpace

# Ledger columns that no feature uses. The hour and NTD amount have already been derived.
_UNUSED_COLUMNS = (
    "txn_amt",
    "txn_time",
    "txn_date",
    "txn_date_converted",
    "from_event",
    "to_event",
)
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


def select_feature_inputs(filtered_ledger: DataFrame) -> DataFrame:
    """Drop the columns that no feature uses, so they are not shuffled or written."""
    return filtered_ledger.drop(*_UNUSED_COLUMNS)


def prepare_for_reuse(
    filtered_ledger: DataFrame, alerts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Materialise the ledger for reuse, unless the alerts can be broadcast, which makes recomputing it cheaper."""
    return (
        filtered_ledger
        if LookupTable(get_earliest_alert_days(alerts)).is_small
        else scratch.write(filtered_ledger)
    )


def build_labelled_vectors(
    filtered_ledger: DataFrame, alerts: DataFrame, rules: RiskSettings
) -> FeatureMatrix:
    """Build and materialise the label and tabular feature vector of every account."""
    spark = filtered_ledger.sparkSession
    with ScratchSpace() as scratch, bounded_task_settings(
        filtered_ledger
    ), high_cardinality_agg_settings(spark), session_settings(
        spark, _COMPRESSION_SETTINGS
    ):
        ledger = prepare_for_reuse(
            select_feature_inputs(filtered_ledger), alerts, scratch
        )
        features, vocabulary = account_features(
            ledger, rules, keep=scratch.cache, hubs=HotKeys(ledger)
        )
        return build_feature_matrix(
            label_accounts(features, alerts), vocabulary
        ).stored()
