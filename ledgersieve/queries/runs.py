"""Thresholds, decisions and metrics for the screening runs that are logged in ``run_scores``."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgersieve.config import ThresholdSettings
from ledgersieve.operators import evaluation, thresholds
from ledgersieve.plans.evidence import CaseEvidence
from ledgersieve.plans.registers import DecisionRegister
from ledgersieve.queries.common import converted_ledger, split_into_batches
from ledgersieve.sources.decisions import Submission, read_decisions, write_decisions
from ledgersieve.sources.store import Warehouse
from ledgersieve.sources.tables import Tables
from ledgersieve.sources.workspace import checkpoint, new_temp_path

# Alert budget for a team with about 20% more review capacity than the default.
WIDER_BUDGET = ThresholdSettings(budget=(195, 205), preferred=(198, 202))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation precision, recall and F1 at every distinct score, per run."""
    return evaluation.precision_recall_curve(
        evaluation.filter_validation_rows(_labelled_scores(spark, data_dir))
    )


def validation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation ROC AUC, average precision, log loss and best F1, per run."""
    return evaluation.ranking_metrics(
        evaluation.filter_validation_rows(_labelled_scores(spark, data_dir))
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean score with the observed alert rate in ten equal-width score bins, per run."""
    return evaluation.score_calibration(_labelled_scores(spark, data_dir))


def threshold_sweep(
    spark: SparkSession, data_dir: str, rule: ThresholdSettings = ThresholdSettings()
) -> DataFrame:
    """Compute the flagged target count and validation F1 at each grid threshold, per run."""
    return thresholds.threshold_sweep(_labelled_scores(spark, data_dir), rule)


def select_alert_threshold(
    spark: SparkSession, data_dir: str, rule: ThresholdSettings = ThresholdSettings()
) -> DataFrame:
    """Select each run's threshold by best validation F1 within the alert budget, or use the fallback."""
    return thresholds.select_threshold(_labelled_scores(spark, data_dir), rule)


def threshold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's validation confusion matrix at the selected threshold, with its F1 and the unconstrained best."""
    scores_df = _labelled_scores(spark, data_dir)
    return thresholds.threshold_confusion(
        scores_df, thresholds.select_threshold(scores_df)
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top-scoring unalerted targets, up to the alert budget, with their sent and received totals."""
    tables = Tables(spark, data_dir)
    return thresholds.review_queue(
        tables.run_scores,
        tables.alerts,
        converted_ledger(tables),
        ThresholdSettings.budget[1],
    )


def publish_decisions(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    run_date: datetime.date | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Label every run's targets, publish them as a dated CSV and return the written rows."""
    decisions_df = _decisions(spark, data_dir)
    folder = folder or new_temp_path(spark, "decisions")
    run_date = run_date or datetime.date.today()
    return read_decisions(
        spark,
        write_decisions(decisions_df, folder, run_date, single_file),
        decisions_df.schema,
    )


def preview_budget_change(
    spark: SparkSession, data_dir: str, revised_rule: ThresholdSettings = WIDER_BUDGET
) -> DataFrame:
    """Return the accounts whose flags would change under another alert budget, using an unpublished draft."""
    scores_df = _labelled_scores(spark, data_dir)
    submission = Submission(
        spark, new_temp_path(spark, "decisions"), datetime.date.today()
    )
    submission.publish(submission.write_draft(_decisions(spark, data_dir)))
    revised_df = thresholds.apply_threshold(
        scores_df, thresholds.select_threshold(scores_df, revised_rule)
    )
    return submission.changes(submission.write_draft(revised_df), revised_df.schema)


def merge_decision_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all runs' decisions in batches and return each account's latest label and flag history."""
    decisions_df = checkpoint(_decisions(spark, data_dir))
    register = DecisionRegister(Warehouse.scratch(spark, "decisions"))
    for batch_df in split_into_batches(decisions_df, "run_id"):
        register.merge(batch_df)
    return register.table.read()


def export_case_evidence(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all transfers of accounts flagged in their latest run, with counterparty alert flags and running totals."""
    tables = Tables(spark, data_dir)
    evidence = CaseEvidence(Warehouse.scratch(spark, "cases", folder))
    flagged_df = merge_decision_register(spark, data_dir).filter("latest_label = 1")
    return evidence.export(
        flagged_df.selectExpr("acct", "latest_run AS run_id"),
        converted_ledger(tables),
        tables.alerts,
    )


def _labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return evaluation.label_scores(tables.run_scores, tables.alerts)


def _decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    scores_df = _labelled_scores(spark, data_dir)
    return thresholds.apply_threshold(scores_df, thresholds.select_threshold(scores_df))
