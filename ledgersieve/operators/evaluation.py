"""Evaluation metrics for separating alerted from non-alerted accounts, computed without binning or sampling scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgersieve.functions.scores import clip_scores, f1_score
from ledgersieve.operators.accounts import flag_members_skew_safe
from ledgersieve.operators.ordering import running_totals

RUN_KEY = ("run_id",)

# Mann-Whitney form of ROC AUC: each positive counts 1 per lower-scored negative and 0.5 per tied negative.
_ROC_AUC_SQL = (
    "try_divide(sum(positives * (negatives_total - negatives_running + negatives / 2)),"
    " double(sum(positives)) * sum(negatives)) AS roc_auc"
)


def label_scores(scores: DataFrame, alerts: DataFrame) -> DataFrame:
    """Add ``label`` to score rows, which may contain duplicate or null accounts."""
    return flag_members_skew_safe(scores, alerts, "label").withColumn(
        "label", F.expr("int(label)")
    )


def filter_validation_rows(scores: DataFrame) -> DataFrame:
    return scores.filter("cohort = 'validation'")


def cumulative_counts(
    labelled_scores: DataFrame, group_cols: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Count ``positives`` and ``negatives`` per group and distinct ``score``, with running and group totals."""
    counts = labelled_scores.groupBy(*group_cols, "score").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    return running_totals(counts, group_cols, "score", ["positives", "negatives"])


def add_f1_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 to rows with ``tp``, ``fp`` and ``positives_total``."""
    precision = F.expr("try_divide(tp, tp + fp)")
    recall = F.expr("coalesce(try_divide(tp, positives_total), 1)")
    return counts.withColumns(
        {"precision": precision, "recall": recall, "f1": f1_score(precision, recall)}
    )


def precision_recall_curve(
    labelled_scores: DataFrame, group_cols: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Return one curve point per group and distinct score, using that score as an inclusive threshold."""
    counts = cumulative_counts(labelled_scores, group_cols).selectExpr(
        *group_cols,
        "score AS threshold",
        "positives_running AS tp",
        "negatives_running AS fp",
        "positives_total",
    )
    return add_f1_metrics(counts).drop("positives_total")


def ranking_metrics(
    labelled_scores: DataFrame, group_cols: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute ROC AUC, average precision, log loss and the best F1 over all thresholds for each group."""
    counts = cumulative_counts(labelled_scores, group_cols).selectExpr(
        "*", "positives_running AS tp", "negatives_running AS fp"
    )
    metric_exprs = (
        "sum(positives + negatives) AS n_rows",
        "sum(positives) AS n_positive",
        _ROC_AUC_SQL,
        "try_divide(sum(positives * precision), sum(positives)) AS average_precision",
        "-sum(positives * ln(clipped) + negatives * ln(1 - clipped)) / sum(positives + negatives) AS log_loss",
        "max(f1) AS best_f1",
    )
    return (
        add_f1_metrics(counts)
        .withColumn("clipped", clip_scores("score"))
        .groupBy(*group_cols)
        .agg(*map(F.expr, metric_exprs))
    )


def classification_metrics(
    labelled_scores: DataFrame, group_cols: Sequence[str] = RUN_KEY
) -> DataFrame:
    """Compute ROC AUC of ``score`` and precision, recall and F1 of ``flagged`` against ``label`` for each group.

    A metric is null when its denominator is 0.
    """
    true_positives_sql = "sum(flagged * label)"
    metric_exprs = (
        "sum(flagged) AS n_flagged",
        f"try_divide({true_positives_sql}, sum(flagged)) AS precision",
        f"try_divide({true_positives_sql}, sum(label)) AS recall",
        f"try_divide(2 * {true_positives_sql}, sum(flagged + label)) AS f1",
    )
    auc_metrics = ranking_metrics(labelled_scores, group_cols).select(
        *group_cols, "n_rows", "n_positive", "roc_auc"
    )
    return auc_metrics.join(
        labelled_scores.groupBy(*group_cols).agg(*map(F.expr, metric_exprs)),
        list(group_cols),
    )


def score_calibration(scores: DataFrame, n_bands: int = 10) -> DataFrame:
    """Compute the mean score, observed alert rate, and validation and target row counts per run and score band."""
    banded_scores = scores.filter("cohort IN ('validation', 'target')").selectExpr(
        "*",
        f"least(int(floor(score * {n_bands}D)), {n_bands - 1}) AS band",
        "cohort = 'validation' AS held_out",
    )
    metric_exprs = (
        "count_if(held_out) AS n_validation",
        "count_if(held_out AND label = 1) AS n_positive",
        "avg(score) FILTER (WHERE held_out) AS mean_score",
        "avg(label) FILTER (WHERE held_out) AS positive_rate",
        "count_if(NOT held_out) AS n_target",
    )
    return banded_scores.groupBy("run_id", "band").agg(*map(F.expr, metric_exprs))


def feature_separation(features: DataFrame) -> DataFrame:
    """Compute both class means and the univariate ROC AUC for each numeric column of labelled features."""
    numeric_cols = [
        field.name
        for field in features.drop("label").schema
        if isinstance(field.dataType, NumericType)
    ]
    values_sql = ", ".join(f"double({name})" for name in numeric_cols)
    unpivoted = features.selectExpr(
        "label", f"posexplode(array({values_sql})) AS (position, score)"
    )
    feature_metrics = (
        cumulative_counts(unpivoted, ["position"])
        .groupBy("position")
        .agg(
            F.expr(
                "try_divide(sum(score * positives), sum(positives)) AS mean_positive"
            ),
            F.expr(
                "try_divide(sum(score * negatives), sum(negatives)) AS mean_negative"
            ),
            F.expr(_ROC_AUC_SQL),
        )
    )
    return feature_metrics.select(
        F.get(F.lit(numeric_cols), "position").alias("feature"), "*"
    ).drop("position")
