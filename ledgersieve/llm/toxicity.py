"""Toxicity scoring with a convolutional classifier and rejection thresholds calibrated per language."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.llm.batches import map_slices, share
from ledgersieve.llm.bloom import BlockedBloomFilter
from ledgersieve.llm.expressions import unique_column_name
from ledgersieve.llm.text_network import NetworkSettings, TextNetwork
from ledgersieve.sources.workspace import ScratchSpace, observe_metrics

log = logging.getLogger(__name__)

DEFAULT_THRESHOLD = 0.3
THRESHOLD_STEPS = 100
# A threshold is only used if its 1 - F1 is at most this fraction of the reject-all baseline's 1 - F1.
MAX_RELATIVE_SHORTFALL = 0.75


@dataclass(frozen=True)
class ToxicitySettings:
    """Training and calibration settings for the toxicity classifier.

    Training uses untruncated texts in hash order, up to ``rows_per_class`` or ``bytes_per_class``. These limits bound
    the memory of the single training task; calibration and scoring use all rows. Training texts are calibrated on
    out-of-fold scores from cross-validation with ``folds`` folds. A language needs at least ``min_language_rows``
    labelled documents per class to get its own threshold.
    """

    rows_per_class: int = 4_000
    bytes_per_class: int = 32 << 20
    min_language_rows: int = 20
    folds: int = 3
    network: NetworkSettings = NetworkSettings()


@dataclass
class SerializedNetwork:
    """Trained network parameters, deserialized lazily on each worker."""

    parameters: bytes
    settings: NetworkSettings

    @cached_property
    def loaded(self) -> TextNetwork:
        return TextNetwork.from_bytes(self.parameters, self.settings)


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size broadcast network and a ``(lang, threshold)`` table for the calibrated languages."""

    network: Broadcast[SerializedNetwork]
    thresholds: DataFrame

    def apply(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the ``threshold`` for the row's ``lang``, and ``rejected`` (``score >= threshold``).

        The score depends only on the text, and null text is treated as empty. Null or uncalibrated languages use
        the default threshold.
        """
        lang_col = unique_column_name(docs, "language")
        threshold_col = unique_column_name(docs, "threshold")
        return (
            docs.join(
                self.thresholds.toDF(lang_col, threshold_col),
                F.col("lang") == F.col(lang_col),
                "left",
            )
            .withColumns(
                {
                    "score": _predict_score(self.network),
                    "threshold": F.coalesce(threshold_col, F.lit(DEFAULT_THRESHOLD)),
                }
            )
            .withColumn("rejected", F.col("score") >= F.col("threshold"))
            .drop(lang_col, threshold_col)
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train and calibrate a model on the documents labelled 0 or 1 in ``labels``, a ``(doc_id, toxic)`` table.

    Other label values and null IDs are ignored. Duplicate rows count once, and conflicting labels resolve to 1. If
    either class is missing, a warning is logged and every text gets the same low score, so nothing is rejected.
    """
    spark = docs.sparkSession
    docs = docs.selectExpr("doc_id", "make_valid_utf8(nvl(text, '')) AS text", "lang")
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy(F.expr("bigint(doc_id) AS doc_id"))
        .agg(F.expr("max(toxic) toxic"))
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    valid_labels, observation = observe_metrics(
        valid_labels, n_clean="count_if(toxic = 0)", n_toxic="count_if(toxic = 1)"
    )
    with ScratchSpace() as scratch:
        valid_labels, class_sizes = scratch.write(valid_labels), (
            observation.get["n_clean"],
            observation.get["n_toxic"],
        )
        if not all(class_sizes):
            log.warning(
                "nothing can be learned from %d clean and %d toxic documents; none is rejected",
                *class_sizes,
            )
        serialized_network, out_of_fold_scores = _fit_network(
            docs, valid_labels, class_sizes, settings
        )
        network = share(spark, serialized_network)
        bloom = BlockedBloomFilter(valid_labels, F.col("doc_id"), sum(class_sizes))
        scored = (
            bloom.possible_hits(docs, F.col("doc_id").cast("bigint"))
            .select(
                "doc_id",
                "lang",
                F.xxhash64("text").alias("text_hash"),
                _predict_score(network).alias("score"),
            )
            .distinct()
            .join(valid_labels, "doc_id")
            .join(F.broadcast(out_of_fold_scores), "text_hash", "left")
            .withColumn("score", F.coalesce("unseen_score", "score"))
        )
        return ToxicityModel(
            network,
            scratch.result(calibrate_thresholds(scored, settings.min_language_rows)),
        )


def calibrate_thresholds(scored: DataFrame, min_rows: int) -> DataFrame:
    """Return the ``(lang, threshold)`` that maximizes F1 per language on ``(lang, score, toxic)`` rows.

    Ties go to the threshold closest to the default. If the best F1 does not clearly beat the reject-all baseline, the
    scores are uninformative for that language. It then falls back to the default, raised if needed so that none of
    its clean documents is rejected.

    Scores are aggregated into a fixed-size histogram per language, so a dominant language does not cause skew.
    """
    score_bin = F.expr(f"floor(score * {THRESHOLD_STEPS}) AS step")
    histogram = scored.groupBy("lang", score_bin).agg(
        F.expr("count(*) AS n"), F.expr("sum(toxic) AS n_toxic")
    )
    language_stats = histogram.groupBy("lang").agg(
        F.expr("collect_list(struct(step, n, n_toxic)) AS bins"),
        F.expr(
            f"(max(if(n > n_toxic, step, 0)) + 1) / {THRESHOLD_STEPS} AS above_clean"
        ),
        F.expr("sum(n_toxic) AS n_toxic"),
        F.expr("sum(n - n_toxic) AS n_clean"),
    )
    count_rejected = "aggregate(bins, 0L, (total, bin) -> total + if(bin.step >= step, bin.{}, 0))".format
    candidates = (
        language_stats.filter(
            f"lang IS NOT NULL AND least(n_toxic, n_clean) >= {max(min_rows, 1)}"
        )
        .withColumn("step", F.expr(f"explode(sequence(1, {THRESHOLD_STEPS - 1}))"))
        .withColumn("threshold", F.col("step") / THRESHOLD_STEPS)
        .withColumn(
            "f1",
            F.expr(
                f"2 * {count_rejected('n_toxic')} / ({count_rejected('n')} + n_toxic)"
            ),
        )
    )
    rank_window = Window.partitionBy("lang").orderBy(
        F.desc("f1"), F.abs(F.col("threshold") - DEFAULT_THRESHOLD), "step"
    )
    best = candidates.withColumn("place", F.row_number().over(rank_window)).filter(
        "place = 1"
    )
    beats_baseline = (
        f"1 - f1 <= {MAX_RELATIVE_SHORTFALL} * n_clean / (n_clean + 2 * n_toxic)"
    )
    fallback_threshold = f"greatest(above_clean, {DEFAULT_THRESHOLD}D)"
    return best.selectExpr(
        "lang", f"if({beats_baseline}, threshold, {fallback_threshold}) AS threshold"
    )


def _fit_network(
    docs: DataFrame,
    labels: DataFrame,
    class_sizes: Sequence[int],
    settings: ToxicitySettings,
) -> tuple[SerializedNetwork, DataFrame]:
    """Return the trained network and the out-of-fold score (``unseen_score``) of each training ``text_hash``.

    Rows are sampled and ordered by hash, so the model does not depend on the cluster configuration.
    """
    clean_labels, toxic_labels = (
        labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(settings.rows_per_class)
        for label in (0, 1)
    )
    sample = (
        docs.join(F.broadcast(clean_labels.union(toxic_labels)), "doc_id")
        .groupBy(F.xxhash64("text").alias("text_hash"), "text")
        .agg(F.expr("int(max(toxic)) AS toxic"))
        .orderBy("text_hash")
        .limit(2 * settings.rows_per_class)
    )
    sampling_rates = [
        settings.rows_per_class / max(size, settings.rows_per_class)
        for size in class_sizes
    ]
    fit = partial(_fit_sample, drawn_shares=sampling_rates, settings=settings)
    fit_result = sample.mapInArrow(
        fit, "parameters binary, text_hash array<bigint>, unseen_score array<double>"
    ).toArrow()
    fit_result = fit_result if len(fit_result) else next(fit(iter([])))
    scores = pa.table(
        {name: fit_result[name][0].values for name in ("text_hash", "unseen_score")}
    )
    return SerializedNetwork(
        fit_result["parameters"][0].as_py(), settings.network
    ), docs.sparkSession.createDataFrame(scores)


def _fit_sample(
    batches: Iterator[pa.RecordBatch],
    drawn_shares: Sequence[float],
    settings: ToxicitySettings,
) -> Iterator[pa.RecordBatch]:
    """Train on the sample and yield one row with the network parameters and out-of-fold scores.

    Each network's bias is corrected for the per-class sampling rates, so scores are comparable across dataset sizes.
    """
    encode, encoded_texts, text_hashes, targets = (
        TextNetwork(settings.network).encode,
        [],
        [],
        [],
    )
    n_seen, n_bytes = [0, 0], [0, 0]
    for text_hash, text, label in (
        row for batch in batches for row in zip(*batch.to_pydict().values())
    ):
        n_seen[label] += 1
        if n_bytes[label] < settings.bytes_per_class:
            n_bytes[label] += len(text.encode())
            encoded_texts += encode([text])
            text_hashes.append(text_hash)
            targets.append(label)
    targets = np.array(targets, int)

    def train_network(indices: np.ndarray) -> TextNetwork:
        network = TextNetwork(settings.network)
        network.fit([encoded_texts[i] for i in indices], targets[indices])
        if (n_train := np.bincount(targets[indices], minlength=2)).all():
            clean_rate, toxic_rate = n_train / n_seen * drawn_shares
            network.bias += math.log(clean_rate / toxic_rate)
        return network

    indices_by_class = np.argsort(targets, kind="stable")
    scores = np.zeros(len(targets))
    for holdout in (
        indices_by_class[fold :: settings.folds] for fold in range(settings.folds)
    ):
        fold_network = train_network(np.setdiff1d(indices_by_class, holdout))
        scores[holdout] = [
            fold_network.score_encoded([encoded_texts[i]])[0] for i in holdout
        ]
    columns = [
        [train_network(np.arange(len(targets))).to_bytes()],
        [np.array(text_hashes, np.int64)],
        [scores],
    ]
    yield pa.record_batch(columns, ["parameters", "text_hash", "unseen_score"])


def _predict_score(network: Broadcast[SerializedNetwork]) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            network.value.loaded.score(texts.fill_null("").to_pylist()), pa.float64()
        )

    return map_slices(score_batch, F.make_valid_utf8("text"), "double")
