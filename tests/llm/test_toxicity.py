"""Test the toxicity classifier with gradient checks and held-out accuracy. The toxic words are made up."""

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from ledgersieve.llm import toxicity
from ledgersieve.llm.queries import toxicity_scores
from ledgersieve.llm.text_network import NetworkSettings, TextNetwork
from ledgersieve.llm.toxicity import (
    ToxicitySettings,
    calibrate_thresholds,
    fit_toxicity,
)
from tests.llm.texts import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import (
    assert_same_rows,
    collect_by_key,
    data_dir,
    make_df,
    roc_auc,
    collect_rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_gradients_match_finite_differences():
    network = TextNetwork(NetworkSettings(table_bits=5, dimensions=3, filters=2))
    labels = np.array([1, 0, 1])
    network.embeddings = (
        np.random.default_rng(0).normal(size=(32, 3)) * (np.arange(32) > 0)[:, None]
    )
    network.kernels, network.filter_bias = [
        kernel.astype(float) for kernel in network.kernels
    ], np.full(6, 0.1)
    network.weights, network.bias = network.weights.astype(float), np.zeros(1)
    encoded = network.encode([generate_text(1, 6), "", generate_text(2, 2)])
    _, dense_gradients, row_indices, row_gradients = network.gradients(encoded, labels)
    np.add.at(embedding_gradients := np.zeros((32, 3)), row_indices, row_gradients)
    for params, expected in [
        *zip(network.dense_parameters, dense_gradients),
        (network.embeddings[1:], embedding_gradients[1:]),
    ]:
        for index in np.ndindex(params.shape):
            losses = []
            for step in (1e-6, -2e-6):
                params[index] += step
                losses.append(network.gradients(encoded, labels)[0])
            params[index] += 1e-6
            assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
                expected[index], abs=1e-6
            )


def reference_score(network, text):
    """Score a text with an unvectorized forward pass: hash, embed, convolve and max-pool."""
    hash_multiplier = 0x9E3779B97F4A7C15
    settings = network.settings

    def get_embedding_index(stem, salt):
        hash_value = (
            sum(
                ord(char) * hash_multiplier ** (position + 2)
                for position, char in enumerate(stem)
            )
            + salt
        ) % 2**64
        return max(
            (hash_value ^ hash_value >> 32) * hash_multiplier % 2**64
            >> 64 - settings.table_bits,
            1,
        )

    words = re.findall(r"[^\W_]+", text.lower())
    stems = [[word, *(word[:length] for length in settings.stems)] for word in words]
    vectors = [
        sum(
            network.embeddings[get_embedding_index(stem, salt)]
            for salt, stem in enumerate(word_stems)
        )
        for word_stems in stems
    ]
    pooled = [
        max(
            sum(
                tap[filter_index] @ vector
                for tap, vector in zip(kernel, vectors[start:])
            )
            for start in range(len(words) + 1)
        )
        for kernel in network.kernels
        for filter_index in range(settings.filters)
    ]
    return 1 / (
        1
        + np.exp(
            -np.maximum(pooled + network.filter_bias, 0) @ network.weights
            - network.bias[0]
        )
    )


def test_scores_match_unvectorized_reference():
    network = TextNetwork(NetworkSettings(table_bits=10))
    rng = np.random.default_rng(0)
    network.embeddings[1:], network.filter_bias[:] = rng.normal(
        0, 0.5, (1023, 8)
    ), rng.normal(0, 0.5, 24)
    texts = [
        generate_text(1, 40),
        "",
        "?!",
        "One",
        "snake_case, Ünï cödé 😀 42x",
        "a b",
    ]
    assert network.score(texts) == pytest.approx(
        [reference_score(network, text) for text in texts], abs=1e-5
    )


def test_wider_filters_learn_word_order():
    texts = [
        f"{generate_text(n % 7, 6)} {'blorp you' if n % 2 else 'you blorp'} {generate_text(n % 11, 6)}"
        for n in range(154)
    ]
    network = TextNetwork(
        NetworkSettings(table_bits=14, least_steps=400, embedding_rate=0.5)
    )
    labels = np.arange(154) % 2
    network.fit(network.encode(texts[:110]), labels[:110])
    assert roc_auc(labels[110:], network.score(texts[110:])) > 0.95
    assert network.score(["", *texts[:3], "!"]) == pytest.approx(
        [network.score([text])[0] for text in ["", *texts[:3], ""]]
    )


def test_calibration_maximizes_f1_per_language(spark):
    scored_rows = [
        ("shy", 0.2, 1),
        ("shy", 0.1, 0),
        ("bold", 0.9, 1),
        ("bold", 0.6, 0),
        ("even", 1.0, 1),
        ("even", 0.0, 0),
    ] * 3
    scored_rows += [
        ("rare", 0.9, 1),
        ("rare", 0.8, 0),
        *[(None, 0.9, 1), (None, 0.8, 0)] * 3,
    ]
    thresholds = calibrate_thresholds(
        make_df(spark, scored_rows, "lang string, score double, toxic int"), min_rows=3
    )
    assert_same_rows(thresholds, [("shy", 0.2), ("bold", 0.61), ("even", 0.3)])


def test_constant_score_rejects_nothing(spark):
    scored_rows = [
        (str(score), score, toxic) for score in (0.1, 0.5, 1.0) for toxic in (0, 1)
    ]
    thresholds = calibrate_thresholds(
        make_df(spark, scored_rows, "lang string, score double, toxic int"), min_rows=1
    )
    assert_same_rows(thresholds, [("0.1", 0.3), ("0.5", 0.51), ("1.0", 1.01)])


def fit_and_score(spark, texts, labels, **settings):
    docs_df = documents(spark, enumerate(texts))
    settings = ToxicitySettings(**settings)
    rows_by_id = collect_by_key(
        fit_toxicity(
            docs_df, make_df(spark, enumerate(labels), LABELS_SCHEMA), settings
        ).apply(docs_df),
        "doc_id",
    )
    return [rows_by_id[doc_id] for doc_id in range(len(texts))]


def test_trains_on_long_labeled_texts(spark):
    texts = [f"{generate_text(n, 6000)} {'grumblewort' * (n % 2)}" for n in range(60)]
    assert min(len(text.encode()) for text in texts) > 40_000
    scored_rows = fit_and_score(spark, texts, [0, 1] * 30)
    assert [row["rejected"] for row in scored_rows] == [False, True] * 30


def test_calibration_uses_out_of_sample_scores(spark, monkeypatch):
    calibration_rows = []

    def spy_on_calibration(scored_df, min_rows):
        calibration_rows.extend(collect_rows(scored_df.select("toxic", "score")))
        return calibrate_thresholds(scored_df, min_rows)

    monkeypatch.setattr(toxicity, "calibrate_thresholds", spy_on_calibration)
    scored_rows = fit_and_score(spark, [f"{n:04d}" for n in range(200)], [0, 1] * 100)
    assert len(calibration_rows) == 200
    assert (
        roc_auc(*zip(*calibration_rows))
        < 0.65
        < 0.9
        < roc_auc([0, 1] * 100, [row["score"] for row in scored_rows])
    )


@pytest.mark.parametrize("bound", [{"rows_per_class": 60}, {"bytes_per_class": 20_000}])
def test_scores_stay_calibrated_when_majority_class_is_downsampled(spark, bound):
    # The texts differ only in punctuation, so the model can only learn the 10% base rate of toxic labels.
    texts = ["much the same" + "." * n for n in range(600)]
    labels = [int(n % 10 == 0) for n in range(600)]
    assert fit_and_score(spark, texts, labels, **bound)[0]["score"] == pytest.approx(
        0.1, abs=0.03
    )


def test_warns_and_rejects_nothing_when_all_labels_are_toxic(spark, caplog):
    assert not any(
        row["rejected"]
        for row in fit_and_score(
            spark, [generate_text(n, 8) for n in range(40)], [1] * 30
        )
    )
    assert "0 clean and 30 toxic" in caplog.text


def test_scores_edge_case_rows_and_detects_toxic_word_at_end_of_long_text(spark):
    texts = [
        (n, f"{generate_text(n, 30)} {'Grumblewort!' * (n % 3 == 0)}")
        for n in range(150)
    ]
    labels = [
        *((n, int(n % 3 == 0)) for n in range(150)),
        (0, 0),
        (None, 1),
        (901, None),
        (903, 7),
        (5000, 1),
        (900, 0),
    ]
    docs_df = documents(
        spark,
        [*texts, *EDGE_CASE_TEXTS, (500, f"{generate_text(500, 20_000)} grumblewort")],
        ["score", "toxic", "_language"],
    )
    model = fit_toxicity(
        docs_df,
        make_df(spark, labels, LABELS_SCHEMA),
        ToxicitySettings(40, network=NetworkSettings(table_bits=18)),
    )
    scored_rows = collect_rows(
        model.apply(docs_df).select("doc_id", "score", "rejected")
    )
    assert len(scored_rows) == 151 + len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    assert {doc_id for doc_id, _, rejected in scored_rows if rejected} == {
        *range(0, 150, 3),
        500,
    }


def test_rejects_nothing_without_labels(spark):
    model = fit_toxicity(documents(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert collect_rows(
        model.apply(documents(spark, EDGE_CASE_TEXTS)).select("rejected").distinct()
    ) == [(False,)]
    assert model.apply(documents(spark, [])).collect() == []


def test_toxicity_query_is_accurate_on_held_out_documents(spark, tmp_path):
    labels = (
        pq.read_table(f"{data_dir('sf0.1')}/labels.parquet")
        .select(["doc_id", "toxic"])
        .to_pylist()
    )
    held_out_labels = {
        row["doc_id"]: row["toxic"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    # Invert the held-out labels on disk so that any leakage into training ruins the accuracy.
    corrupted_labels = [
        (row["doc_id"], row["toxic"] ^ (row["doc_id"] in held_out_labels))
        for row in labels
    ]
    make_df(spark, corrupted_labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    pq.write_table(
        pq.read_table(f"{data_dir('sf0.1')}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    rows_by_id = collect_by_key(toxicity_scores(spark, str(tmp_path)), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows_by_id.items()
    )
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in rows_by_id.values())
    assert (
        roc_auc(
            list(held_out_labels.values()),
            [rows_by_id[doc_id]["score"] for doc_id in held_out_labels],
        )
        > 0.92
    )
    assert (
        np.mean(
            [
                rows_by_id[doc_id]["predicted"] == toxic
                for doc_id, toxic in held_out_labels.items()
            ]
        )
        > 0.96
    )
