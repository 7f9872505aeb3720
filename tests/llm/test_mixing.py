"""Tests for source mixing against an exact reference allocation, and for the guarantees of pivotal rounding."""

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from ledgersieve.llm.mixing import MixSettings, build_mixture, pivot, plan_mixture
from ledgersieve.llm.queries import source_mixture
from ledgersieve.session import session_settings
from tests.llm.texts import EDGE_CASE_TEXTS
from tests.support import assert_same_rows, data_dir, make_df, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"
PLAN_COLUMNS = ("doc_id", "size", "source_size", "target")


def make_synthetic_docs():
    rng = random.Random(0)
    sources = ["web"] * 6 + ["Web", "", "none", "é", "😀", "Ａ", None]
    docs = [
        (n, "word " * rng.randrange(1, 60), rng.choice(sources)) for n in range(600)
    ]
    return [
        *docs,
        *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_TEXTS),
        (800, " ", "silent"),
    ]


def reference_plan(docs, budget_ratio, weights=None):
    doc_sizes = {
        doc: len(re.findall(r"[^\x20\x09-\x0D]+", doc[1] or "")) for doc in docs
    }
    source_sizes = Counter()
    for (_, _, source), size in doc_sizes.items():
        source_sizes[source] += size
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, capped_targets = (
        weights
        or {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        {},
    )
    while True:
        remaining_budget = Fraction(budget_ratio) * source_sizes.total() - sum(
            capped_targets.values()
        )
        uncapped_weights = {
            source: weights[source]
            for source in sorted_sources
            if source not in capped_targets and source in weights
        }
        targets = capped_targets | {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: 2 * source_sizes[source]
                for source in uncapped_weights
                if targets[source] > 2 * source_sizes[source]
            }
        ):
            return [
                (doc[0], size, source_sizes[doc[2]], float(targets.get(doc[2], 0)))
                for doc, size in doc_sizes.items()
            ]
        capped_targets |= newly_capped


def assert_on_target(plan):
    assert plan.filter(
        "taken <> copies * size OR abs(copies - if(size = 0, 0, target / source_size)) >= 1"
    ).isEmpty()
    source_stats = plan.groupBy("source", "target").agg({"taken": "sum", "size": "max"})
    assert source_stats.filter(
        "abs(`sum(taken)` - target) > `max(size)` / 2 + 1e-6"
    ).isEmpty()


def test_pivot_preserves_weighted_total_and_inclusion_probabilities():
    probabilities = np.array([0.3, 0.9, 0.0, 0.5, 0.05, 1.0, 0.5])
    sizes = np.array([10, 3, 7, 40, 1, 2, 40])
    random_draws = np.random.default_rng(0).random((20_000, len(sizes)))
    outcomes = np.array(
        [
            pivot(probabilities.tolist(), sizes.tolist(), trial_draws)
            for trial_draws in random_draws.tolist()
        ]
    )
    assert outcomes @ sizes == pytest.approx(probabilities @ sizes)
    assert (outcomes % 1 > 0).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.012)


def test_multilevel_rounding_meets_targets_and_is_independent_of_partitioning(spark):
    rows = make_synthetic_docs()
    settings = MixSettings(share=0.45, fan_in=8)
    docs = make_df(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "'junk' AS size", "'junk' AS copy", "'junk' AS _copies"
    )
    plan = plan_mixture(docs, (5, 2, 1), settings)
    assert_same_rows(plan.select(*PLAN_COLUMNS), reference_plan(rows, settings.share))
    assert_on_target(plan)
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        repartitioned_plan = plan_mixture(
            make_df(spark, rows[::-1], DOCS_SCHEMA).repartition(7), (5, 2, 1), settings
        )
    assert_same_rows(
        repartitioned_plan.drop("document"), collect_rows(plan.drop("document"))
    )

    planned_copies = collect_rows(plan.select("doc_id", "copies"))
    expected = [
        (doc_id, copy, "junk")
        for doc_id, copies in planned_copies
        for copy in range(copies)
    ]
    assert_same_rows(
        build_mixture(docs, plan).select("doc_id", "copy", "_copies"), expected
    )


def test_equal_size_documents_meet_target_exactly_and_sample_depends_on_seed(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'two words' AS text", "'only' AS source"
    )
    plans = (
        plan_mixture(docs, [1], MixSettings(share=0.3, seed=seed)) for seed in (1, 2)
    )
    first_sample, second_sample = (
        set(collect_rows(plan.filter("copies = 1").select("doc_id"))) for plan in plans
    )
    assert len(first_sample) == len(second_sample) == 900
    assert len(first_sample & second_sample) == pytest.approx(270, abs=50)


def test_explicit_weights_exclude_unlisted_sources_even_if_budget_is_unmet(spark):
    rows = make_synthetic_docs()
    weights = make_df(
        spark,
        [("web", 1.0), (None, 3.0), ("é", -1.0), ("absent", 9.0)],
        "source string, weight double",
    )
    plan = plan_mixture(
        make_df(spark, rows, DOCS_SCHEMA), weights, MixSettings(share=5)
    )
    assert_same_rows(
        plan.select(*PLAN_COLUMNS), reference_plan(rows, 5, {"web": 1, None: 3})
    )
    assert set(collect_rows(plan.filter("copies > 0").select("source", "copies"))) == {
        ("web", 2),
        (None, 2),
    }


def test_empty_input(spark):
    docs = make_df(spark, [], DOCS_SCHEMA)
    assert build_mixture(docs, plan_mixture(docs, (5, 2, 1))).collect() == []


def test_source_mixture_matches_reference_on_sample_data(spark):
    rows = collect_rows(
        spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select(
            "doc_id", "text", "source"
        )
    )
    plan = source_mixture(spark, data_dir("sf0.01"))
    assert plan.dtypes[:5] == [
        *((name, "bigint") for name in PLAN_COLUMNS[:3]),
        ("target", "double"),
        ("taken", "bigint"),
    ]
    assert_same_rows(plan.select(*PLAN_COLUMNS), reference_plan(rows, 1.5))
    assert_on_target(plan)
