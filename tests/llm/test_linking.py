"""Tests for the helpers shared by the three near-duplicate operators, checked against all-pairs comparison."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgersieve.llm import linking
from ledgersieve.llm.bloom import BlockedBloomFilter
from ledgersieve.llm.expressions import count_at_most, long_array
from ledgersieve.llm.union_find import connected_components
from ledgersieve.session import session_settings
from ledgersieve.sources.workspace import ScratchSpace
from tests.llm.texts import brute_force_components
from tests.support import make_df, collect_rows


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(500, 600)),
        (7, 7),
        (8, 9),
        (9, 8),
        (None, 3),
    ]
    with ScratchSpace() as scratch:
        forest = collect_rows(
            connected_components(make_df(spark, edges, "x bigint, y bigint"), scratch)
        )
    assert sorted(forest) == [
        (9, 8),
        *((n, 100) for n in range(101, 160)),
        *((n, 500) for n in [*range(501, 600), 999]),
    ]


def test_edges_and_components_are_exact_when_skewed_bucket_is_split(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_NODES", 7)
    rng = random.Random(2)
    values = {node: rng.choice([rng.randrange(1500), 40]) for node in range(240)}
    buckets = defaultdict(dict)
    for node in values:
        for bucket in {
            rng.randrange(1, 90),
            rng.randrange(1, 90),
            *[0] * (node % 3 == 0),
        }:
            buckets[bucket][node] = rng.random() < 0.7

    def is_candidate_pair(a, b):
        return any(
            a in members and b in members and (members[a] or members[b])
            for members in buckets.values()
        )

    expected_edges = {
        (a, b)
        for a, b in itertools.combinations(values, 2)
        if abs(values[a] - values[b]) < 9 and is_candidate_pair(a, b)
    }
    encoded_pairs = [
        a * 1000 + b for pair in expected_edges for a, b in (pair, pair[::-1])
    ]
    postings = [
        (bucket, node, is_leader)
        for bucket, members in buckets.items()
        for node, is_leader in members.items()
    ]
    verifier = linking.PairVerifier(
        spark.range(240).selectExpr("id node", "id payload"),
        lambda a, b: (a * 1000 + b).isin(encoded_pairs),
    )
    with ScratchSpace() as scratch, session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        candidates = linking.Candidates(
            make_df(spark, postings, "bucket bigint, node bigint, leads boolean"),
            scratch,
        )
        edges = collect_rows(candidates.links(verifier))
        roots = dict(collect_rows(candidates.forest(verifier)))

    assert sorted(tuple(sorted(edge)) for edge in edges) == sorted(expected_edges)
    components = brute_force_components(
        list(values), lambda a, b: (a, b) in expected_edges
    )
    for node, component in components.items():
        assert {
            other
            for other in values
            if roots.get(other, other) == roots.get(node, node)
        } == component


@pytest.mark.parametrize(
    ("max_bytes", "most_false_positives"), [(1 << 20, 100), (64, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_bytes, most_false_positives
):
    bloom = BlockedBloomFilter(spark.range(2_000), F.col("id"), 2_000, max_bytes)
    hits = {
        key
        for (key,) in collect_rows(
            bloom.possible_hits(spark.range(22_000), F.col("id"))
        )
    }
    assert hits >= set(range(2_000))
    assert len(hits) - 2_000 <= most_false_positives
    assert bloom.n_blocks * 64 <= max_bytes


def test_binary_search_across_array_sizes_and_positions(spark):
    sizes = (0, 1, 2, 3, 4, 7, 8, 9, 16)
    counts_df = spark.range(-1, 35).select(
        "id",
        *(count_at_most(long_array(range(0, 2 * n, 2)), F.col("id")) for n in sizes),
    )
    for value, *counts in counts_df.collect():
        assert counts == [min(n, value // 2 + 1) for n in sizes]
