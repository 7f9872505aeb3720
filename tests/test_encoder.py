"""Tests for the candidate graph and the distributed graph encoder."""

import random
from dataclasses import replace

import numpy as np
import pytest

from ledgersieve.config import EncoderSettings
from ledgersieve.operators.encoder import propagation
from ledgersieve.operators.subgraph import TransferGraph
from ledgersieve.plans import stages
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
)

N_NODES = 40
_draw = random.Random(5)
# Covers a hub with high in- and out-degree (node 0), duplicate edges, self-loops and isolated nodes (the last four).
EDGES = [(_draw.randrange(36), _draw.randrange(36)) for _ in range(70)] + [
    (3, 3),
    (4, 5),
    (4, 5),
    (5, 4),
]
EDGES += [(node, 0) for node in range(1, 30)] + [(0, node) for node in range(20, 36)]
SMALL_SETTINGS = EncoderSettings(widths=(6, 5, 3), epochs=2, seed=9)


def make_graph(spark, n_nodes=N_NODES, edges=EDGES):
    nodes_df = make_df(
        spark,
        [(node, f"n{node:02d}") for node in range(n_nodes)],
        "node_id bigint, acct string",
    )
    return TransferGraph(nodes_df, make_df(spark, edges, "src bigint, dst bigint"))


def test_block_count_rounds_up_to_a_multiple_of_default_parallelism(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr(propagation, "MOST_BLOCK_LINKS", 55)
    with propagation.blocked_graph(make_graph(spark)) as blocked:
        assert blocked.blocks.count() == 8


def test_graph_without_edges_produces_zero_embeddings(spark, warehouse):
    accounts_df = make_df(spark, [("n00",), ("outside",)], "targets")
    embeddings_df = stages.embedding_stage(
        warehouse,
        make_graph(spark, 2, []),
        accounts_df,
        SMALL_SETTINGS,
        warehouse.journal("progress"),
    )
    assert_same_rows(
        embeddings_df, [("n00", True, [0.0] * 3), ("outside", False, [0.0] * 3)]
    )
    assert warehouse.table(stages.ACCOUNT_EMBEDDINGS).read().columns[-3:] == [
        "gnn_feat_0",
        "gnn_feat_1",
        "gnn_feat_2",
    ]


def assert_approximate_neighbours(matches, queries, candidates):
    candidate_matrix = np.array(list(candidates.values()))
    assert matches.keys() == queries.keys()
    within_tolerance = []
    for account, match in matches.items():
        assert match["distance"] == pytest.approx(
            np.linalg.norm(queries[account] - candidates[match["match_acct"]]), abs=1e-9
        )
        within_tolerance.append(
            match["distance"]
            <= 1.2 * np.linalg.norm(candidate_matrix - queries[account], axis=1).min()
            + 1e-6
        )
    assert np.mean(within_tolerance) >= 0.9
