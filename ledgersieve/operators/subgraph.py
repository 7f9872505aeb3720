"""Build the candidate graph: the one-hop subgraph of the leakage-filtered ledger around alerted and target accounts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.sparse import one_hot
from ledgersieve.operators.accounts import distinct_accounts, flag_members
from ledgersieve.operators.ledger import (
    explode_known_endpoints,
    filter_complete_transfers,
)
from ledgersieve.operators.ordering import add_shuffled_positions
from ledgersieve.operators.skew import HotKeys, LookupTable, bounded_task_settings
from ledgersieve.operators.vocabulary import Vocabulary, fit_vocabulary, value_key
from ledgersieve.sources.workspace import checkpoint


@dataclass(frozen=True)
class TransferGraph:
    """``nodes`` has ``acct`` and a dense ``node_id``; ``edges`` has a ``src`` and ``dst`` id per transfer."""

    nodes: DataFrame
    edges: DataFrame


def seed_accounts(alerts: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the distinct alerted and target accounts, which seed the candidate graph."""
    return distinct_accounts(alerts, targets)


def _seed_transfers(
    ledger: DataFrame, seeds: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    endpoints = explode_known_endpoints(filter_complete_transfers(ledger)).select(
        "acct", "side", "partner"
    )
    return LookupTable(seeds, selective=True).attach(
        endpoints, on="partner", how="left_semi", hot=hot_keys
    )


def seed_neighbours(
    ledger: DataFrame, seeds: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return each account that transacts with a seed, with its distinct counts of seed payees and payers."""
    neighbours = (
        _seed_transfers(ledger, seeds, hot_keys)
        .distinct()
        .groupBy("acct")
        .agg(
            F.expr("count_if(side = 'from') AS candidate_payees"),
            F.expr("count_if(side = 'to') AS candidate_payers"),
        )
    )
    flagged = flag_members(neighbours, seeds, "is_candidate")
    return flagged.select(
        "acct", "is_candidate", "candidate_payees", "candidate_payers"
    )


def graph_nodes(
    ledger: DataFrame, seeds: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return all seeds, even those without transfers, and their neighbours; ``is_candidate`` flags the seeds."""
    neighbours = _seed_transfers(ledger, seeds, hot_keys).selectExpr(
        "acct", "false AS is_candidate"
    )
    accounts = neighbours.union(seeds.selectExpr("acct", "true"))
    return accounts.groupBy("acct").agg(F.expr("bool_or(is_candidate) AS is_candidate"))


def index_nodes(nodes: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``node_id`` that is deterministic for a given set of accounts."""
    indexed = add_shuffled_positions(
        checkpoint(nodes.withColumn("graph", F.lit(0))), ["graph"], "acct", seed=0
    )
    return indexed.drop("graph").withColumnRenamed("position", "node_id")


def induced_subgraph(
    ledger: DataFrame, nodes: DataFrame, hot_keys: HotKeys | None = None
) -> TransferGraph:
    """Keep transfers between indexed nodes, including parallel edges and self-loops, and add their node ids."""
    node_lookup = LookupTable(nodes, reused=True)
    edges = node_lookup.attach_each(
        filter_complete_transfers(ledger), how="inner", hot=hot_keys
    )
    return TransferGraph(
        node_lookup.table,
        edges.selectExpr(*ledger.columns, "from_node_id AS src", "to_node_id AS dst"),
    )


def candidate_graph(
    ledger: DataFrame, seeds: DataFrame, hot_keys: HotKeys | None = None
) -> TransferGraph:
    """Build the subgraph induced by the seeds and their neighbours."""
    hot_keys = hot_keys or HotKeys(ledger)
    with bounded_task_settings(ledger):
        return induced_subgraph(
            ledger, index_nodes(graph_nodes(ledger, seeds, hot_keys)), hot_keys
        )


def fit_channel_vocabulary(ledger: DataFrame, path: str | None = None) -> Vocabulary:
    """Index the ``channel_type`` values in code point order and save the vocabulary to ``path``."""
    return fit_vocabulary(ledger, ["channel_type"], path)


def edge_table(graph: TransferGraph, channels: Vocabulary) -> DataFrame:
    """Return edges with their NTD amount and ``channel_position``, keeping row size independent of channel count."""
    edges = channels.encode(
        graph.edges.selectExpr("*", f"{value_key('channel_type')} AS value_key")
    )
    return edges.selectExpr(
        "from_acct",
        "to_acct",
        "src",
        "dst",
        "txn_amt_ntd",
        "position AS channel_position",
    )


def with_one_hot_channels(edges: DataFrame, channels: Vocabulary) -> DataFrame:
    """Expand ``channel_position`` into ``channel_onehot``, which is all zeros for a null channel.

    Column pruning skips the encoding when the column is not selected.
    """
    one_hot_col = F.expr(one_hot("channel_position", channels.size))
    return edges.withColumn("channel_onehot", one_hot_col).drop("channel_position")


def channel_mix(edges: DataFrame, channels: Vocabulary) -> DataFrame:
    """Return each channel's ledger transfer count, along with its edge count and total amount in ``edges``."""
    totals = edges.groupBy("channel_position").agg(
        F.expr("count(*) AS n_edges"), F.expr("sum(txn_amt_ntd) AS amt_sum")
    )
    entries = channels.entries.selectExpr(
        "position AS channel_position", "category_value AS channel_type", "n_transfers"
    )
    return entries.join(totals, "channel_position", "left").fillna(
        0, ["n_edges", "amt_sum"]
    )


def node_degrees(graph: TransferGraph) -> DataFrame:
    """Return the nodes with ``out_deg`` and ``in_deg``. Each parallel edge counts, and a self-loop adds to both."""
    endpoints = graph.edges.selectExpr(
        "stack(2, src, true, dst, false) AS (node_id, pays)"
    )
    degrees = endpoints.groupBy("node_id").agg(
        F.expr("count_if(pays) AS out_deg"), F.expr("count_if(NOT pays) AS in_deg")
    )
    return graph.nodes.join(degrees, "node_id", "left").selectExpr(
        *graph.nodes.columns,
        "coalesce(out_deg, 0) AS out_deg",
        "coalesce(in_deg, 0) AS in_deg",
    )
