"""PageRank, HITS and risk propagation, computed by message passing over a fixed number of iterations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.aggregates import total
from ledgersieve.operators.accounts import flag_members
from ledgersieve.operators.ledger import explode_known_endpoints
from ledgersieve.operators.network.links import Links, Network, laid_out
from ledgersieve.session import high_cardinality_agg_settings
from ledgersieve.sources.workspace import checkpoint, checkpoint_with_metrics

DAMPING_FACTOR = 0.85


def pagerank(
    network: Network, iterations: int = 20, damping: float = DAMPING_FACTOR
) -> DataFrame:
    """Compute PageRank with one edge per transfer. The rank of dangling nodes is redistributed uniformly."""
    nodes = (
        explode_known_endpoints(network.pairs)
        .groupBy("acct")
        .agg(total("n", "side = 'from' AND acct <> partner").alias("n_out"))
    )
    with laid_out(network.to_payees, network.n_pairs) as edges:
        # Ranks stay scaled by the node count until the end, because the count is unknown before the first pass.
        metric_exprs = {
            "n_nodes": "count(*)",
            "unspent": "avg(if(n_out = 0, value, 0))",
        }
        state, metrics = checkpoint_with_metrics(
            nodes.withColumn("value", F.lit(1.0)), **metric_exprs
        )
        for _ in range(iterations):
            contributions = edges.send(
                state.selectExpr("acct", "try_divide(value, n_out) AS share")
            )
            incoming_rank = contributions.groupBy("acct").agg(
                F.expr("sum(n * share) AS received")
            )
            base_rank = 1 - damping + damping * metrics["unspent"]
            rank_sql = (
                f"{base_rank!r}D + {float(damping)!r}D * coalesce(received, 0) AS value"
            )
            next_state = state.join(
                incoming_rank.hint("merge"), "acct", "left"
            ).selectExpr("acct", "n_out", rank_sql)
            state, metrics = checkpoint_with_metrics(next_state, **metric_exprs)
    return state.select("acct", (F.col("value") / metrics["n_nodes"]).alias("pagerank"))


def compute_hits_scores(network: Network, iterations: int = 10) -> DataFrame:
    """Compute Kleinberg's HITS authority and hub scores over distinct pairs, each normalised to sum to 1.

    Authorities (``collector_score``) are paid by strong hubs, and hubs (``distributor_score``) pay strong authorities.
    """

    def propagate_scores(edges: Links, scores: DataFrame) -> DataFrame:
        return edges.send(scores).groupBy("acct").agg(F.expr("sum(score) AS score"))

    def normalise_scores(scores: DataFrame) -> DataFrame:
        scores, metrics = checkpoint_with_metrics(scores, score="sum(score)")
        return scores.withColumn("score", F.col("score") / (metrics["score"] or 1.0))

    with laid_out(network.to_payees, network.n_pairs) as forward_edges, laid_out(
        network.to_payers, network.n_pairs
    ) as reverse_edges:
        hub_scores = checkpoint(network.accounts.withColumn("score", F.lit(1.0)))
        accounts = hub_scores.select("acct")
        # Scaling commutes with summation, so authority scores only need normalising in the last iteration.
        for _ in range(iterations - 1):
            hub_scores = normalise_scores(
                propagate_scores(
                    reverse_edges, propagate_scores(forward_edges, hub_scores)
                )
            )
        authority_scores = normalise_scores(propagate_scores(forward_edges, hub_scores))
        hub_scores = normalise_scores(propagate_scores(reverse_edges, authority_scores))
    return (
        accounts.join(
            authority_scores.withColumnRenamed("score", "collector_score"),
            "acct",
            "left",
        )
        .join(
            hub_scores.withColumnRenamed("score", "distributor_score"), "acct", "left"
        )
        .fillna(0.0)
    )


def propagate_risk(
    network: Network,
    alerts: DataFrame,
    iterations: int = 10,
    damping: float = DAMPING_FACTOR,
) -> DataFrame:
    """Propagate risk: alerted accounts are fixed at 1, and others get the damped weighted mean of their neighbours."""
    weights = (
        explode_known_endpoints(network.pairs)
        .groupBy("acct")
        .agg(total("n", "acct <> partner").alias("weight"))
    )
    accounts = checkpoint(flag_members(weights, alerts, "is_alerted"))
    hash_key = _collision_free_hash(accounts)
    hashed_edges = network.both_ways.select(hash_key("src"), hash_key("dst"), "n")
    risk_sql = f"if(is_alerted, 1, coalesce({float(damping)!r}D * received / weight, 0)) AS risk"
    with laid_out(
        hashed_edges, 2 * network.n_pairs
    ) as edges, high_cardinality_agg_settings(accounts.sparkSession):
        nodes = accounts.select(
            hash_key("acct"),
            "weight",
            "is_alerted",
            F.expr("double(is_alerted) AS risk"),
        )
        state = checkpoint(nodes.repartition("acct").sortWithinPartitions("acct"))
        for _ in range(iterations):
            messages = edges.send(state.filter("risk > 0").select("acct", "risk"))
            incoming_risk = messages.groupBy("acct").agg(
                F.expr("sum(n * risk) AS received")
            )
            joined = state.join(incoming_risk.hint("merge"), "acct", "left")
            state = checkpoint(
                joined.selectExpr("acct", "weight", "is_alerted", risk_sql)
            )
    node_names = accounts.select(hash_key("acct"), F.col("acct").alias("name"))
    return state.join(node_names.hint("merge"), "acct").selectExpr(
        "name AS acct", "is_alerted", "risk"
    )


def _collision_free_hash(accounts: DataFrame, seed: int = 0) -> Callable[[str], Column]:
    """Return a hash function with no collisions on ``accounts``. Numeric keys join and group faster than strings."""

    def hash_key(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column).alias(column)

    is_collision_free = (
        accounts.groupBy(hash_key("acct")).count().filter("count > 1").isEmpty()
    )
    return hash_key if is_collision_free else _collision_free_hash(accounts, seed + 1)
