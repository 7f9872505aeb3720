"""Connected components and community detection by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.aggregates import total
from ledgersieve.operators.accounts import flag_members
from ledgersieve.operators.network.links import Links, Network, laid_out
from ledgersieve.operators.skew import HotKeys, LookupTable
from ledgersieve.sources.workspace import (
    ScratchSpace,
    checkpoint,
    observe_metrics,
    snapshot,
)

_ENDPOINT_PREFIXES = {"src": "src_", "dst": "dst_"}

# Nodes update their community synchronously. To stop them all from joining the same hub's community, early
# sweeps use a higher resolution to penalise large communities, and only a subset of nodes may move per sweep.
SWEEP_RESOLUTIONS = (4.0, 2.0, 1.0)
MOVABLE_NODE_PERCENT = 75
MIN_MODULARITY_GAIN = 0.03
# A sweep produces up to one candidate move per edge, and each task holds its partition's candidates in memory.
MAX_SWEEP_EDGES = 1_000_000


def find_connected_components(network: Network) -> DataFrame:
    """Return ``(acct, group)`` rows, where accounts share a group if and only if a path connects them.

    Each iteration contracts every node into a nearby one, chosen by a new random ordering. This removes a constant
    fraction of the nodes, so even a long path needs only O(log n) iterations over a shrinking edge set.
    """
    edges = network.to_payees.drop("n")
    n_edges = network.n_pairs
    mappings = []
    with ScratchSpace() as scratch:
        while n_edges:
            neighbours = edges.selectExpr(
                "stack(2, src, dst, dst, src) AS (acct, other)"
            )
            node_priority, neighbour_priority = (
                f"struct(xxhash64({len(mappings)}, {endpoint}) AS draw, {endpoint} AS node)"
                for endpoint in ("acct", "other")
            )
            parents = scratch.write(
                neighbours.groupBy("acct").agg(
                    F.expr(
                        f"least({node_priority}, min({neighbour_priority})).node AS group"
                    )
                )
            )
            group_lookup = LookupTable(_remap_groups(parents, parents), reused=True)
            mappings.append(group_lookup.table)
            cross_group_edges = group_lookup.attach_each(
                edges, _ENDPOINT_PREFIXES
            ).filter("src_group <> dst_group")
            contracted_edges = cross_group_edges.selectExpr(
                "least(src_group, dst_group) AS src",
                "greatest(src_group, dst_group) AS dst",
            )
            prev_edges, (edges, n_edges) = edges, scratch.write_counting(
                contracted_edges.distinct()
            )
            scratch.release(prev_edges, parents)
    return _resolve_final_groups(network.accounts, mappings)


def detect_communities(network: Network, seed: int = 42) -> DataFrame:
    """Return ``(acct, group)`` community assignments using a parallel Louvain method (Blondel et al., 2008).

    Each level moves nodes to a neighbour's community where that increases modularity, then contracts every
    community into one node. A level that decreases modularity is discarded.
    """
    mappings = []
    with ScratchSpace() as scratch:
        indexed_network, node_names = network.numbered(scratch)
        pairs = indexed_network.to_payees.selectExpr(
            "src", "dst", "double(n) AS weight"
        )
        edges, n_edges = _aggregate_edges(pairs, scratch)
        nodes, total_strength, modularity = _summarise_level(edges, scratch)
        while total_strength:
            hash_exprs = (
                f"xxhash64({seed}, {len(mappings)}, {sweep}, name)"
                for sweep in range(len(SWEEP_RESOLUTIONS))
            )
            move_mask_sql = " + ".join(
                f"if(pmod({hash_sql}, 100) < {MOVABLE_NODE_PERCENT}, {1 << n}, 0)"
                for n, hash_sql in enumerate(hash_exprs)
            )
            singletons = nodes.join(node_names, "acct").selectExpr(
                "acct", "strength", f"{move_mask_sql} AS turns", "acct AS group"
            )
            assignments = _run_local_moving(
                edges, n_edges, singletons, total_strength, scratch
            ).select("acct", "group")
            edges_with_groups = LookupTable(assignments).attach_each(
                edges.filter("src <= dst"),
                _ENDPOINT_PREFIXES,
                hot=HotKeys(edges, _ENDPOINT_PREFIXES),
            )
            pairs = edges_with_groups.selectExpr(
                "src_group", "dst_group", "if(src = dst, weight / 2, weight)"
            )
            prev_edges, prev_modularity = edges, modularity
            edges, n_edges = _aggregate_edges(
                pairs.toDF("src", "dst", "weight"), scratch
            )
            scratch.release(prev_edges, nodes)
            nodes, _, modularity = _summarise_level(edges, scratch)
            if modularity > prev_modularity:
                mappings.append(assignments)
            if modularity < prev_modularity + MIN_MODULARITY_GAIN:
                break
        groups = scratch.write(_resolve_final_groups(node_names, mappings))
        named_groups = LookupTable(node_names).attach_each(
            groups, {"acct": "own_", "group": "group_"}
        )
        return checkpoint(
            named_groups.selectExpr("own_name AS acct", "group_name AS group")
        )


def summarise_groups(assignments: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return each account's alert flag with its group's ID (the minimum account), size and alerted member count."""
    assignments = snapshot(flag_members(assignments, alerts, "is_alerted"))
    group_stats = assignments.groupBy("group").agg(
        F.min("acct").alias("group_id"),
        F.expr("count(*) AS group_size"),
        F.expr("count_if(is_alerted) AS n_alerted"),
    )
    return LookupTable(group_stats, key="group").attach(assignments).drop("group")


def _remap_groups(assignments: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace each account's group using ``mapping``, leaving unmapped groups unchanged."""
    joined = LookupTable(mapping).attach_each(assignments, {"group": "next_"})
    return joined.selectExpr("acct", "coalesce(next_group, group) AS group")


def _resolve_final_groups(
    accounts: DataFrame, mappings: Sequence[DataFrame]
) -> DataFrame:
    """Compose the mappings in reverse order, smallest first, to get each account's final group."""
    levels = [accounts.selectExpr("acct", "acct AS group"), *mappings]
    return reduce(lambda acc, level: _remap_groups(level, acc), reversed(levels))


def _summarise_level(
    edges: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, float, float]:
    """Return the node strengths (weighted degrees), their total, and the modularity of singleton communities."""
    nodes = edges.groupBy(F.expr("src AS acct")).agg(
        F.sum("weight").alias("strength"),
        total("weight", where="src = dst").alias("inside"),
    )
    nodes, observation = observe_metrics(
        nodes,
        ends="sum(strength)",
        inside="sum(inside)",
        squares="sum(strength * strength)",
    )
    nodes = scratch.write(nodes)
    metrics = observation.get
    total_strength = metrics["ends"]
    return (
        nodes,
        total_strength,
        (
            (
                metrics["inside"] / total_strength
                - metrics["squares"] / total_strength**2
            )
            if total_strength
            else 0.0
        ),
    )


def _aggregate_edges(pairs: DataFrame, scratch: ScratchSpace) -> tuple[DataFrame, int]:
    """Return symmetric edges with the total weight per node pair, and their count. Self-loop weights are doubled."""
    weights = pairs.groupBy(
        F.least(*_ENDPOINT_PREFIXES).alias("low"),
        F.greatest(*_ENDPOINT_PREFIXES).alias("high"),
    ).sum("weight")
    endpoints_sql = "stack(2, low, high, nullif(high, low), low) AS (src, dst)"
    edges = weights.toDF("low", "high", "weight").selectExpr(
        endpoints_sql, "if(low = high, 2 * weight, weight) AS weight"
    )
    return scratch.write_counting(edges.filter("src IS NOT NULL"))


def _run_local_moving(
    edges: DataFrame,
    n_edges: int,
    singletons: DataFrame,
    total_strength: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each node's group after one level's sweeps. ``turns`` is a bitmask of the sweeps in which it may move."""
    sweep_edges = edges.withColumn("weight", F.expr("if(src = dst, 0, weight)"))
    state = scratch.write(singletons.withColumn("volume", F.col("strength")))
    assignments = singletons
    with laid_out(sweep_edges, n_edges, MAX_SWEEP_EDGES) as partitioned_edges:
        for sweep, resolution in enumerate(SWEEP_RESOLUTIONS):
            if sweep:
                volume_lookup = LookupTable(
                    assignments.groupBy("group").agg(F.sum("strength").alias("volume")),
                    key="group",
                )
                state = scratch.write(volume_lookup.attach(assignments))
            prev_assignments, assignments = assignments, scratch.write(
                _run_sweep(partitioned_edges, state, resolution / total_strength, sweep)
            )
            scratch.release(prev_assignments, state)
    return assignments


def _run_sweep(edges: Links, state: DataFrame, penalty: float, sweep: int) -> DataFrame:
    """Move nodes to the community with the highest modularity gain, only ever to a larger one to prevent swaps.

    Neighbour messages are shuffled once, by receiving node. Messages to hubs are pre-aggregated map-side.
    """
    is_larger_sql = "(dst_volume > volume OR dst_volume = volume AND dst_group > group)"
    best_group = F.expr(
        f"max(struct(weight - {penalty!r}D * strength * others, group)).group AS group"
    )

    def select_best_group(messages: DataFrame, nodes: DataFrame) -> DataFrame:
        candidates = (
            messages.join(nodes, "acct")
            .selectExpr(
                "*",
                "group = dst_group AS stays",
                f"getbit(turns, {sweep}) = 1 AND {is_larger_sql} AS moves",
            )
            # Edges with no eligible move map to the current group, so that staying remains a candidate for every node.
            .groupBy(
                "acct",
                "strength",
                "turns",
                F.expr("if(moves, dst_group, group) AS group"),
                F.expr("if(moves, dst_volume, volume - strength) AS others"),
            )
            .agg(total("weight", where="stays OR moves").alias("weight"))
        )
        return candidates.groupBy("acct", "strength", "turns").agg(best_group)

    messages = edges.send(
        state.selectExpr("acct", "group AS dst_group", "volume AS dst_volume")
    )
    is_hub = F.col("acct").isin(edges.hubs)
    non_hub_assignments = select_best_group(
        messages.filter(~is_hub), state.hint("shuffle_hash")
    )
    return (
        non_hub_assignments.union(
            select_best_group(
                messages.filter(is_hub), F.broadcast(state.filter(is_hub))
            )
        )
        if edges.hubs
        else non_hub_assignments
    )
