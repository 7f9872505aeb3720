"""Find verified links between nodes that share a bucket, without materialising every pair in a bucket.

A bucket is any blocking key that generates candidates: a MinHash band, a prefix n-gram or a block of fingerprint bits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.llm.bloom import BlockedBloomFilter
from ledgersieve.llm.union_find import (
    connected_components,
    compress_paths,
    coalesce_by_row_count,
    replace_with_roots,
)
from ledgersieve.session import partitions_for
from ledgersieve.sources.workspace import ScratchSpace

# Nodes are compared in tiles (pairs of blocks), which bounds the work per join key by the square of this value.
BLOCK_NODES = 256
# Comparisons cost far more than the data size suggests, so tasks are sized by the number of nodes they compare.
MAX_COMPARISONS_PER_TASK = 10_000
# Indexing a payload costs as much as a few comparisons, so it only pays off in groups of at least this many nodes.
MIN_INDEXED_NODES = 12


@dataclass(frozen=True)
class PairVerifier:
    """Exact similarity check. ``payloads`` is ``(node, payload)``, and ``similar`` compares two payloads.

    The ``unpacking`` steps are applied to payloads after their last shuffle. Payloads that will be compared many times
    also go through the ``indexing`` steps, which may add data that lets ``similar`` reject a pair early. Spark
    interprets steps that contain a lambda and compiles the rest, so keep the two kinds of expression in separate steps.
    """

    payloads: DataFrame
    similar: Callable[[Column, Column], Column]
    unpacking: Sequence[Callable[[Column], Column]] = ()
    indexing: Sequence[Callable[[Column], Column]] = ()


@dataclass(frozen=True)
class BucketRefiner:
    """A more expensive but more selective blocking scheme, for large groups of similar nodes that are not linked.

    ``postings`` maps payloads to buckets. Any two that pass verification must share a bucket in which at least one has
    ``leads`` set. ``cost`` estimates the cost of refining one payload, measured in comparisons.
    """

    postings: Callable[[DataFrame], DataFrame]
    cost: Callable[[Column], Column]


class Candidates:
    """Candidate pairs: nodes that share a bucket in which at least one of the two has ``leads`` set.

    ``postings`` is ``(bucket, node, leads)``, unique on bucket and node. It is scanned twice, or once if the caller
    passes ``bucket_counts``: a materialised ``(bucket, size)`` table of the shared buckets, and its row count.
    """

    def __init__(
        self,
        postings: DataFrame,
        scratch: ScratchSpace,
        bucket_counts: tuple[DataFrame, int] | None = None,
    ):
        self._scratch = scratch
        shared_buckets, n_shared = bucket_counts or _find_shared_buckets(
            postings, scratch
        )
        bloom = BlockedBloomFilter(shared_buckets, F.col("bucket"), n_shared)
        memberships = bloom.possible_hits(postings, F.col("bucket")).join(
            shared_buckets, "bucket"
        )
        memberships = memberships.withColumn(
            "centrality", F.sum("size").over(Window.partitionBy("node"))
        )
        self._seats, self._n_seats = scratch.write_counting(memberships)

    @property
    def nodes(self) -> DataFrame:
        """The distinct candidate nodes, each of which needs a payload."""
        return self._seats.select("node").distinct()

    def links(self, verifier: PairVerifier) -> DataFrame:
        """Return one ``(a, b)`` row per verified pair. This is quadratic in the size of a near-duplicate group."""
        singleton_exprs = (
            "node AS component",
            "bigint(NULL) AS side",
            "bigint(NULL) AS met",
            "true AS divided",
        )
        return self._meet_in_tiles(
            self._write(
                _with_home_pivots(self._with_pivots().selectExpr("*", *singleton_exprs))
            ),
            verifier,
        )

    def forest(
        self, verifier: PairVerifier, refiner: BucketRefiner | None = None
    ) -> DataFrame:
        """Return ``(node, root)`` for the connected components of :meth:`links`, skipping pairs known to be connected.

        Each node is first compared with the pivots of its buckets, which connects a near-duplicate group in linear
        time. Only nodes still in different components are then compared pairwise, unless there are so many that
        re-bucketing them with ``refiner`` is cheaper. No link is missed in either case.
        """
        memberships = self._write(self._with_pivots().filter("node <> pivot"))
        pivot_links = self._scratch.write(_match_against_pivots(memberships, verifier))
        parents = pivot_links.groupBy("node").agg(
            F.expr("max_by(pivot, (pivot_centrality, pivot))")
        )
        roots = compress_paths(parents, self._n_seats, self._scratch)
        links = replace_with_roots(
            pivot_links.select("node", "pivot"), roots, "node", "pivot"
        )

        labelled = memberships.selectExpr(
            "*", "node AS component", "pivot AS side", "pivot AS met"
        )
        labelled = self._write(replace_with_roots(labelled, roots, "component", "side"))
        if (
            refiner
            and (oversized := self._crowded_buckets(labelled, verifier, refiner))
            is not None
        ):
            members = self._write(
                labelled.join(oversized, "bucket", "left_semi")
                .select("node")
                .distinct()
            )
            refined = Candidates(
                refiner.postings(verifier.payloads.join(members, "node")), self._scratch
            )
            links = links.union(
                replace_with_roots(refined.forest(verifier), roots, "node", "root")
            )
            labelled = labelled.join(oversized, "bucket", "left_anti")
        unresolved = with_group_aggregates(
            labelled, "bucket", F.expr("min(component) < max(component) AS divided")
        )
        unresolved, n_unresolved = self._scratch.write_counting(
            coalesce_by_row_count(_with_home_pivots(unresolved), self._n_seats)
        )
        if n_unresolved:
            links = links.union(self._meet_in_tiles(unresolved, verifier))
        merged = connected_components(links, self._scratch)
        return self._write(replace_with_roots(roots, merged, "root").union(merged))

    def _crowded_buckets(
        self, memberships: DataFrame, verifier: PairVerifier, refiner: BucketRefiner
    ) -> DataFrame | None:
        """Return buckets with so many nodes outside the pivot's component that refining beats pairwise comparison."""
        unmatched_counts = (
            memberships.filter(f"size > {BLOCK_NODES} AND component <> side")
            .groupBy("bucket", "pivot")
            .count()
        )
        oversized, n_oversized = self._scratch.write_counting(
            unmatched_counts.filter(f"count > {BLOCK_NODES}")
        )
        if n_oversized:
            with_payloads = oversized.join(
                verifier.payloads.toDF("pivot", "payload"), "pivot"
            )
            to_refine = with_payloads.filter(
                F.col("count") > refiner.cost(F.col("payload"))
            )
            oversized, n_oversized = self._scratch.write_counting(
                to_refine.select("bucket")
            )
        return oversized if n_oversized else None

    def _with_pivots(self) -> DataFrame:
        """Add each bucket's pivot: its most central node, which among near-duplicates tends to be the original."""
        most_central = F.expr("max((centrality, node))")
        return with_group_aggregates(
            self._seats,
            "bucket",
            most_central.node.alias("pivot"),
            most_central.centrality.alias("pivot_centrality"),
        )

    def _meet_in_tiles(
        self, memberships: DataFrame, verifier: PairVerifier
    ) -> DataFrame:
        """Return linked pairs of components, using a tiled self-join.

        Each node is assigned to one block and replicated to every block that contains one of its candidates. Nodes
        with the same ``side`` are already connected, so they get their own blocks, which are not compared together.
        """
        with_group_sizes = with_group_aggregates(
            memberships, "home", F.expr("count_if(at_home) AS n_housed")
        )
        block = F.expr(
            f"xxhash64(home, pmod(xxhash64(node), ceil(n_housed / {BLOCK_NODES})))"
        )
        memberships = self._write(with_group_sizes.withColumn("block", block))
        bucket_blocks = memberships.groupBy("bucket", F.expr("side AS host_side")).agg(
            F.expr("collect_set(block) AS all_blocks"),
            F.expr("collect_set(if(leads, block, NULL)) AS led_blocks"),
        )
        replicas = (
            memberships.join(bucket_blocks, "bucket")
            .filter("coalesce(side <> host_side, true)")
            .groupBy(
                "node",
                "component",
                "block",
                "met",
                F.expr(f"n_housed >= {MIN_INDEXED_NODES} AS is_busy"),
            )
            .agg(
                F.expr(
                    "array_distinct(flatten(collect_set(if(leads, all_blocks, led_blocks)))) AS hosts"
                )
            )
            .join(verifier.payloads, "node")
            .selectExpr(
                "node",
                "component",
                "block",
                "met",
                "is_busy",
                "payload",
                "explode(hosts) AS host",
            )
            .selectExpr(
                "*", "least(block, host) AS low", "greatest(block, host) AS high"
            )
        )
        (replicas, n_replicas), tile_keys = self._scratch.write_counting(replicas), [
            "low",
            "high",
        ]
        n_tasks = partitions_for(
            replicas.sparkSession,
            n_replicas,
            least_rows=BLOCK_NODES,
            most_rows=MAX_COMPARISONS_PER_TASK,
        )
        left, right = (
            _unpack_payloads(
                replicas.filter(f"block = {key}").repartition(n_tasks, *tile_keys),
                verifier,
            )
            for key in tile_keys
        )
        needs_comparison = F.expr(
            "a.component <> b.component AND (a.block <> b.block OR a.node < b.node)"
            " AND NOT array_contains(a.met, b.node) AND NOT array_contains(b.met, a.node)"
        )
        pairs = left.alias("a").join(right.alias("b").hint("merge"), tile_keys)
        is_linked = F.when(
            needs_comparison, verifier.similar(F.col("a.payload"), F.col("b.payload"))
        )
        return pairs.filter(is_linked).selectExpr(
            "a.component AS a", "b.component AS b"
        )

    def _write(self, rows: DataFrame) -> DataFrame:
        return self._scratch.write(coalesce_by_row_count(rows, self._n_seats))


def with_group_aggregates(rows: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-key aggregates to rows with a non-null key. Unlike a window, this does not force a key into one task.

    The key is re-emitted as an aggregate value, so the join does not reuse the aggregation's partitioning and Spark
    can split skewed partitions.
    """
    totals = rows.groupBy(F.col(key).alias("_key")).agg(
        F.any_value(key).alias(key), *aggregates
    )
    return rows.join(totals.drop("_key"), key)


def _find_shared_buckets(
    postings: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    sizes = postings.groupBy("bucket").agg(
        F.expr("count(*) AS size"), F.expr("bool_or(leads) AS is_led")
    )
    return scratch.write_counting(sizes.filter("size > 1 AND is_led").drop("is_led"))


def _match_against_pivots(memberships: DataFrame, verifier: PairVerifier) -> DataFrame:
    pairs = (
        memberships.select("node", "pivot", "pivot_centrality")
        .distinct()
        .join(verifier.payloads, "node")
    )
    pairs = pairs.join(verifier.payloads.toDF("pivot", "pivot_payload"), "pivot")
    pairs = pairs.selectExpr(
        "node", "pivot", "pivot_centrality", "array(payload, pivot_payload) AS ends"
    )
    node_payload = F.col("ends")[0]
    pivot_payload = F.col("ends")[1]
    for step in verifier.unpacking:
        pairs = pairs.withColumn(
            "ends", _evaluate_once(F.array(step(node_payload), step(pivot_payload)))
        )
    return pairs.filter(verifier.similar(node_payload, pivot_payload)).drop("ends")


def _unpack_payloads(replicas: DataFrame, verifier: PairVerifier) -> DataFrame:
    payload = F.col("payload")
    for step in verifier.unpacking:
        replicas = replicas.withColumn("payload", _evaluate_once(step(payload)))
    for step in verifier.indexing:
        replicas = replicas.withColumn(
            "payload",
            _evaluate_once(F.when(F.col("is_busy"), step(payload)).otherwise(payload)),
        )
    return replicas


def _evaluate_once(value: Column) -> Column:
    """Wrap the value in a generator expression so that Spark does not recompute it at each later reference."""
    return F.explode_outer(F.array(value))


def _with_home_pivots(memberships: DataFrame) -> DataFrame:
    """Return the memberships of ``divided`` (multi-component) buckets, with a ``home`` grouping key for each node.

    The key is derived from the pivot of the node's largest such bucket, which co-locates similar nodes.
    """
    node_window = Window.partitionBy("node")
    largest = F.expr(
        "max((divided, size, bucket, pivot, if(side = component, side, NULL) AS side))"
    ).over(node_window)
    assigned = memberships.select(
        "divided",
        "bucket",
        "node",
        "leads",
        "component",
        largest.side.alias("side"),
        F.xxhash64(largest.pivot, largest.side).alias("home"),
        (largest.bucket == F.col("bucket")).alias("at_home"),
        F.sort_array(F.collect_set("met").over(node_window)).alias("met"),
    )
    return assigned.filter("divided").drop("divided")
