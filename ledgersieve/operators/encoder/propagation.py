"""Weighted neighbour aggregation, the only encoder step that requires a shuffle.

This is a block-wise sparse matrix product. Nodes are assigned round-robin to *blocks*, each a DataFrame row that
stores its nodes' vectors as packed matrices: node i is row i div n of block i mod n. A block's outgoing edges form
a *tile*, except that a hub's edges are split into dedicated tiles. To propagate, each tile is joined to its source
nodes, each task pre-aggregates its tiles' messages by target node, and the partial sums are shuffled to the target
blocks. A hub with many payers therefore receives a few vectors per task rather than one per payer.
Each block has its own partition, so a larger graph increases the number of tasks rather than their size.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgersieve.functions.vectors import from_matrix, sum_vectors
from ledgersieve.operators.encoder import kernels
from ledgersieve.operators.encoder.kernels import (
    WEIGHTINGS,
    BlockFunction,
    Step,
    each_row,
    unpack,
    unpack_accounts,
)
from ledgersieve.operators.skew import LookupTable, bounded_task_settings
from ledgersieve.operators.subgraph import TransferGraph
from ledgersieve.session import (
    fixed_partitioning,
    partitions_for,
    session_settings,
    round_up_to_cores,
)
from ledgersieve.sources.workspace import (
    SHUFFLE_CLEANUP,
    cached,
    checkpoint,
    checkpoint_with_metrics,
)

MIN_EDGES_PER_BLOCK = 10_000
MOST_BLOCK_LINKS = 250_000
# A node with more edges than this is a hub, and its edges are split into tiles of about this size.
EDGES_PER_HUB_TILE = 100_000
# With more blocks than this, summaries are pre-aggregated on the executors before being collected.
MAX_COLLECTED_SUMS = 256

# Each row is a whole block, so keep cache batches and off-heap Arrow batches small.
_SMALL_BATCH_CONF = {
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_TILE_KEY = ["place", "block", "tile"]


@dataclass(frozen=True)
class BlockedGraph:
    """A graph partitioned for repeated propagation. Create one with :func:`blocked_graph`."""

    blocks: DataFrame
    tiles: DataFrame
    n_blocks: int
    n_nodes: int
    n_edges: int

    def propagate(self, blocks: DataFrame, step: Step) -> DataFrame:
        """Run one propagation step and return the updated blocks, each with a ``summary`` for :meth:`total` to sum."""
        n_blocks = self.n_blocks

        def scatter(tile_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return step.scatter(each_row(tile_batches), n_blocks)

        def gather(
            message_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield step.gather(message_batches, n_blocks)

        tile_inputs = _partition_tiles(
            _build_tile_inputs(blocks, [*step.kept, *step.reads]), self.n_blocks
        )
        tiles = self.tiles.selectExpr(*_TILE_KEY, f"{step.weighting} AS links")
        return (
            # Keep the inputs on the left: Spark re-aliases a self-join's right side, so earlier steps would miss the cache.
            tile_inputs.join(tiles.hint("merge"), _TILE_KEY)
            .mapInArrow(scatter, from_arrow_schema(step.parcel_schema))
            .repartitionById(self.n_blocks, "block")
            # Summing messages in a fixed order also makes results bitwise reproducible.
            .sortWithinPartitions("block", F.asc_nulls_first("sender"))
            .groupBy("block")
            .applyInArrow(gather, from_arrow_schema(step.result_schema))
        )

    def knowing_receivers(
        self, weighting: str, blocks: DataFrame, matrix_col: str
    ) -> DataFrame:
        """Join one weighting's tiles to their receivers' rows of a narrow matrix in ``blocks``, and checkpoint them."""
        tiles = self.tiles.selectExpr(*_TILE_KEY, f"{weighting} AS links")
        receivers = tiles.mapInArrow(
            kernels.list_receivers, from_arrow_schema(kernels.RECEIVER_SCHEMA)
        )
        nodes = blocks.mapInArrow(
            partial(kernels.list_nodes, matrix_col),
            from_arrow_schema(kernels.NODE_SCHEMA),
        )
        receiver_vectors = (
            _partition_tiles(
                receivers.join(nodes.hint("merge"), "receiver"), self.n_blocks
            )
            .groupBy(*_TILE_KEY)
            .applyInArrow(kernels.pack_known, from_arrow_schema(kernels.KNOWN_SCHEMA))
        )
        return checkpoint(
            tiles.join(
                _partition_tiles(receiver_vectors, self.n_blocks).hint("merge"),
                _TILE_KEY,
            )
        )

    def summarise(self, blocks: DataFrame, step: Step, tiles: DataFrame) -> DataFrame:
        """Compute only a step's summaries, on the sender side and without shuffling any messages.

        The summary must be a sum over nodes that is linear in their incoming messages. ``tiles`` must come from
        :meth:`knowing_receivers`, called with the step's weighting and the single matrix in ``step.kept``.
        """
        n_blocks = self.n_blocks

        def compute_partial_summaries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return step.summarise(each_row(batches), n_blocks)

        tile_inputs = _partition_tiles(
            _build_tile_inputs(blocks, ["scale", *step.reads]).drop("accounts"),
            n_blocks,
        )
        joined = tile_inputs.join(tiles.hint("merge"), _TILE_KEY)
        return joined.mapInArrow(
            compute_partial_summaries, from_arrow_schema(kernels.SUMMARY_SCHEMA)
        )

    def total(self, blocks: DataFrame, width: int) -> np.ndarray:
        """Sum all block summaries into a matrix with ``width`` columns."""
        if self.n_blocks > MAX_COLLECTED_SUMS:
            blocks = blocks.groupBy(F.col("block") % MAX_COLLECTED_SUMS).agg(
                sum_vectors("summary").alias("summary")
            )
        return np.sum(
            [row.summary for row in blocks.select("summary").collect()], axis=0
        ).reshape(-1, width)

    def per_account(
        self,
        blocks: DataFrame,
        vector_fn: BlockFunction,
        input_cols: Sequence[str],
        name: str,
    ) -> DataFrame:
        """Unpack blocks into a checkpoint with one row per ``acct`` and its ``vector_fn`` output in column ``name``."""
        n_blocks = self.n_blocks

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in each_row(batches):
                vectors = from_matrix(vector_fn(unpack(row, input_cols, n_blocks)))
                yield unpack_accounts(row).append_column(name, vectors).drop_null()

        projected = blocks.select("block", "n_rows", "accounts", *input_cols)
        return checkpoint(
            projected.mapInArrow(unpack_blocks, f"acct string, {name} array<double>")
        )


@contextmanager
def blocked_graph(
    graph: TransferGraph, output_filter: str = "true"
) -> Iterator[BlockedGraph]:
    """Partition a graph into blocks and tiles, and cache them for the duration of the context.

    All nodes take part in every step, but ``per_account`` only returns those matching the SQL ``output_filter``.
    """
    spark = graph.nodes.sparkSession
    with bounded_task_settings(graph.edges):
        pairs = count_edge_pairs(graph)
        counts, metrics = checkpoint_with_metrics(
            count_node_transfers(graph.nodes, pairs),
            n_nodes="count(*)",
            n_edges="sum(paid)",
            n_links="sum(n_links)",
        )
    n_blocks = round_up_to_cores(
        spark,
        partitions_for(
            spark, metrics["n_links"], MIN_EDGES_PER_BLOCK, MOST_BLOCK_LINKS
        ),
    )
    tiled_edges = _partition_tiles(
        _build_tiled_edges(pairs, counts, n_blocks), n_blocks
    )
    tiles = tiled_edges.groupBy(*_TILE_KEY).applyInArrow(
        kernels.pack_tile, from_arrow_schema(kernels.TILE_SCHEMA)
    )
    blocks = (
        counts.join(
            graph.nodes.selectExpr(
                "node_id", f"if({output_filter}, acct, NULL) AS acct"
            ).hint("merge"),
            "node_id",
        )
        .withColumn("block", F.expr(f"int(node_id % {n_blocks})"))
        .repartitionById(n_blocks, "block")
        .groupBy("block")
        .applyInArrow(
            kernels.pack_block,
            from_arrow_schema(kernels.block_schema(["scale", "degrees"])),
        )
    )
    with (
        fixed_partitioning(spark, n_blocks),
        session_settings(spark, _SMALL_BATCH_CONF | SHUFFLE_CLEANUP),
        cached(checkpoint(blocks)) as blocks,
        cached(
            checkpoint(
                _partition_tiles(tiles, n_blocks).sortWithinPartitions(*_TILE_KEY)
            )
        ) as tiles,
    ):
        yield BlockedGraph(
            blocks, tiles, n_blocks, metrics["n_nodes"], metrics["n_edges"]
        )


def count_edge_pairs(graph: TransferGraph) -> DataFrame:
    """Count transfers per ``(src, dst)`` pair as ``n``, and checkpoint the result."""
    return checkpoint(graph.edges.groupBy("src", "dst").agg(F.expr("count(*) AS n")))


def count_node_transfers(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute each node's outgoing, incoming and self-transfer counts, edge count upper bound, and hub tile count."""
    endpoints = pairs.selectExpr(
        "stack(2, src, n, 0L, 0L, dst, 0L, n, if(src = dst, n, 0)) AS (node_id, paid, got, own)"
    )
    return (
        endpoints.union(nodes.selectExpr("node_id", "0L", "0L", "0L"))
        .groupBy("node_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("paid", "got", "own")),
            F.expr("count(*) AS n_links"),
        )
        .withColumn(
            "n_tiles",
            F.expr(
                f"if(n_links > {EDGES_PER_HUB_TILE}, ceil(n_links / {EDGES_PER_HUB_TILE}), 0)"
            ),
        )
    )


def _build_tiled_edges(pairs: DataFrame, counts: DataFrame, n_blocks: int) -> DataFrame:
    """Build edges in both directions per pair and a self-loop per node, each with its tile and unscaled weights."""
    last_tile = f"sum(n_tiles) OVER (PARTITION BY node_id % {n_blocks} ORDER BY node_id) AS last_tile"
    hubs = LookupTable(
        counts.where("n_tiles > 0").selectExpr("node_id", "n_tiles", last_tile),
        key="node_id",
    )
    bidirectional_expr = f"stack(2, src, dst, n, 0L, -n, dst, src, 0L, n, -n) AS (source, target, {', '.join(WEIGHTINGS)})"
    pair_edges = hubs.attach(
        pairs.where("src <> dst").selectExpr(bidirectional_expr), on="source"
    ).selectExpr(
        "source",
        "target",
        *WEIGHTINGS,
        "coalesce(int(last_tile - pmod(xxhash64(target), n_tiles)), 0) AS tile",
    )
    self_loops = counts.selectExpr(
        "node_id", "node_id", "1L", "1L", "paid + got - 2 * own", "0"
    )
    return pair_edges.union(self_loops).selectExpr(
        f"int(source % {n_blocks}) AS block",
        "tile",
        f"if(tile = 0, int(source div {n_blocks}), 0) AS source_row",
        f"int(target % {n_blocks}) AS target_block",
        f"int(target div {n_blocks}) AS target_row",
        *WEIGHTINGS,
    )


def _build_tile_inputs(blocks: DataFrame, matrix_cols: Sequence[str]) -> DataFrame:
    """Explode blocks into one row per tile. Tile 0 gets the whole block; a hub tile gets only the hub's vectors."""

    def slice_matrix(name: str) -> str:
        stride = f"int(length({name}) div n_rows)"
        return f"if(tile = 0, {name}, substring({name}, hub_row * {stride} + 1, {stride})) AS {name}"

    tiles = blocks.selectExpr(
        "*", "posexplode(concat(array(NULL), hub_rows)) AS (tile, hub_row)"
    )
    metadata_exprs = (
        "block",
        "n_rows",
        "if(tile = 0, hub_rows, array()) AS hub_rows",
        "tile",
        "hub_row",
    )
    accounts_expr = "if(tile = 0, accounts, NULL) AS accounts"
    return tiles.selectExpr(
        *metadata_exprs, accounts_expr, *map(slice_matrix, dict.fromkeys(matrix_cols))
    )


def _partition_tiles(tiles: DataFrame, n_blocks: int) -> DataFrame:
    """Co-locate each block's first tile with the block, and spread its other tiles over the following partitions."""
    return tiles.withColumn("place", F.expr("block + tile")).repartitionById(
        n_blocks, "place"
    )
