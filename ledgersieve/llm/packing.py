"""Pack tokenised documents into training sequences without splitting documents that fit (Ding et al., 2024)."""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.llm.packing_plan import (
    PackingPattern,
    best_fit_decreasing,
    reduce_by_dominance,
)
from ledgersieve.session import shuffle_partitions
from ledgersieve.sources.workspace import snapshot

ID_BYTES = 4

_PLACEMENT_INT_COLUMNS = (
    "place_length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
)
_PLACEMENT_SCHEMA = pa.schema(
    dict.fromkeys(_PLACEMENT_INT_COLUMNS, pa.int64()) | {"dominant": pa.bool_()}
)


def split_into_pieces(tokenised: DataFrame, capacity: int) -> DataFrame:
    """Split ``(doc_id, ids)`` rows into ``(doc_id, piece, start, length, ids)``, with ids packed as 32-bit integers.

    Only documents longer than ``capacity`` tokens are split, into full-length pieces and a remainder. Null or empty
    ids produce no pieces. Each row is split independently, even if its ``doc_id`` is null or duplicated.
    """
    piece_bytes = ID_BYTES * capacity
    return (
        tokenised.selectExpr(
            "doc_id", "ids", f"int(ceil(length(ids) / {piece_bytes})) AS n_pieces"
        )
        .selectExpr(
            "doc_id", "ids", "posexplode(array_repeat(0, n_pieces)) AS (piece, unused)"
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"substring(ids, piece * {piece_bytes} + 1, {piece_bytes}) AS ids",
        )
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {capacity}L AS start",
            f"length(ids) div {ID_BYTES} AS length",
            "ids",
        )
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id``, ``offset`` and ``dominant`` to pieces with ``doc_id``, ``piece`` and ``length``.

    The packing is planned for the whole corpus from its length histogram, which has at most ``capacity`` rows.
    Sequences that provably belong to an optimal packing are fixed first and marked ``dominant``; best-fit decreasing
    packs the rest. Pieces are then ranked within each length and assigned to the plan's slots for that length in rank
    order. Sequence ids and offsets are contiguous from 0. Duplicate pieces each get their own slot.
    """
    output_cols = ("sequence_id", "offset", "dominant")
    rows = snapshot(pieces.drop(*output_cols)).select(
        F.col("length"), F.struct("*").alias("row")
    )
    counts = dict(
        rows.groupBy(F.when(F.col("length").between(1, capacity), F.col("length")))
        .count()
        .collect()
    )
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length between 1 and {capacity}"
        )
    dominant_patterns, remaining_counts = reduce_by_dominance(counts, capacity)
    placements = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _build_placement_table(
                dominant_patterns, best_fit_decreasing(remaining_counts, capacity)
            )
        )
    )
    assigned = _rank_within_length(rows).join(
        placements,
        F.expr("length = place_length AND rank >= first_rank AND rank < end_rank"),
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
        "dominant",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its packed ``ids`` and the ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _rank_within_length(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length. Each length is sharded across all partitions to avoid skew."""
    shard = F.pmod(
        F.xxhash64("row.doc_id", "row.piece"),
        F.lit(shuffle_partitions(rows.sparkSession)),
    )
    sharded = rows.withColumn("shard", shard)
    shard_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", shard_offset.alias("earlier"))
    )
    rank_in_shard = F.row_number().over(
        Window.partitionBy("length", "shard").orderBy("row.doc_id", F.xxhash64("row"))
    )
    return sharded.join(offsets, ["length", "shard"]).withColumn(
        "rank", F.col("earlier") + rank_in_shard - 1
    )


def _build_placement_table(
    dominant_patterns: Sequence[PackingPattern],
    best_fit_patterns: Sequence[PackingPattern],
) -> pa.Table:
    """Build one row per run of equal lengths in a pattern. The capacity bounds the number of patterns and of runs."""
    placements = []
    next_rank = Counter()
    sequence_id = 0
    for index, (lengths, repeats) in enumerate(
        [*dominant_patterns, *best_fit_patterns]
    ):
        offset = 0
        for length, run in itertools.groupby(lengths):
            per_sequence = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * repeats
            placements.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                    index < len(dominant_patterns),
                )
            )
            offset += per_sequence * length
        sequence_id += repeats
    return pa.Table.from_pylist(
        [dict(zip(_PLACEMENT_SCHEMA.names, placement)) for placement in placements],
        _PLACEMENT_SCHEMA,
    )
