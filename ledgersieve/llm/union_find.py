"""Distributed union-find: trees are merged by aggregation and compressed by pointer jumping.

A forest is a ``(node, root)`` table with no rows for the roots themselves. No step collects a whole component into
one partition: aggregates are combined map-side, and scratch tables let joins split a skewed root key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.session import partitions_for
from ledgersieve.sources.workspace import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return the forest for a two-column edge list, with each component rooted at its smallest node.

    Each iteration attaches every node to its smallest neighbour, then contracts the edges to the roots. A root that
    gains no children in one iteration is merged in the next, so the iteration count is logarithmic even for a chain.
    """
    edges = edges.toDF("a", "b")
    forest = edges.toDF("node", "root").limit(0)
    while True:
        remaining_edges = (
            edges.filter("a <> b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        edges, n_edges = scratch.write_counting(remaining_edges)
        if not n_edges:
            return forest
        roots = compress_paths(edges.groupBy("a").min("b"), n_edges, scratch)
        forest = replace_with_roots(forest, roots, "root").union(roots)
        edges = replace_with_roots(edges, roots, "a", "b")


def compress_paths(
    parents: DataFrame, max_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Resolve acyclic ``(node, parent)`` rows to a forest by repeatedly pointing each node at its grandparent."""
    forest, table = parents.toDF("node", "root"), None
    while True:
        updated = forest.join(forest.toDF("root", "above"), "root", "left")
        updated = updated.selectExpr(
            "node", "coalesce(above, root) AS root", "above IS NOT NULL AS moved"
        )
        previous_table, (table, n_updated) = table, scratch.write_counting(
            coalesce_by_row_count(updated, max_rows), "moved"
        )
        scratch.release(previous_table)
        forest = table.drop("moved")
        if not n_updated:
            return forest


def replace_with_roots(df: DataFrame, forest: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in the given columns with their roots."""
    for column in columns:
        joined = df.join(
            forest.toDF("_node", "_root"), F.col(column) == F.col("_node"), "left"
        )
        df = joined.withColumn(column, F.coalesce("_root", column)).drop(
            "_node", "_root"
        )
    return df


def coalesce_by_row_count(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce narrow rows to a partition count sized for ``max_rows``, as there are far fewer edges than documents."""
    return df.coalesce(
        partitions_for(
            df.sparkSession, max_rows, least_rows=20_000, most_rows=1_000_000
        )
    )
