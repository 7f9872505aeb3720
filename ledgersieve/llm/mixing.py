"""Sample whole documents to match source weights, using pivotal dependent rounding (Deville and Tillé, 1998).

A source's target implies the same fractional number of copies for each of its documents. Rounding them independently
would give an error that grows with the square root of the document count. Instead, pairs of documents exchange
size-weighted probability mass, randomly but without bias, until one of the two is integral. The remaining fractions
are combined in a tree reduction, so the source's total is preserved until a single fractional document is left, which
is rounded to the nearest integer.

A document's size is its word count. Null and empty texts have size 0 and are never sampled. A null source is treated as
a separate source, rows are deduplicated on id and text, and empty input gives an empty plan. Every random draw is a
hash of the document, so the result is deterministic regardless of partitioning and task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.expressions import WORD_PATTERN, unique_column_name
from ledgersieve.llm.identity import document_key, join_distinct_documents
from ledgersieve.operators.ordering import add_sorted_positions
from ledgersieve.operators.skew import ExactHotKeys, LookupTable
from ledgersieve.sources.workspace import ScratchSpace

# A probability this close to 0 or 1 differs from it only by floating-point error.
_TOLERANCE = 1e-12
# Non-null key that preserves the sort order of source names, with nulls last.
_SOURCE_KEY_SQL = "nvl(concat('+', source), 'none') AS source_key"


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mixture of ``share`` times the corpus word count, with at most ``max_copies`` of each document.

    ``fan_in`` is the approximate number of documents in each node of the reduction tree.
    """

    share: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 256

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "the share cannot be negative, a copy must be allowed, and a node needs two children"
            )


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Return each document's ``size``, ``copies`` and words ``taken``, and its source's ``source_size`` and ``target``.

    ``weights`` is either a table of ``source`` and ``weight``, where sources without a positive weight are not sampled,
    or a sequence of numbers assigned round-robin to the sources in code point order, nulls last. Each target is capped
    at ``max_copies`` times the source size, and the excess is redistributed to the other sources. Each source ends up
    within half a document of its target.
    """
    sized_docs = docs.select(
        document_key().alias("document"),
        "doc_id",
        "source",
        _word_count().alias("size"),
    )
    deduplicated = sized_docs.groupBy("document", "doc_id", "size").agg(
        F.min("source").alias("source")
    )
    with ScratchSpace() as scratch:
        documents = scratch.write(deduplicated.selectExpr("*", _SOURCE_KEY_SQL))
        totals = documents.groupBy("source_key").agg(
            F.expr("sum(size) AS source_size"), F.expr("count(*) AS n_docs")
        )
        sources = scratch.write(_join_source_weights(totals, weights, scratch))
        targets = LookupTable(
            sources.withColumn(
                "target", _compute_source_target(sources, settings)
            ).drop("weight"),
            key="source_key",
        )
        with_targets = targets.attach(
            documents, hot=ExactHotKeys(sources.select("source_key", "n_docs"))
        )
        rate = "if(size = 0, 0D, target / source_size)"
        with_targets = with_targets.selectExpr(
            "*", f"int(floor({rate})) AS copies", f"{rate} % 1 AS chance"
        )
        rounded = _tree_round_probabilities(with_targets, settings, scratch).withColumn(
            "copies", F.expr("copies + int(chance >= 0.5)")
        )
        columns = (
            "doc_id",
            "size",
            "source_size",
            "target",
            "copies * size AS taken",
            "copies",
            "source",
            "document",
        )
        return scratch.result(rounded.selectExpr(*columns))


def build_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each document as many times as the plan specifies, adding a zero-based ``copy`` index."""
    copies_col = unique_column_name(docs, "copies")
    selected = plan.filter("copies > 0").select(
        "document.*", F.col("copies").alias(copies_col)
    )
    copy_index = F.explode(F.sequence(F.lit(0), F.col(copies_col) - 1))
    return (
        join_distinct_documents(docs, selected, "inner")
        .withColumn("copy", copy_index)
        .drop(copies_col)
    )


def pivot(
    probs: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one probability to 0 or 1, preserving each expectation and the size-weighted sum.

    The pending fractional document is paired with the next one, and probability mass moves between them until one
    reaches 0 or 1. The next document's draw, uniform between 0 and 1, picks the direction with odds that make the
    expected transfer 0.
    """
    probs, pending = list(probs), None
    for current in [index for index, prob in enumerate(probs) if 0 < prob < 1]:
        if pending is None:
            pending = current
            continue
        gain = min(
            (1 - probs[pending]) * sizes[pending], probs[current] * sizes[current]
        )
        loss = min(
            probs[pending] * sizes[pending], (1 - probs[current]) * sizes[current]
        )
        transfer = gain if draws[current] * (gain + loss) < loss else -loss
        probs[pending] = _round_near_integer(probs[pending] + transfer / sizes[pending])
        probs[current] = _round_near_integer(probs[current] - transfer / sizes[current])
        pending = next(
            (index for index in (pending, current) if 0 < probs[index] < 1), None
        )
    return probs


def _word_count() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def _join_source_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float], scratch: ScratchSpace
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(F.expr(_SOURCE_KEY_SQL)).agg(
            F.sum("weight").alias("weight")
        )
        weighted = sources.join(source_weights, "source_key", "left")
    else:
        sources, n_sources = scratch.write_counting(
            sources.withColumn("corpus", F.lit(0))
        )
        round_robin_weight = F.get(
            F.lit([float(weight) for weight in weights]),
            (F.col("position") % len(weights)).cast("int"),
        )
        ranked = add_sorted_positions(
            sources, ["corpus"], ["source_key"], n_sources, scratch
        )
        weighted = ranked.withColumn("weight", round_robin_weight).drop(
            "corpus", "position"
        )
    return weighted.withColumn(
        "weight", F.expr("greatest(nanvl(double(weight), 0D), 0D)")
    )


def _compute_source_target(sources: DataFrame, settings: MixSettings) -> Column:
    """Redistribute the word budget until no more sources hit their cap. Each iteration collects only four sums."""
    cap = F.col("source_size") * float(settings.max_copies)
    is_capped = F.lit(False)
    prev_n_capped = None
    while True:
        total_words, capped_words, uncapped_weight, n_capped = sources.select(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("source_size")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight:
            return F.when(is_capped, cap).otherwise(0.0)
        allocation = (
            F.col("weight")
            * max(
                0.0, settings.share * total_words - settings.max_copies * capped_words
            )
            / uncapped_weight
        )
        if n_capped == prev_n_capped:
            return F.when(is_capped, cap).otherwise(allocation)
        is_capped = is_capped | (allocation > cap)
        prev_n_capped = n_capped


def _tree_round_probabilities(
    documents: DataFrame, settings: MixSettings, scratch: ScratchSpace
) -> DataFrame:
    """Return all rows, rounded so that at most one ``chance`` per source is still fractional.

    A large source is spread over many leaves of the reduction tree, which avoids hot keys.
    """

    def round_node(node: pa.Table) -> pa.Table:
        node = node.sort_by("draw")
        probs = pivot(*(node[name].to_pylist() for name in ("chance", "size", "coin")))
        return node.set_column(
            node.column_names.index("chance"), "chance", pa.array(probs, pa.float64())
        )

    pending = documents.withColumn("draw", F.xxhash64(F.lit(settings.seed), "document"))
    pending = pending.withColumns(
        {"node": F.pmod("draw", "n_docs"), "last_node": F.col("n_docs") - 1}
    )
    is_pending = "chance NOT IN (0, 1) AND last_node > 0"
    finished = []
    for level in count():
        uniform_draw = F.shiftrightunsigned(
            F.xxhash64("draw", F.lit(level)), 11
        ) / float(1 << 53)
        parents = {
            name: F.expr(f"{name} div {settings.fan_in}")
            for name in ("node", "last_node")
        }
        level_input = pending.withColumns(parents | {"coin": uniform_draw})
        rounded = level_input.groupBy("source_key", "node").applyInArrow(
            round_node, level_input.schema.toNullable()
        )
        rounded, n_pending = scratch.write_counting(rounded, is_pending)
        finished.append(rounded.filter(f"NOT ({is_pending})"))
        if not n_pending:
            return reduce(DataFrame.union, finished)
        pending = rounded.filter(is_pending)


def _round_near_integer(prob: float) -> float:
    return float(round(prob)) if abs(prob - round(prob)) < _TOLERANCE else prob
