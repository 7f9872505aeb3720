"""SimHash fingerprints (Charikar, 2002) and Hamming distance search (Manku et al., 2007). Runs entirely in the JVM."""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.expressions import WORD_PATTERN
from ledgersieve.llm.linking import Candidates, PairVerifier, with_group_aggregates
from ledgersieve.llm.union_find import replace_with_roots
from ledgersieve.session import partitions_for
from ledgersieve.sources.workspace import ScratchSpace

FINGERPRINT_BITS = 64
# A word's weight is its length (longer words tend to be rarer) times its count. Both factors are capped.
MAX_WORD_WEIGHT = 12
MAX_VOTES_PER_WORD = 2
MAX_HAMMING_DISTANCE = 3
# Six blocks at radius 3 give 20 tables with keys of 31 bits or more, enough for billions of fingerprints.
N_BLOCKS = 6
# A fingerprint takes eight bytes on disk but expands to one key per table, so tasks are sized by key count.
MIN_KEYS_PER_TASK = 100_000
MOST_TASK_KEYS = 1_000_000


def compute_simhash(
    docs: DataFrame, passthrough_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``passthrough_cols`` and a 64-bit ``fingerprint`` for every row, including duplicate rows.

    Each lowercased word casts a weighted vote for the bits that are set in its hash and against the others.
    A bit is set if it wins the weighted majority. The fingerprint depends only on the text, so it can be stored and
    compared across corpora. Null text, or text with no words, has fingerprint 0.
    """
    keys = [f"key_{position}" for position in range(len(passthrough_cols) + 1)]
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    # A term packs the word's hash with its weight in the low four bits. Sorting makes repeated words adjacent.
    terms = F.transform(
        words, lambda word: F.shiftleft(F.xxhash64(word), 4) + _word_weight(word)
    )
    votes = (
        docs.select(*passthrough_cols, F.xxhash64("text"), F.sort_array(terms))
        .toDF(*keys, "terms")
        .selectExpr("*", "posexplode_outer(terms) AS (position, term)")
        .filter(
            f"term IS NULL OR NOT term <=> get(terms, position - {MAX_VOTES_PER_WORD})"
        )
        .selectExpr(
            *keys,
            "nvl(position, 0) = 0 AS opens",
            "nvl(term & 15, 0) AS weight",
            "xxhash64(term) AS bits",
        )
    )
    # Each sum packs the counters for two bits into its low and high halves. Neither can overflow for any Spark string.
    vote_sums = [
        F.expr(f"sum((bits >>> {bit} & 4294967297L) * weight) AS for_{bit}")
        for bit in range(FINGERPRINT_BITS // 2)
    ]
    vote_totals = votes.groupBy(*keys).agg(
        F.expr("count_if(opens) AS n_rows"), F.expr("sum(weight) AS total"), *vote_sums
    )
    bit_exprs = (
        f"if(2 * (for_{bit % 32} >> {bit & 32} & 4294967295L) > total, 1L << {bit}, 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    fingerprints = vote_totals.selectExpr(
        *keys, "n_rows", f"{_bitwise_or_sql(list(bit_exprs))} AS fingerprint"
    )
    exploded = fingerprints.selectExpr(
        *keys[:-1], "explode_outer(array_repeat(fingerprint, int(n_rows)))"
    )
    return exploded.toDF(*passthrough_cols, "fingerprint")


def hamming_similarity(a: Column, b: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / FINGERPRINT_BITS


def find_hamming_pairs(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    n_blocks: int = N_BLOCKS,
) -> DataFrame:
    """Return ``(a, b, distance)`` for all distinct ``fingerprint`` values ``a < b`` within Hamming distance ``radius``."""
    with ScratchSpace() as scratch:
        candidates, verifier = _build_hamming_search(
            fingerprints, radius, n_blocks, scratch
        )
        pairs = candidates.links(verifier)
        return scratch.result(
            pairs.selectExpr(
                "least(a, b) a", "greatest(a, b) b", "bit_count(a ^ b) distance"
            )
        )


def assign_hamming_groups(
    fingerprints: DataFrame,
    radius: int = MAX_HAMMING_DISTANCE,
    n_blocks: int = N_BLOCKS,
) -> DataFrame:
    """Add ``group_id``, the smallest ``doc_id`` in each row's connected component (including the row itself).

    Fingerprints are connected if they differ in at most ``radius`` bits. ``group_id`` is null if the fingerprint is
    null or the component has only null ids. ``fingerprints`` is read three times.
    """
    with ScratchSpace() as scratch:
        candidates, verifier = _build_hamming_search(
            fingerprints, radius, n_blocks, scratch
        )
        min_ids = fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first")
        )
        nodes = min_ids.withColumn("node", F.col("fingerprint"))
        roots = scratch.write(
            replace_with_roots(nodes, candidates.forest(verifier), "node")
        )
        groups = with_group_aggregates(
            roots, "node", F.min("first").alias("group_id")
        ).select("fingerprint", "group_id")
        return fingerprints.drop("group_id").join(
            scratch.result(groups), "fingerprint", "left"
        )


def _build_hamming_search(
    fingerprints: DataFrame, radius: int, n_blocks: int, scratch: ScratchSpace
) -> tuple[Candidates, PairVerifier]:
    """Build the candidate pairs and verifier for a Hamming distance search.

    Fingerprints within the radius differ in at most ``radius`` blocks, so they share a bucket in the table keyed on
    the remaining blocks. Masking those blocks is equivalent to permuting them to the front and sorting.
    """
    if not 0 <= radius < n_blocks <= FINGERPRINT_BITS:
        raise ValueError(f"need 0 <= radius < n_blocks <= {FINGERPRINT_BITS}")
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = [
        sum(combination)
        for combination in itertools.combinations(block_masks, n_blocks - radius)
    ]
    signed_masks = [int.from_bytes(mask.to_bytes(8), signed=True) for mask in masks]
    bucket_keys = ", ".join(
        f"xxhash64({table}, node & {mask}L)" for table, mask in enumerate(signed_masks)
    )
    nodes, n_nodes = scratch.write_counting(
        fingerprints.selectExpr("fingerprint AS node").dropna().distinct()
    )
    n_tasks = partitions_for(
        fingerprints.sparkSession,
        n_nodes * len(masks),
        MIN_KEYS_PER_TASK,
        MOST_TASK_KEYS,
    )
    nodes = nodes.repartition(n_tasks, "node")
    candidates = Candidates(
        nodes.selectExpr(
            f"explode(array({bucket_keys})) AS bucket", "node", "true AS leads"
        ),
        scratch,
    )
    payloads = candidates.nodes.selectExpr("node", "node AS payload")
    return candidates, PairVerifier(
        scratch.write(payloads), lambda a, b: F.bit_count(a.bitwiseXOR(b)) <= radius
    )


def _word_weight(word: Column) -> Column:
    return F.least(F.length(word), F.lit(MAX_WORD_WEIGHT))


def _bitwise_or_sql(exprs: Sequence[str]) -> str:
    """Combine SQL expressions with bitwise OR as a balanced tree, which Spark analyses much faster than a chain."""
    mid = len(exprs) // 2
    return (
        f"({_bitwise_or_sql(exprs[:mid])} | {_bitwise_or_sql(exprs[mid:])})"
        if mid
        else exprs[0]
    )
