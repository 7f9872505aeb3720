"""Exact Jaccard self-join on word n-grams, using prefix filtering with the rarest tokens first (Xiao et al., 2008).

Documents with identical n-gram sets are collapsed before the join. Null text, or text with no words, has an empty set
and matches nothing. Null and duplicate ids are allowed, and every input row is reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.bloom import BlockedBloomFilter
from ledgersieve.llm.identity import document_key, join_distinct_documents
from ledgersieve.llm.jaccard_filters import JaccardBounds
from ledgersieve.llm.linking import Candidates, PairVerifier, with_group_aggregates
from ledgersieve.llm.shingles import HASH_BITS, shingle_summary
from ledgersieve.llm.union_find import replace_with_roots
from ledgersieve.sources.workspace import ScratchSpace

_SET_KEY_COLUMNS = ["digest", "size"]


def assign_jaccard_groups(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, ``n_shingles`` and connected component of near-duplicates.

    ``component_id`` is the component's smallest id, or null if it has only null ids; ``component_size`` is its
    row count; ``is_first`` marks the document with the smallest key.
    """
    with ScratchSpace() as scratch:
        join = _PrefixJoin(docs, n_words, threshold, scratch)
        roots = replace_with_roots(
            join.contenders.select(*_SET_KEY_COLUMNS, "node"),
            join.candidates.forest(join.verifier),
            "node",
        )
        group_key = F.expr(
            "CASE WHEN node IS NOT NULL THEN array(node) WHEN size > 0 THEN array(digest, size)"
            " ELSE array(key.id, key.text_hash, 0) END"
        )
        members = scratch.write(
            join.members.join(roots, _SET_KEY_COLUMNS, "left").withColumn(
                "group", group_key
            )
        )
        agg_exprs = (
            "min(doc_id) AS component_id",
            "count(*) AS component_size",
            "min(key) AS first",
        )
        return scratch.result(
            with_group_aggregates(members, "group", *map(F.expr, agg_exprs)).selectExpr(
                "key",
                "doc_id",
                "size AS n_shingles",
                "component_id",
                "component_size",
                "key = first AS is_first",
            )
        )


def find_jaccard_pairs(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets as ``(class_a, class_b)``, and each row's ``(doc_id, class_id)``.

    A class contains the documents with the same non-empty set, which all match each other. Its id is their smallest id.
    """
    with ScratchSpace() as scratch:
        join = _PrefixJoin(docs, n_words, threshold, scratch)
        classes = scratch.write(
            join.members.filter("size > 0")
            .groupBy(*_SET_KEY_COLUMNS)
            .agg(F.min("doc_id").alias("class_id"))
        )
        node_classes = join.contenders.join(classes, _SET_KEY_COLUMNS).select(
            "node", "class_id"
        )
        edges = (
            join.candidates.links(join.verifier)
            .join(node_classes.toDF("a", "x"), "a")
            .join(node_classes.toDF("b", "y"), "b")
        )
        pairs = edges.selectExpr(
            "least(x, y) AS class_a", "if(x IS NULL OR x > y, x, y) AS class_b"
        )
        membership = join.members.join(classes, _SET_KEY_COLUMNS, "left").selectExpr(
            "doc_id", "nvl(class_id, doc_id) AS class_id"
        )
        return scratch.result(pairs), scratch.result(membership)


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with the same id and text are kept once."""
    duplicate_keys = (
        assign_jaccard_groups(docs, n_words, threshold)
        .filter("NOT is_first")
        .select("key.*")
        .distinct()
    )
    return join_distinct_documents(docs, duplicate_keys, "left_anti")


class _PrefixJoin:
    """Prefix-filtered join state: each row's set (``members``), the unpruned sets (``contenders``) and their candidate pairs."""

    def __init__(
        self, docs: DataFrame, n_words: int, threshold: float, scratch: ScratchSpace
    ):
        if n_words < 1:
            raise ValueError(f"an n-gram needs at least one word, not {n_words}")
        self._bounds = JaccardBounds(threshold)
        self._scratch = scratch
        texts = docs.select(document_key().alias("key"), "doc_id", "text")

        sampled_summary = shingle_summary(
            F.col("text"), n_words, listed_share=min(1.0, max(0.1, 2 * (1 - threshold)))
        )
        summaries = scratch.write(
            texts.withColumn("set", sampled_summary).select("key", "doc_id", "set.*")
        )
        self.members = scratch.write(summaries.drop("tokens"))
        self.contenders, n_candidate_sets = scratch.write_counting(
            self._contenders(summaries)
        )
        scratch.release(summaries)

        bloom = BlockedBloomFilter(self.contenders, F.col("key"), n_candidate_sets)
        candidate_texts = (
            bloom.possible_hits(texts, F.col("key"))
            .dropDuplicates(["key"])
            .join(self.contenders, "key")
        )
        sets = scratch.write(
            candidate_texts.select(
                "node",
                "size",
                shingle_summary(F.col("text"), n_words).tokens.alias("tokens"),
            )
        )
        sorted_sets = scratch.write(self._rare_first(sets))
        scratch.release(sets)
        self.candidates = Candidates(self._prefixes(sorted_sets), scratch)
        self.verifier = PairVerifier(sorted_sets, self._bounds.similar)

    def _contenders(self, summaries: DataFrame) -> DataFrame:
        """Assign a node id to each distinct set, pruning those whose prefix contains only n-grams unique to that set.

        This prunes most of a corpus. Unique n-grams are counted over all documents, but only within a hash range
        twice as wide as the prefix. Undercounting is safe because it only leaves the set to the later filters.
        """
        token_stats = summaries.selectExpr(
            *_SET_KEY_COLUMNS, "explode(tokens) AS token"
        ).groupBy("token")
        token_stats = token_stats.agg(
            F.expr("min(digest) AS digest"),
            F.expr("max(digest) AS last"),
            F.expr("min(size) AS size"),
        )
        unique_token_counts = (
            token_stats.filter("digest = last").groupBy(*_SET_KEY_COLUMNS).count()
        )
        prunable_sets = unique_token_counts.filter(
            F.col("count") >= self._bounds.probing_prefix(F.col("size"))
        )
        sets = (
            self.members.filter("size > 0")
            .groupBy(*_SET_KEY_COLUMNS)
            .agg(F.min("key").alias("key"))
        )
        return sets.join(prunable_sets, _SET_KEY_COLUMNS, "left_anti").withColumn(
            "node", F.monotonically_increasing_id()
        )

    def _rare_first(self, sets: DataFrame) -> DataFrame:
        """Sort each set's shared tokens rarest first by packing the frequency class into the bits above the token hash."""
        postings = sets.selectExpr("node", "size", "explode(tokens) AS token")
        frequencies = postings.groupBy("token").count().filter("count > 1")
        frequency_classes = self._scratch.write(
            frequencies.selectExpr("token", "bigint(2 * log2(count)) AS class")
        )
        shared_tokens = F.expr(
            f"sort_array(collect_list(class << {HASH_BITS} | token)) AS shared"
        )
        sorted_sets = (
            postings.join(frequency_classes.hint("shuffle_hash"), "token")
            .groupBy("node", "size")
            .agg(shared_tokens)
        )
        sorted_sets = sorted_sets.selectExpr("node", "struct(size, shared) AS payload")
        return sorted_sets.filter(
            F.size(self._bounds.shared_prefix(F.col("payload"))) > 0
        )

    def _prefixes(self, sorted_sets: DataFrame) -> DataFrame:
        token_set = F.col("payload")
        n_indexed = self._bounds.indexing_prefix(token_set["size"]) - (
            token_set["size"] - F.size(token_set.shared)
        )
        prefixes = sorted_sets.select(
            "node",
            n_indexed.alias("n_leading"),
            self._bounds.shared_prefix(token_set).alias("prefix"),
        )
        postings = prefixes.selectExpr(
            "node", "n_leading", "posexplode(prefix) AS (position, bucket)"
        )
        return postings.selectExpr("bucket", "node", "position < n_leading AS leads")
