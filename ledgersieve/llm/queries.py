"""Corpus queries that run each operator with its production settings, as functions of ``(spark, corpus_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.llm.batches import configure_arrow_batch_size
from ledgersieve.llm.collocations import find_frequent_phrases, rank_collocations
from ledgersieve.llm.corpus import read_documents, read_table
from ledgersieve.llm.jaccard_join import assign_jaccard_groups
from ledgersieve.llm.line_dedup import deduplicate_lines
from ledgersieve.llm.mixing import MixSettings, plan_mixture
from ledgersieve.llm.packing import split_into_pieces, pack_pieces
from ledgersieve.llm.piece_encoding import encode_texts
from ledgersieve.llm.quality import RATIO_METRICS, apply_quality_rules
from ledgersieve.llm.sharding import assign_shards
from ledgersieve.llm.tokenizing import tokenize
from ledgersieve.llm.toxicity import DEFAULT_THRESHOLD, fit_toxicity
from ledgersieve.llm.url_filter import SiteRule, classify_urls

N_SHARDS = 512
SITE_RULES = (
    SiteRule("net", "/", "block"),
    SiteRule("example.net", "/en/", "allow"),
    SiteRule("example.com", "/de/", "block"),
    SiteRule("org", "/fr/", "allow"),
)
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 4096
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(share=1.5, max_copies=2)


def sharded_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document with its lookup table ``slot`` and assigned ``shard``."""
    return assign_shards(read_table(spark, corpus_dir, "documents"), range(N_SHARDS))


def deduplicated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines in the corpus removed."""
    return deduplicate_lines(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text")
    )


def page_verdicts(pages: DataFrame, block_list: DataFrame) -> DataFrame:
    """Allow or block each page using the longest matching site rule, falling back to the block list."""
    classified_df = classify_urls(
        pages.select("page_id", "url"), block_list, SITE_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def piece_encodings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, digests of its ids and decoded text, and bytes spanned."""
    configure_arrow_batch_size(spark)
    return encode_texts(
        read_documents(spark, corpus_dir), SENTENCEPIECE_MODEL_FILE, with_decoded=True
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "bigint(element_at(offsets, -1) - offsets[0]) AS spanned_bytes",
    )


def trigram_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, linked by word trigram Jaccard similarity >= 0.9."""
    configure_arrow_batch_size(spark)
    components_df = assign_jaccard_groups(
        read_documents(spark, corpus_dir), n_words=3, threshold=0.9
    )
    return components_df.select(
        "doc_id", "n_shingles", "component_id", "component_size"
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on all labels except the 25% ``held_out`` split.

    ``predicted`` uses a global threshold; ``rejected`` uses the per-language ``threshold``.
    """
    configure_arrow_batch_size(spark)
    docs = read_documents(spark, corpus_dir)
    is_held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    scored_df = fit_toxicity(
        docs, read_table(spark, corpus_dir, "labels").filter(~is_held_out)
    ).apply(docs)
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "threshold",
        "rejected",
    )


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag. ``base_failed`` marks short or repetitive text."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    base_failed = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed"
    df = apply_quality_rules(read_documents(spark, corpus_dir))
    return df.selectExpr(
        "doc_id",
        *count_cols,
        base_failed,
        "kept",
        "array_join(failed_rules, ',') AS failed",
        *RATIO_METRICS,
    )


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenise documents, split those that exceed the sequence length, and add a checksum of each piece's ids."""
    tokenised_df = tokenize(docs, WORD_VOCABULARY_FILE, END_OF_DOCUMENT_ID)
    return split_into_pieces(tokenised_df, SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packing_layout(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the training sequence that each document piece is packed into and its offset in that sequence."""
    configure_arrow_batch_size(spark)
    return pack_pieces(
        document_pieces(read_documents(spark, corpus_dir)).drop("ids"), SEQUENCE_LENGTH
    )


def top_collocations(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of 2-5 words that occur at least 100 times."""
    return rank_collocations(find_frequent_phrases(read_documents(spark, corpus_dir)))


def source_mixture(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the words sampled per document for a mixture 1.5x the corpus size, with source weights cycling 5, 2, 1."""
    return plan_mixture(
        read_documents(spark, corpus_dir), SOURCE_WEIGHTS, MIX_SETTINGS
    ).drop("document")
