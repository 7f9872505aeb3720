"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. All
but the last preserve the input columns and update ``n_chars`` when they modify the text. Null and empty texts
pass through and are packed as a single end-of-document token. Null ids are allowed, rows with the same id and
text are deduplicated, and an empty input produces no sequences.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.llm.batches import configure_arrow_batch_size
from ledgersieve.llm.corpus import read_table, spread
from ledgersieve.llm.expressions import WORD_PATTERN
from ledgersieve.llm.jaccard_join import drop_near_duplicates
from ledgersieve.llm.line_dedup import deduplicate_lines
from ledgersieve.llm.packing import pack_pieces
from ledgersieve.llm.queries import SEQUENCE_LENGTH, document_pieces
from ledgersieve.llm.secret_scan import fit_cutoffs, redact_secrets
from ledgersieve.llm.toxicity import fit_toxicity
from ledgersieve.sources.workspace import ScratchSpace

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _preserve_input_columns(stage: Stage) -> Stage:
    """Wrap a stage to return only its input columns, temporarily aliasing extra ones to avoid name collisions."""

    @functools.wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        aliases = [
            name if name in DOCUMENT_COLUMNS else f"extra_{index}"
            for index, name in enumerate(docs.columns)
        ]
        return (
            stage(spark, docs.toDF(*aliases), sf_dir)
            .select(*aliases)
            .toDF(*docs.columns)
        )

    return wrapper


def _update_char_count(docs: DataFrame, is_modified: Column) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    )


@_preserve_input_columns
def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a toxicity model on the ``labels`` table and drop documents at or above their language's threshold."""
    configure_arrow_batch_size(spark)
    return (
        fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
        .apply(spread(docs))
        .filter("NOT rejected")
    )


@_preserve_input_columns
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence.

    A document is dropped if it loses all its lines, or most of its distinct lines by both count and length. In the
    latter case it was a near-duplicate, and later stages could not detect that from the remaining fragment.
    """
    distinct_lines = F.filter(
        F.array_distinct(F.split("text", "\n")), lambda line: line.rlike(WORD_PATTERN)
    )
    line_stats = {
        "n_distinct": F.array_size(distinct_lines),
        "distinct_length": F.length(F.array_join(distinct_lines, "\n")),
    }
    deduplicated_df = deduplicate_lines(docs.withColumns(line_stats))
    is_mostly_removed = (
        "n_lines - n_removed < n_distinct / 2 AND length(text) < distinct_length / 2"
    )
    should_drop = f"n_removed > 0 AND (n_removed = n_lines OR {is_mostly_removed})"
    return _update_char_count(
        deduplicated_df.filter(f"NOT ({should_drop})"), F.col("n_removed") > 0
    )


@_preserve_input_columns
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold of 0.8 on five-word shingles)."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(spread(docs), n_words=5, threshold=0.8)


@_preserve_input_columns
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder. No documents are dropped."""
    configure_arrow_batch_size(spark)
    return _update_char_count(
        redact_secrets(docs, fit_cutoffs(docs)), F.col("redacted")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a training sequence."""
    configure_arrow_batch_size(spark)
    return pack_pieces(
        document_pieces(spread(docs.select("doc_id", "text"))), SEQUENCE_LENGTH
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materialising each stage's output as Parquet for the next."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchSpace() as scratch:
        for _, stage in STAGES[:-1]:
            previous_docs, docs = docs, scratch.write(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return scratch.result(STAGES[-1][1](spark, docs, sf_dir))
