"""Document keys and deduplication for corpora whose ids may be null or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.llm.expressions import unique_column_name

# Sentinel that makes null ids sort last.
NULL_ID = (1 << 63) - 1


def document_key() -> Column:
    """Return the composite key that identifies and orders documents: the integer ``doc_id``, then a hash of the text."""
    return F.expr(
        f"struct(coalesce(bigint(doc_id), {NULL_ID}) AS id, xxhash64(text) AS text_hash)"
    )


def join_distinct_documents(docs: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Deduplicate ``docs`` by id and text, then join to ``right`` on the document key fields ``id`` and ``text_hash``.

    The text is shuffled only once. A hash of the other columns breaks ties between duplicates, and each task sends
    only one of them to the shuffle.
    """
    key_cols = {field: unique_column_name(docs, field) for field in ("id", "text_hash")}
    row_number_col = unique_column_name(docs, "place")
    other_cols = [
        F.col("`{}`".format(name.replace("`", "``")))
        for name in docs.drop("text").columns
    ]
    dedup_window = Window.partitionBy(*key_cols.values()).orderBy(
        F.xxhash64(F.struct(*other_cols).cast("string"))
    )
    keyed = docs.withColumns(
        {name: document_key()[field] for field, name in key_cols.items()}
    )
    deduplicated = keyed.withColumn(
        row_number_col, F.row_number().over(dedup_window)
    ).filter(F.col(row_number_col) == 1)
    return deduplicated.join(
        right.withColumnsRenamed(key_cols), list(key_cols.values()), how
    ).drop(row_number_col, *key_cols.values())
