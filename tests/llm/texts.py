"""Synthetic test texts and reference implementations shared by several operator tests."""

from __future__ import annotations

import itertools
import random
from collections.abc import Callable, Hashable, Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_dir, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_SYLLABLES = [
    "".join(pair)
    for pair in itertools.product("bdfgklmnprstvz", ["a", "e", "i", "o", "u", "é", "ü"])
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate pseudo-words with an English stop word as every fifth word. Different seeds give little overlap."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and"])
            if position % 5 == 2
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        for position in range(n_words)
    )


def edit_words(text: str, *positions: int, suffix: str = "x") -> str:
    """Return the text with ``suffix`` appended to the words at the given positions."""
    return " ".join(
        word + suffix if index in positions else word
        for index, word in enumerate(text.split(" "))
    )


# Covers null, empty and very long texts, special characters, null and duplicate IDs, and a duplicate row.
EDGE_CASE_TEXTS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r "),
    (903, "one"),
    (904, "ONE"),
    (905, "Ünï cödé 😀 \x00 İ ſ next\r\n\n  indented ▁ <s> <|endoftext|>"),
    (906, generate_text(906, 20_000)),
    (907, generate_text(907, 30)),
    (907, generate_text(907, 30)),
    (907, generate_text(908, 30)),
    (None, generate_text(909, 30)),
    (None, None),
    (-(2**62), generate_text(910, 30)),
]


def documents(
    spark: SparkSession, texts: Iterable[tuple], conflicting_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, with dummy columns to expose name collisions."""
    rows = [
        (doc_id, text, "en" if text else None, None, text and len(text) or None)
        for doc_id, text in texts
    ]
    return make_df(spark, rows, DOCUMENTS_SCHEMA).withColumns(
        {name: F.lit("junk") for name in (*conflicting_columns, "odd.name")}
    )


def load_source_texts(scale: str = "sf0.001") -> list[tuple]:
    table: pa.Table = pq.read_table(f"{data_dir(scale)}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def brute_force_components(
    nodes: Sequence[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each node to its connected component by checking all pairs of nodes."""
    components = {node: {node} for node in nodes}
    for a, b in itertools.combinations(components, 2):
        if components[a] is not components[b] and has_edge(a, b):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def meets_jaccard_threshold(a: set, b: set, percent: int) -> bool:
    """Return whether two sets overlap and have a Jaccard similarity of at least ``percent``."""
    intersection_size = len(a & b)
    return intersection_size > 0 and 100 * intersection_size >= percent * (
        len(a) + len(b) - intersection_size
    )
