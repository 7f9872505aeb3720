"""Shingling: represent a text as a set of hashed word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh3_64_intdigest

from ledgersieve.llm.batches import map_slices, to_utf8_bytes

# The higher bits are reserved for a frequency class. Two sets of 10,000 n-grams have a 1 in 700 million collision risk.
HASH_BITS = 56


def compute_shingle_hashes(text: bytes, n_words: int) -> np.ndarray:
    """Return the sorted, distinct n-gram hashes. A text with fewer than ``n_words`` words forms a single shingle.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with no words has no shingles.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    ngram_size = min(n_words, max(len(word_hashes), 1))
    hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        hashes = (
            hashes ^ (hashes >> 29) ^ word_hashes[offset : offset + len(hashes)]
        ) * np.uint64(0x9E3779B97F4A7C15)
    hashes = np.sort(hashes >> (64 - HASH_BITS)).astype(np.int64)
    return hashes[np.diff(hashes, prepend=-1) > 0]


def shingle_summary(text: Column, n_words: int, listed_share: float = 1.0) -> Column:
    """Return a struct of the shingle set's ``digest``, ``size`` and ``tokens``.

    ``tokens`` contains only the hashes in the lowest ``listed_share`` fraction of the hash range.
    """
    hash_limit = int(listed_share * (1 << HASH_BITS))

    def summarise_batch(texts: pa.Array) -> pa.Array:
        shingle_sets = [
            compute_shingle_hashes(text, n_words) for text in to_utf8_bytes(texts)
        ]
        digests = np.array(
            [xxh3_64_intdigest(hashes.tobytes()) for hashes in shingle_sets], np.uint64
        ).view(np.int64)
        tokens = pa.array(
            [hashes[: hashes.searchsorted(hash_limit)] for hashes in shingle_sets],
            pa.list_(pa.int64()),
        )
        return pa.StructArray.from_arrays(
            [digests, list(map(len, shingle_sets)), tokens],
            ["digest", "size", "tokens"],
        )

    return map_slices(
        summarise_batch, text, "digest bigint, size bigint, tokens array<bigint>"
    )
