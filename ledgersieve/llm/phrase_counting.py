"""A single counting pass of phrase mining: candidate generation, per-task counting and aggregation of partial counts.

A phrase is *counted* if it is a single word, or if its prefix and suffix (each one word shorter) are both *proposed*.
It is proposed if it is counted and matches the Bloom filter of any pass. Phrases that are counted but not proposed form
the *negative border*. These properties depend only on the phrase, so either all of its occurrences are counted or none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SEGMENT_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"

# Each phrase sets five bits in one 64-bit word of the filter, giving a false positive rate of about 1 in 2,000.
BITS_PER_PHRASE = 32
_HASH_BIT_OFFSETS = range(0, 30, 6)
# Must match the seed of Spark's xxhash64: Spark builds the filters, and Python tasks probe them with the same hash.
_HASH_SEED = 42

_IN_WORD, _WORD_BREAK, _PIECE_BREAK = range(3)
_BYTE_CLASS_TABLE = bytes(
    _PIECE_BREAK * (byte in SEGMENT_DELIMITERS)
    + _WORD_BREAK * (byte in WORD_DELIMITERS)
    for byte in range(256)
)


@dataclass(frozen=True)
class PhraseBloomFilter:
    """A Bloom filter of phrases. False positives only add phrases to count, so counts are exact at any filter size."""

    words: np.ndarray

    @classmethod
    def empty(cls) -> PhraseBloomFilter:
        return cls(np.zeros(1, np.uint64))

    @classmethod
    def of(
        cls, phrases: DataFrame, n_phrases: int, max_bytes: int
    ) -> PhraseBloomFilter:
        """Build a filter from ``(lang, phrase)`` rows. Spark computes the bitmap, which is capped at ``max_bytes``."""
        words = np.zeros(
            max(1, min(math.ceil(n_phrases * BITS_PER_PHRASE / 64), max_bytes // 8)),
            np.int64,
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(hash >>> {shift} & 63))" for shift in _HASH_BIT_OFFSETS
        )
        by_word = phrases.selectExpr("xxhash64(lang, phrase) AS hash").groupBy(
            F.expr(f"(hash >>> 32) % {len(words)}")
        )
        indices, values = (
            column.to_numpy()
            for column in by_word.agg(F.expr(f"bit_or({mask_sql})")).toArrow().columns
        )
        words[indices] = values
        return cls(words.view(np.uint64))

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        masks = np.zeros_like(hashes)
        for shift in _HASH_BIT_OFFSETS:
            masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        return (
            self.words[(hashes >> np.uint64(32)) % np.uint64(len(self.words))] & masks
            == masks
        )


class _NgramLevel(NamedTuple):
    """The distinct counted phrases of one length, with the start position and phrase index of each occurrence."""

    phrases: pa.Array
    hashes: np.ndarray
    is_new: np.ndarray
    on_border: np.ndarray
    starts: np.ndarray
    ids: np.ndarray


@dataclass(frozen=True)
class CountingPass:
    """Counts new phrases: those that are counted under ``filters``, but would not be without the last filter.

    Its methods take rows with non-null ``lang`` and ``text`` columns, where ``text`` is binary.
    """

    filters: Sequence[Broadcast[PhraseBloomFilter]]
    max_words: int

    def count(self, texts: DataFrame, n_tasks: int) -> DataFrame:
        """Return ``(lang, phrase, on_border, count)``. The first pass also reports total words, as the empty phrase.

        Each batch is pre-aggregated before the shuffle, so no phrase or language becomes a hot key. Most phrases occur
        once and per-row overhead would dominate, so they are serialised into one row per language and target task.
        """

        def count_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lang, words, segment_ids in _tokenize_by_language(batches):
                levels = [
                    *self._levels(lang, words, segment_ids),
                    _empty_phrase_level(len(words), is_new=len(self.filters) == 1),
                ]
                if any(level.is_new.any() for level in levels):
                    yield _serialize_partial_counts(lang, levels, n_tasks)

        schema = "lang string, task int, phrases binary, n_proposed bigint, counts array<bigint>"
        partial_counts = texts.mapInArrow(count_batches, schema).repartitionById(
            n_tasks, "task"
        )
        exploded = partial_counts.selectExpr(
            "*", "posexplode_outer(split(string(phrases), '\\n')) AS (place, phrase)"
        )
        by_phrase = exploded.groupBy(
            "task", "lang", "phrase", F.expr("place >= n_proposed AS on_border")
        )
        return by_phrase.agg(F.expr("sum(nvl(get(counts, place), 1)) AS count")).drop(
            "task"
        )

    def relevant_pieces(self, texts: DataFrame) -> DataFrame:
        """Return only the text segments that contain a phrase counted by this pass, one row per segment."""

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for lang, words, segment_ids in _tokenize_by_language(batches):
                is_relevant = np.zeros(segment_ids[-1] + 1, bool)
                for level in self._levels(lang, words, segment_ids):
                    is_relevant[segment_ids[level.starts[level.is_new[level.ids]]]] = (
                        True
                    )
                if len(word_indices := np.flatnonzero(is_relevant[segment_ids])):
                    segments = _join_runs(
                        words.take(word_indices),
                        _find_run_starts(segment_ids[word_indices]),
                        b" ",
                    )
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(segments)), "text": segments}
                    )

        return texts.mapInArrow(filter_batches, "lang string, text binary")

    def _levels(
        self, lang: str, words: pa.Array, segment_ids: np.ndarray
    ) -> Iterator[_NgramLevel]:
        """Yield counted n-grams by length. Proposed n-grams at adjacent positions in a segment form an (n+1)-gram."""
        n_filters = len(self.filters)
        seed = xxh64_intdigest(lang.encode(), _HASH_SEED)
        vocabulary, ids = _dictionary_encode(words)
        phrases = vocabulary
        last_words = np.arange(len(vocabulary))
        starts = np.arange(len(words))
        first_counted_pass = np.zeros(len(phrases), np.int8)
        for n_words in range(1, self.max_words + 1):
            phrase_bytes = phrases.to_numpy(zero_copy_only=False)
            hashes = np.fromiter(
                map(xxh64_intdigest, phrase_bytes, repeat(seed)),
                np.uint64,
                len(phrases),
            )
            first_matched_pass = np.select(
                [bloom.value.holds(hashes) for bloom in self.filters],
                range(n_filters),
                n_filters,
            )
            first_proposed_pass = np.maximum(first_counted_pass, first_matched_pass)
            yield _NgramLevel(
                phrases,
                hashes,
                first_counted_pass == n_filters - 1,
                first_proposed_pass == n_filters,
                starts,
                ids,
            )

            is_proposed = (first_proposed_pass < n_filters)[ids]
            can_extend = (
                is_proposed[:-1]
                & is_proposed[1:]
                & (np.diff(starts) == 1)
                & (np.diff(segment_ids[starts]) == 0)
            )
            if n_words == self.max_words or not can_extend.any():
                return
            pairs, ids = _dictionary_encode(
                pa.array(
                    ids[:-1][can_extend].astype(np.int64) * len(phrases)
                    + ids[1:][can_extend]
                )
            )
            prefix_ids, suffix_ids = np.divmod(pairs.to_numpy(), len(phrases))
            first_counted_pass = np.maximum(
                first_proposed_pass[prefix_ids], first_proposed_pass[suffix_ids]
            )
            starts = starts[:-1][can_extend]
            last_words = last_words[suffix_ids]
            phrases = pc.binary_join_element_wise(
                phrases.take(prefix_ids), vocabulary.take(last_words), b" "
            )


def _tokenize_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Yield the language, lowercased words and each word's segment id, for each batch and language that has words."""
    for batch in batches:
        grouped = (
            pa.table(batch)
            .group_by("lang", use_threads=False)
            .aggregate([("text", "list")])
        )
        for lang, texts in zip(grouped["lang"].to_pylist(), grouped["text_list"]):
            text = b"\n".join(
                [b"", *texts.values.to_numpy(zero_copy_only=False), b""]
            ).lower()
            byte_classes = np.frombuffer(text.translate(_BYTE_CLASS_TABLE), np.uint8)
            boundaries = np.flatnonzero(np.diff(in_word := byte_classes == _IN_WORD))
            offsets = np.append(
                0, np.cumsum(boundaries[1::2] - boundaries[::2])
            ).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(offsets),
                pa.py_buffer(np.frombuffer(text, np.uint8)[in_word]),
            ]
            if len(boundaries):
                words = pa.Array.from_buffers(
                    pa.binary(), len(boundaries) // 2, buffers
                )
                yield lang, words, np.searchsorted(
                    np.flatnonzero(byte_classes == _PIECE_BREAK),
                    boundaries[::2],
                    side="right",
                )


def _empty_phrase_level(n_words: int, is_new: bool) -> _NgramLevel:
    """Build the level for the empty phrase, which occurs once per word and so gives the total word count."""
    flags = np.array([is_new]), np.array([False])
    return _NgramLevel(
        pa.array([b""]),
        np.zeros(1, np.uint64),
        *flags,
        np.arange(n_words),
        np.zeros(n_words, np.int32),
    )


def _serialize_partial_counts(
    lang: str, levels: Sequence[_NgramLevel], n_tasks: int
) -> pa.RecordBatch:
    """Serialise new phrases as newline-delimited text, with one row per target task.

    Proposed phrases come first. Border phrases that occur once come last, and their count of 1 is left implicit.
    """
    columns = (
        (level.is_new, level.hashes, level.on_border, np.bincount(level.ids))
        for level in levels
    )
    is_new, hashes, on_border, counts = map(np.concatenate, zip(*columns))
    task_ids = (hashes % np.uint64(n_tasks)).astype(np.int32)
    has_implicit_count = on_border & (counts == 1)
    order = np.flatnonzero(is_new)[
        np.argsort((3 * task_ids + on_border + has_implicit_count)[is_new])
    ]
    starts = _find_run_starts(task_ids[order])
    has_explicit_count = ~has_implicit_count[order]
    count_offsets = np.append(
        0, np.cumsum(np.add.reduceat(has_explicit_count, starts))
    ).astype(np.int32)
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(starts)),
            "task": task_ids[order[starts]],
            "phrases": _join_runs(
                pa.concat_arrays([level.phrases for level in levels]).take(order),
                starts,
                b"\n",
            ),
            "n_proposed": np.add.reduceat(~on_border[order], starts),
            "counts": pa.ListArray.from_arrays(
                count_offsets, counts[order[has_explicit_count]]
            ),
        }
    )


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))


def _join_runs(values: pa.Array, starts: np.ndarray, separator: bytes) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(
            np.append(starts, len(values)).astype(np.int32), values
        ),
        separator,
    )
