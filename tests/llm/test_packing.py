"""Test sequence packing against brute force and naive best fit, and tokenization against the tokenizers library."""

import functools
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgersieve.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from ledgersieve.llm.packing_plan import best_fit_decreasing, reduce_by_dominance
from ledgersieve.llm.queries import WORD_VOCABULARY_FILE, packing_layout
from ledgersieve.llm.tokenizing import TextEncoder, tokenize
from ledgersieve.llm.vocabularies import read_vocabulary
from tests.llm.texts import EDGE_CASE_TEXTS, load_source_texts, documents
from tests.support import assert_same_rows, data_dir, collect_rows


@functools.cache
def library(vocabulary=WORD_VOCABULARY_FILE):
    return Tokenizer.from_buffer(read_vocabulary(vocabulary))


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_pieces(texts, capacity):
    for doc_id, text in texts:
        ids = [*library().encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, piece, start, len(
                ids[start : start + capacity]
            ), pack_token_ids(ids[start : start + capacity])


def min_sequence_count(lengths, capacity):
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted([*loads[:index], load + length, *loads[index + 1 :]]))
            for loads in states
            for index, load in enumerate([*loads, 0])
            if load + length <= capacity
        }
    return min(map(len, states))


def count_piece_lengths(patterns):
    return Counter(
        length for lengths, repeats in patterns for length in lengths * repeats
    )


def sequence_token_counts(layout_df, capacity):
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(layout_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == token_counts[sequence_id] <= capacity - length
        token_counts[sequence_id] += length
    return list(token_counts.values())


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, pattern_sizes = random.Random(1), Counter()
    for _ in range(1500):
        lengths = [
            rng.randint(rng.choice([1, 4, 5]), rng.choice([9, 12, 20]))
            for _ in range(rng.randint(1, 8))
        ]
        fixed_patterns, remaining = reduce_by_dominance(Counter(lengths), 20)
        assert count_piece_lengths(fixed_patterns) + Counter(remaining) == Counter(
            lengths
        )
        assert all(sum(pattern.lengths) <= 20 for pattern in fixed_patterns)
        n_fixed = sum(pattern.repeats for pattern in fixed_patterns)
        assert n_fixed + min_sequence_count(
            Counter(remaining).elements(), 20
        ) == min_sequence_count(lengths, 20)
        pattern_sizes.update(len(pattern.lengths) for pattern in fixed_patterns)
    assert min(pattern_sizes[size] for size in (1, 2, 3)) > 50


def test_histogram_best_fit_matches_naive_best_fit():
    for seed in range(60):
        lengths, loads = random.Random(seed).choices(range(1, 31), k=5 * seed), []
        for length in sorted(lengths, reverse=True):
            best_load = max((load for load in loads if load + length <= 30), default=0)
            loads += [0] * (best_load == 0)
            loads[loads.index(best_load)] += length
        patterns = best_fit_decreasing(Counter(lengths), 30)
        assert count_piece_lengths(patterns) == Counter(lengths)
        assert sorted(
            sum(lengths) for lengths, repeats in patterns for _ in range(repeats)
        ) == sorted(loads)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    fixed_patterns, remaining = reduce_by_dominance(
        {length: 10**12 // (50 + length) for length in range(1, 4097)}, 4096
    )
    assert len(fixed_patterns) + len(best_fit_decreasing(remaining, 4096)) < 4 * 4096


@pytest.mark.parametrize("vocabulary", [WORD_VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_token_ids_match_tokenizers_library(vocabulary):
    encoder = TextEncoder(read_vocabulary(vocabulary))
    assert encoder.is_wordwise == (vocabulary == WORD_VOCABULARY_FILE)
    fragments = [
        *map(chr, range(256)),
        *"  \n..,''sStİΣJ\u030c\u0301\u2028😀",
        "The",
        "<|endoftext|>",
    ]

    @settings(max_examples=500, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(st.sampled_from(fragments), max_size=8).map("".join)
        | st.text("aZéÉßÿÞ×. !'")
    )
    def check_matches_library(text):
        assert encoder.encode(text.encode()) == pack_token_ids(
            library(vocabulary).encode(text, add_special_tokens=False).ids
        )

    check_matches_library()


def test_edge_case_rows_round_trip_through_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *((n, "a " * n) for n in (62, 63, 64, 127, 128)),
        *[(5, "the same")] * 100,
    ]
    pieces_df = split_into_pieces(
        tokenize(
            documents(spark, texts, ["ids", "length", "piece"]), WORD_VOCABULARY_FILE, 1
        ),
        64,
    )
    layout_df = pack_pieces(
        pieces_df.selectExpr("*", "1 AS offset", "2 AS rank", "3 AS row"), 64
    )
    assert (
        len(token_counts := sequence_token_counts(layout_df, 64))
        <= sum(token_counts) // 64 + 2
    )
    sequences = dict(
        collect_rows(assemble_sequences(layout_df).select("sequence_id", "ids"))
    )
    placements = collect_rows(
        layout_df.select("doc_id", "piece", "start", "length", "sequence_id", "offset")
    )
    actual = [
        (*piece, sequences[sequence_id][4 * offset : 4 * (offset + piece[3])])
        for *piece, sequence_id, offset in placements
    ]
    assert Counter(actual) == Counter(reference_pieces(texts, 64))


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            split_into_pieces(
                tokenize(documents(spark, []), WORD_VOCABULARY_FILE, 1), 8
            ),
            8,
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            spark.range(10).selectExpr("id AS doc_id", "0 AS piece", "id AS length"), 8
        )


def test_packing_query_reaches_sequence_count_lower_bound(spark):
    layout_df = packing_layout(spark, data_dir("sf0.001"))
    expected = [
        (*piece, zlib.crc32(ids))
        for *piece, ids in reference_pieces(load_source_texts(), 4096)
    ]
    assert_same_rows(
        layout_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    assert len(token_counts := sequence_token_counts(layout_df, 4096)) == -(
        -sum(token_counts) // 4096
    )
