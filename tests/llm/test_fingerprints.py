"""Tests for SimHash against a pure Python reference, and for Hamming search against all-pairs comparison."""

import itertools
import random
from collections import Counter
from statistics import mean

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgersieve.llm import fingerprints
from ledgersieve.llm.fingerprints import (
    compute_simhash,
    assign_hamming_groups,
    find_hamming_pairs,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    edit_words,
    brute_force_components,
    generate_text,
)
from tests.support import assert_same_rows, make_df, get_physical_plan

UINT64_MASK = 2**64 - 1


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def distance(a, b):
    return ((a ^ b) & UINT64_MASK).bit_count()


def reference_fingerprint(text):
    votes = [0] * 64
    for word, count in Counter((text or "").lower().encode().split()).items():
        weight = min(len(word.decode()), 12)
        term = (xxh64_intdigest(word, 42) << 4) + weight & UINT64_MASK
        term_hash = xxh64_intdigest(term.to_bytes(8, "little"), 42)
        votes = [
            vote + weight * min(count, 2) * (1 if term_hash >> bit & 1 else -1)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_simhash_matches_reference_and_reflects_text_similarity(spark):
    originals = [generate_text(seed, 600) for seed in range(20)]
    texts = [
        *enumerate(
            [
                *originals,
                *(edit_words(text, 3) for text in originals),
                "again " * 50 + "and more",
            ]
        ),
        *EDGE_CASE_TEXTS,
    ]
    fingerprints_df = compute_simhash(
        documents(spark, texts, ["fingerprint", "terms", "key_0"])
    )
    assert_same_rows(
        fingerprints_df,
        [(doc_id, reference_fingerprint(text)) for doc_id, text in texts],
    )
    assert "Python" not in get_physical_plan(fingerprints_df)
    fingerprint_by_id = dict(fingerprints_df.collect())
    assert (
        mean(
            distance(fingerprint_by_id[n], fingerprint_by_id[20 + n]) for n in range(20)
        )
        < 2
    )
    assert (
        min(distance(fingerprint_by_id[n], fingerprint_by_id[n + 1]) for n in range(19))
        > 16
    )


def test_hamming_search_finds_all_pairs_within_radius(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(12)]
    bit_flips = [
        rng.sample(range(64) if n % 2 else range(10), rng.randrange(6))
        for n in range(400)
    ]
    values = [
        to_signed_int64(centres[max(0, n % 24 - 12)] ^ sum(1 << bit for bit in bits))
        for n, bits in enumerate(bit_flips)
    ]
    fingerprints_df = make_df(
        spark,
        [*enumerate(values), (500, None), (None, values[0])],
        "doc_id bigint, fingerprint bigint",
    )
    fingerprints_df = fingerprints_df.selectExpr("*", "'junk' AS group_id")

    expected_pairs = [
        (a, b, distance(a, b))
        for a, b in itertools.combinations(sorted(set(values)), 2)
        if distance(a, b) <= 3
    ]
    assert_same_rows(find_hamming_pairs(fingerprints_df), expected_pairs)
    groups = brute_force_components(
        range(400), lambda a, b: distance(values[a], values[b]) <= 3
    )
    expected_groups = [
        *((doc_id, min(group)) for doc_id, group in groups.items()),
        (500, None),
        (None, 0),
    ]
    assert_same_rows(
        assign_hamming_groups(fingerprints_df).select("doc_id", "group_id"),
        expected_groups,
    )


def test_block_table_partitions_have_bounded_size(spark, monkeypatch):
    partition_sizes = []
    original_candidates = fingerprints.Candidates

    def spy_candidates(postings, scratch):
        partition_sizes.extend(
            size
            for _, size in postings.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_candidates(postings, scratch)

    monkeypatch.setattr(fingerprints, "Candidates", spy_candidates)
    monkeypatch.setattr(fingerprints, "MOST_TASK_KEYS", 5_000)
    assert (
        find_hamming_pairs(
            spark.range(2_000).selectExpr("xxhash64(id) AS fingerprint")
        ).collect()
        == []
    )
    assert sum(partition_sizes) == 20 * 2_000 and max(partition_sizes) < 1.3 * 5_000


def test_empty_input(spark):
    assert assign_hamming_groups(compute_simhash(documents(spark, []))).collect() == []
