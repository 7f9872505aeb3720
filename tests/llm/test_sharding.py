"""Test that the consistent-hashing lookup table is balanced and stable, and that shard assignment follows it."""

import hashlib
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from ledgersieve.llm.queries import N_SHARDS, sharded_documents
from ledgersieve.llm.sharding import (
    DEFAULT_TABLE_SIZE,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.texts import EDGE_CASE_TEXTS, load_source_texts, documents
from tests.support import assert_same_rows, data_dir, get_physical_plan, collect_rows


def reference_slot(doc_id, size):
    unsigned_hash = (
        42
        if doc_id is None
        else xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    )
    return (unsigned_hash - (unsigned_hash >> 63 << 64)) % size


@pytest.mark.parametrize(
    ("n_shards", "size"), [(1, 2), (7, 7), (10, 1009), (N_SHARDS, DEFAULT_TABLE_SIZE)]
)
def test_slots_are_balanced_across_shards(n_shards, size):
    slot_counts = Counter(build_lookup_table(range(n_shards), size))
    assert slot_counts.keys() == set(range(n_shards))
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def reference_lookup_table(shards, size):
    """Build a Maglev table naively: in round-robin order, each shard takes its most preferred free slot."""
    preferences, table = {}, [None] * size
    for shard in shards:
        digest = hashlib.sha256(str(shard).encode()).hexdigest()
        offset, skip = int(digest[:16], 16), int(digest[16:32], 16) % (size - 1) + 1
        preferences[shard] = [(offset + rank * skip) % size for rank in range(size)]
        assert sorted(preferences[shard]) == list(range(size))
    for turn in range(size):
        shard = sorted(shards)[turn % len(shards)]
        table[next(slot for slot in preferences[shard] if table[slot] is None)] = shard
    return table


@pytest.mark.parametrize(
    ("shards", "size"), [([8, 3, 5], 31), (range(7), 7), (range(N_SHARDS), 2003)]
)
def test_lookup_table_matches_round_robin_reference(shards, size):
    assert build_lookup_table(shards, size) == reference_lookup_table(shards, size)


def test_removing_a_shard_remaps_few_other_slots():
    before = build_lookup_table(range(50))
    after = build_lookup_table([shard for shard in reversed(range(50)) if shard != 13])
    assert (
        sum(old != new and old != 13 for old, new in zip(before, after))
        < 0.01 * DEFAULT_TABLE_SIZE
    )


@pytest.mark.parametrize(
    ("shards", "size"), [([0], 1001), ([0], 1), ([], 7), ([1, 1], 7), (range(8), 7)]
)
def test_rejects_invalid_shards_or_table_size(shards, size):
    with pytest.raises(ValueError, match="must be"):
        build_lookup_table(shards, size)


def test_edge_case_rows_are_all_sharded_and_written(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, EDGE_CASE_TEXTS, ["shard", "_slot"]), [3, 5, 8], table_size=31
    )
    table = reference_lookup_table([3, 5, 8], 31)
    expected = [
        (doc_id, text, "junk", table[reference_slot(doc_id, 31)])
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(
            "doc_id", "text", "_slot", "shard"
        ),
        expected,
    )
    assert assign_shards(documents(spark, []), [0]).collect() == []


def test_sharding_query_assigns_every_document_without_a_shuffle(spark):
    sharded_df = sharded_documents(spark, data_dir("sf0.001")).select("doc_id", "shard")
    table = build_lookup_table(range(N_SHARDS))
    assert sorted(collect_rows(sharded_df)) == sorted(
        (doc_id, table[reference_slot(doc_id, DEFAULT_TABLE_SIZE)])
        for doc_id, _ in load_source_texts()
    )
    assert "hashpartitioning" not in get_physical_plan(sharded_df)
