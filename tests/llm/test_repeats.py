"""Test duplicate hash detection against a full in-memory count."""

from collections import Counter

import pytest

from ledgersieve.llm import repeats
from ledgersieve.operators.skew import HotKeys
from ledgersieve.sources.workspace import ScratchSpace
from tests.support import assert_same_rows, make_df


@pytest.mark.parametrize("hot", [{}, {-7: 2, 1: 2, 5_000: 2}])
def test_duplicate_hash_counts_are_exact_across_columns_and_lists(
    spark, monkeypatch, hot
):
    monkeypatch.setattr(repeats, "LIST_HASHES", 50)
    monkeypatch.setattr(HotKeys, "shards", hot)
    rows = [(n, 3 * n - 300, -7 if n % 2 else None) for n in range(400)] + [
        (-(2**63), 2**63 - 1, -(2**63))
    ]
    counts = Counter(value for row in rows for value in row if value is not None)
    expected = [(value, count) for value, count in counts.items() if count > 1]
    with ScratchSpace() as scratch:
        duplicates_df, n_duplicates = repeats.find_duplicate_hashes(
            make_df(spark, rows, "a bigint, b bigint, c bigint"), len(rows), scratch
        )
        assert_same_rows(duplicates_df, expected)
    assert n_duplicates == len(expected)
