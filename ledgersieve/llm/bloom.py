"""A blocked Bloom filter that is built and probed with Spark built-in functions (Putze et al., 2007)."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.expressions import unique_column_name

# A block is one cache line of eight 64-bit words, and a key sets one bit in each word of its block.
BLOCK_WORDS = 8
BLOCK_BYTES = 8 * BLOCK_WORDS
# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
MAX_FILTER_BYTES = 32 << 20


class BlockedBloomFilter:
    """Shuffle-free approximate membership test for a set of ``n_keys`` keys, with no false negatives.

    The blocks are stored in a broadcast table capped at ``max_bytes``. Beyond that cap, more keys only raise
    the false positive rate, so the filter must be followed by an exact join.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Column,
        n_keys: int,
        max_bytes: int = MAX_FILTER_BYTES,
    ):
        target_blocks = math.ceil(n_keys * BITS_PER_KEY / (8 * BLOCK_BYTES))
        self.n_blocks = max(1, min(target_blocks, max_bytes // BLOCK_BYTES))
        one = F.lit(1).cast("bigint")
        words = [F.bit_or(F.call_function("shiftleft", one, bit)) for bit in _bits(key)]
        self._blocks = rows.groupBy(self._block(key).alias("block")).agg(
            F.array(*words).alias("words")
        )

    def mark(self, rows: DataFrame, key: Column, flag_col: str) -> DataFrame:
        """Flag possible matches in the boolean column ``flag_col``. ``key`` must have the same type as the build key."""
        block_col = unique_column_name(rows, "block")
        words_col = unique_column_name(rows, "words")
        joined_df = rows.join(
            F.broadcast(self._blocks.toDF(block_col, words_col)),
            self._block(key) == F.col(block_col),
            "left",
        )
        all_bits_set = reduce(
            and_,
            (
                F.getbit(F.col(words_col)[i], bit) == 1
                for i, bit in enumerate(_bits(key))
            ),
        )
        return joined_df.withColumn(
            flag_col, F.coalesce(all_bits_set, F.lit(False))
        ).drop(block_col, words_col)

    def possible_hits(self, rows: DataFrame, key: Column) -> DataFrame:
        flag_col = unique_column_name(rows, "possible")
        return self.mark(rows, key, flag_col).filter(flag_col).drop(flag_col)

    def _block(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key, F.lit("block")), F.lit(self.n_blocks))


def _bits(key: Column) -> list[Column]:
    return [
        F.shiftright(F.xxhash64(key), 6 * i).bitwiseAND(63).cast("int")
        for i in range(BLOCK_WORDS)
    ]
