"""Prefix, length, positional and suffix filters for an exact set-similarity join (Xiao et al., 2008).

A set is a struct of its ``size`` and its ``shared`` tokens (those that also occur in another set), sorted by ascending
frequency. Tokens unique to the set are rarer still, so they come first in that order and need not be stored.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersieve.llm.expressions import bind, count_at_most, intersection_size

# The suffix filter bisects each suffix twice.
SUFFIX_PARTS = 4


class JaccardBounds:
    """Filter bounds for a Jaccard threshold. Uses integer arithmetic so that a pair exactly at the threshold matches."""

    def __init__(self, threshold: float):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)

    def probing_prefix(self, size: Column) -> Column:
        """Return the prefix length that guarantees a common token with any matching set."""
        return size - _ceil_multiply(size, self.threshold) + 1

    def indexing_prefix(self, size: Column) -> Column:
        """Return the prefix length that guarantees a common token with any matching set of equal or greater size."""
        return size - self.least_overlap(size, size) + 1

    def least_overlap(self, size: Column, other_size: Column) -> Column:
        return _ceil_multiply(size + other_size, self.threshold / (1 + self.threshold))

    def shared_prefix(self, token_set: Column) -> Column:
        length = self.probing_prefix(token_set["size"]) - (
            token_set["size"] - F.size(token_set.shared)
        )
        return F.slice(token_set.shared, 1, F.greatest(length, F.lit(0)).cast("int"))

    def similar(self, a: Column, b: Column) -> Column:
        """Check whether two sets meet the threshold. Filters run cheapest first; only pairs that pass all are intersected."""
        min_overlap = self.least_overlap(a["size"], b["size"])

        def can_reach_overlap(positions: Column) -> Column:
            passes_positional = (
                1
                + F.least(
                    F.size(a.shared) - positions[0], F.size(b.shared) - positions[1]
                )
                >= min_overlap
            )
            return F.when(
                passes_positional,
                1 + suffix_overlap_bound(a.shared, positions[0], b.shared, positions[1])
                >= min_overlap,
            )

        def find_positions(token: Column) -> Column:
            return F.array(
                *(
                    F.array_position(token_set.shared, token).cast("int")
                    for token_set in (a, b)
                )
            )

        first_match = bind(
            F.get(F.array_intersect(self.shared_prefix(a), self.shared_prefix(b)), 0),
            find_positions,
        )
        passes_length = F.least(F.size(a.shared), F.size(b.shared)) >= min_overlap
        passes_filters = F.when(passes_length, bind(first_match, can_reach_overlap))
        return F.when(
            passes_filters, intersection_size(a.shared, b.shared) >= min_overlap
        ).otherwise(False)


def suffix_overlap_bound(
    a: Column, a_start: Column, b: Column, b_start: Column
) -> Column:
    """Return an upper bound on the overlap of two sorted suffixes.

    Splits both at the same pivot tokens and sums the smaller size of each pair of parts.
    """

    def find_split_point(part: Column) -> Column:
        a_end = (a_start + F.floor((F.size(a) - a_start) / SUFFIX_PARTS * part)).cast(
            "int"
        )
        return F.array(
            a_end,
            F.greatest(
                b_start,
                bind(F.get(a, a_end - 1), lambda token: count_at_most(b, token)),
            ),
        )

    def add_part(acc: Column, end: Column) -> Column:
        return F.array(
            end[0], end[1], acc[2] + F.least(end[0] - acc[0], end[1] - acc[1])
        )

    split_points = F.transform(
        F.sequence(F.lit(1), F.lit(SUFFIX_PARTS)), find_split_point
    )
    return F.aggregate(split_points, F.array(a_start, b_start, F.lit(0)), add_part)[2]


def _ceil_multiply(count: Column, ratio: Fraction) -> Column:
    return F.call_function(
        "div",
        count * ratio.numerator + (ratio.denominator - 1),
        F.lit(ratio.denominator),
    )
