"""Bin packing on a length histogram: dominance reduction, then best-fit decreasing (Martello and Toth, 1990).

Identical sequences are planned together, so time and memory depend on the capacity rather than the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """An ordered tuple of piece ``lengths``, shared by ``repeats`` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns that belong to some optimal packing, and the remaining piece count for each length.

    Pieces are processed longest first. A pattern is fixed if it dominates every other way to fill the capacity left by
    that piece, meaning that the pieces of any alternative would fit into the slots that the pattern's pieces occupy.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    patterns = []
    for length in sorted(counts, reverse=True):
        while remaining[length]:
            candidate_counts = remaining[: capacity - length + 1].copy()
            candidate_counts[length : length + 1] -= 1
            if (dominant_lengths := _find_dominant_lengths(candidate_counts)) is None:
                break
            # Removing pieces only removes alternatives, so the pattern stays dominant for as long as it can be formed.
            required = Counter((length, *dominant_lengths))
            repeats = min(
                int(remaining[size]) // count for size, count in required.items()
            )
            remaining[list(required)] -= repeats * np.array(list(required.values()))
            patterns.append(PackingPattern((length, *dominant_lengths), repeats))
    return patterns, {
        int(length): int(remaining[length]) for length in np.flatnonzero(remaining)
    }


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in, or to a new one if there is none."""
    bins: list[tuple[int, PackingPattern]] = [
        (capacity, PackingPattern((), sum(counts.values())))
    ]
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            free_space, (lengths, repeats) = bins.pop(bisect_left(bins, (length,)))
            # A sequence that receives a piece remains the best fit for as long as another piece of this length fits.
            per_sequence = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingPattern(lengths + (length,) * per_sequence, n_filled),
                ),
            )
            if n_filled < repeats:
                insort(bins, (free_space, PackingPattern(lengths, repeats - n_filled)))
            remaining -= n_filled * per_sequence
    return [pattern for _, pattern in bins if pattern.lengths]


def _find_dominant_lengths(counts: np.ndarray) -> tuple[int, ...] | None:
    """Return up to two lengths that dominate every set of pieces fitting the free space, or None.

    ``counts`` holds the number of pieces of each length, from 0 up to and including the free space.
    """
    free_space = len(counts) - 1
    sizes = np.repeat(np.arange(free_space + 1), np.minimum(counts, 3))
    if not len(sizes):
        return ()
    longest = int(sizes[-1])
    if longest == free_space or len(sizes) == 1 or sizes[:2].sum() > free_space:
        return (longest,)
    if len(sizes) > 2 and sizes[:3].sum() <= free_space:
        return None
    # At most two pieces fit. Pair each piece with the longest later piece that fits in the remaining space.
    pair_indices = np.searchsorted(sizes, free_space - sizes, side="right") - 1
    has_pair = pair_indices > np.arange(len(sizes))
    shorter = sizes[has_pair]
    longer = sizes[pair_indices[has_pair]]
    if (shorter + longer).max() <= longest:
        return (longest,)
    return (longest, int(shorter[-1])) if longest + shorter[-1] <= free_space else None
