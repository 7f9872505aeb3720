"""Minimum-cost repair of conversation roles to match ``(system? (user assistant)+)?``, using weighted CYK parsing.

The grammar is in Chomsky normal form. Each row is a terminal, encoded as one letter. A nonterminal derives a valid
message sequence and is named after the initials of its first and last roles; the empty name derives no messages.
Terminal rules keep, relabel or delete a row. Binary rules concatenate two sequences if the role transition is valid.

The chart cell for a span of rows maps each nonterminal to its minimum ``(cost, edits)``, where the edit script has one
letter per edit. Equal-cost scripts for the same span are never prefixes of each other, because the longer one could
only add insertions. A span's minimal script is therefore the concatenation of the minimal scripts of its subspans.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import product

ChartCell = dict[str, tuple[int, str]]

DELETE, INSERT, KEEP, REROLE = "DIKR"
# A row is encoded as its role's initial or OTHER_ROLE (uppercase if truncated), or as UNUSABLE if it must be deleted.
KNOWN_ROLES = "sua"
OTHER_ROLE = "o"
UNUSABLE = "x"
ASSIGNABLE_ROLES = "ua"
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

NONTERMINALS = ("", "ss", "su", "sa", "uu", "ua", "au", "aa")
ACCEPTING_NONTERMINALS = ("", "sa", "ua")
BINARY_RULES = [
    ((left + right)[:1] + (left + right)[-1:], left, right)
    for left, right in product(NONTERMINALS, repeat=2)
    if not left or not right or left[-1] + right[0] in VALID_ROLE_TRANSITIONS
]

# CYK takes cubic time, so each chart is limited to this many rows. The rules are associative, so every split point
# gives the same result: longer spans are split only at chart boundaries, with no loss of optimality.
CHART_ROWS = 12
MAX_CACHED_CELLS = 50_000


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free; ``truncated`` is a penalty for each retained truncated row."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert <= 0 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and no edit less than nothing"
            )


class RepairParser:
    """Weighted CYK parser that caches cells by encoded span, since most spans recur across conversations."""

    def __init__(self, costs: EditCosts = EditCosts(), chart_rows: int = CHART_ROWS):
        self._chart_rows = chart_rows
        insertions = {"": (0, "")} | {
            role * 2: (costs.insert, INSERT) for role in ASSIGNABLE_ROLES
        }
        role_codes = KNOWN_ROLES + OTHER_ROLE
        cells = {
            terminal: _terminal_rules(terminal, costs)
            for terminal in role_codes + role_codes.upper() + UNUSABLE
        }
        self._leaves = {
            span: _apply_insertion_closure(cell, insertions)
            for span, cell in (cells | {"": insertions}).items()
        }
        self._chart = dict(self._leaves)

    def parse(self, terminals: str) -> ChartCell:
        """Return the chart cell that spans the entire input."""
        starts = range(0, max(len(terminals), 1), self._chart_rows)
        return merge_spans(
            [
                self._fill_chart(terminals[start : start + self._chart_rows])
                for start in starts
            ]
        )

    def _fill_chart(self, terminals: str) -> ChartCell:
        if terminals in self._chart:
            return self._chart[terminals]
        if len(self._chart) > MAX_CACHED_CELLS:
            self._chart = dict(self._leaves)
        chart = self._chart
        for length in range(2, len(terminals) + 1):
            for span in (
                terminals[start : start + length]
                for start in range(len(terminals) - length + 1)
            ):
                if span not in chart:
                    chart[span] = _combine(
                        (chart[span[:split]], chart[span[split:]])
                        for split in range(1, length)
                    )
        return chart[terminals]


def merge_spans(cells: Sequence[ChartCell]) -> ChartCell:
    """Merge the cells of consecutive spans into one by pairwise reduction, doubling the span length each round."""
    while len(cells) > 1:
        cells = [
            *(_combine([pair]) for pair in zip(cells[::2], cells[1::2])),
            *cells[len(cells) // 2 * 2 :],
        ]
    return cells[0]


def _combine(splits: Iterable[tuple[ChartCell, ChartCell]]) -> ChartCell:
    """Return the minimum-cost derivation of each nonterminal over all binary rules and the given splits."""
    cell: ChartCell = {}
    for left_cell, right_cell in splits:
        for parent, left, right in BINARY_RULES:
            if left in left_cell and right in right_cell:
                (left_cost, left_edits), (right_cost, right_edits) = (
                    left_cell[left],
                    right_cell[right],
                )
                candidate = left_cost + right_cost, left_edits + right_edits
                if parent not in cell or candidate < cell[parent]:
                    cell[parent] = candidate
    return cell


def _terminal_rules(terminal: str, costs: EditCosts) -> ChartCell:
    cell = {"": (costs.delete, DELETE)}
    if terminal == UNUSABLE:
        return cell
    penalty = costs.truncated * terminal.isupper()
    role = terminal.lower()
    cell |= {
        new_role * 2: (costs.rerole + penalty, REROLE) for new_role in ASSIGNABLE_ROLES
    }
    return cell | {role * 2: (penalty, KEEP)} if role in KNOWN_ROLES else cell


def _apply_insertion_closure(cell: ChartCell, insertions: ChartCell) -> ChartCell:
    """Apply insertions on either side until reaching a fixed point. Combining closed cells preserves closure."""
    while (updated := _combine([(insertions, cell), (cell, insertions)])) != cell:
        cell = updated
    return cell
