"""Tests that conversation repair matches a reference search over edit sequences. All chat turns are synthetic."""

import heapq
import itertools
import random
from collections import defaultdict

import pytest

from ledgersieve.llm.conversation_repair import RepairSettings, repair_conversations
from ledgersieve.llm.repair_grammar import (
    ACCEPTING_NONTERMINALS,
    EditCosts,
    RepairParser,
)
from ledgersieve.operators import ordering
from tests.llm.texts import generate_text
from tests.support import assert_same_rows, make_df, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
NEXT_ROLE = {"": "user", "s": "user", "u": "assistant", "a": "user"}

EDGE_CASE_TURNS = [
    (901, None, None, None),
    (902, None, "assistant", "Second by role."),
    (902, None, "assistant", "First by text?"),
    (902, -3, "user", " \t\n\x0b\x0c\r"),
    (902, 7, "", "No role! \r\n"),
    (903, 0, "system", generate_text(1, 20_000)),
    *[(903, 1, "unknown", "Twice 😀.")] * 2,
    (903, 1, "Assistant", "Twice 😀."),
    (903, 2**40, None, "\xa0"),
    (None, 0, "user", "Whose is this?"),
    (None, 2, "system", "Too late."),
]


def find_min_cost_edits(rows, costs=EditCosts()):
    """Find the cheapest edit sequence that turns ``(role, text, fault)`` rows into a valid conversation.

    Uses uniform-cost search, breaking ties by audit string.
    """
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, position, last_role, messages = heapq.heappop(queue)
        if position == len(rows) and last_role in ("", "a"):
            return cost, audit, messages
        if (position, last_role) in visited:
            continue
        visited.add((position, last_role))
        candidate_edits = [(costs.insert, "I", NEXT_ROLE[last_role], "")]
        if position < len(rows):
            role, text, fault = rows[position]
            heapq.heappush(
                queue,
                (cost + costs.delete, audit + "D", position + 1, last_role, messages),
            )
            if fault in (None, "truncated"):
                penalty = costs.truncated * bool(fault)
                is_valid_role = (
                    role[:1] == NEXT_ROLE[last_role][0]
                    or not last_role
                    and role[:1] == "s"
                )
                candidate_edits += [
                    (costs.rerole + penalty, "R", NEXT_ROLE[last_role], text),
                    *[(penalty, "K", role, text)] * is_valid_role,
                ]
        for edit_cost, edit, role, text in candidate_edits:
            new_messages = (*messages, (role, text, edit))
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit,
                    position + (edit != "I"),
                    role[0],
                    new_messages,
                ),
            )


def reference_repairs(turns):
    """Yield the expected report row and repaired turns for each conversation."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append(
            (turn is not None, turn or 0, role or "", text or "")
        )
    for conv_id, conv_turns in conversations.items():
        rows, turn_numbers = [], {
            turn for has_turn, turn, _, _ in conv_turns if has_turn
        }
        for _, _, role, text in sorted(conv_turns):
            stripped = text.strip(" \t\n\x0b\x0c\r")
            is_duplicate = (role, text) in [row[:2] for row in rows]
            fault_flags = {
                "blank": not stripped,
                "duplicate": is_duplicate,
                "truncated": not stripped.endswith((".", "!", "?")),
            }
            rows.append(
                (
                    role,
                    text,
                    next((fault for fault in fault_flags if fault_flags[fault]), None),
                )
            )
        fault_counts = [
            [row[2] for row in rows].count(fault)
            for fault in ("blank", "duplicate", "truncated")
        ]
        n_invalid_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au")
            for a, b in itertools.pairwise(rows)
        )
        n_missing_turns = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        cost, audit, messages = find_min_cost_edits(rows)
        yield (
            conv_id,
            n_missing_turns,
            *fault_counts,
            n_invalid_transitions,
            cost,
            audit,
        ), [(conv_id, n, *row) for n, row in enumerate(messages)]


def make_random_turns():
    rng = random.Random(0)
    roles = ["user", "assistant"] * 4 + ["system", "tool"]
    for conv_id, length in enumerate([*range(1, 15), *[5] * 20, 150]):
        for turn in range(length):
            text = rng.choice(
                [
                    f"Line {turn}.",
                    f"Line {turn}?",
                    f"Line {turn}",
                    "Again!",
                    "Again!",
                    "",
                ]
            )
            yield conv_id, turn + rng.choice([0, 0, 0, 1, 5]), rng.choice(roles), text


def best_parse(parser, letters):
    return min(
        derivation
        for nonterminal, derivation in parser.parse(letters).items()
        if nonterminal in ACCEPTING_NONTERMINALS
    )


def letters_to_rows(letters):
    return [
        (
            letter.lower(),
            "",
            "blank" if letter == "x" else "truncated" if letter.isupper() else None,
        )
        for letter in letters
    ]


@pytest.mark.parametrize(
    ("letters", "expected"),
    [
        ("", (0, "")),
        ("suaua", (0, "KKKKK")),
        ("u", (2, "KI")),
        ("U", (3, "D")),
        ("s", (3, "D")),
        ("uu", (2, "KR")),
        ("uua", (2, "KIKK")),
        ("au", (4, "IKKI")),
        ("xsuA", (4, "DKKK")),
        ("uasa", (2, "KKRK")),
    ],
)
def test_parser_matches_hand_computed_repairs(letters, expected):
    assert best_parse(RepairParser(), letters) == expected


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(rerole=5, delete=1, insert=1, truncated=0)]
)
def test_parser_finds_min_cost_and_audit_for_all_short_conversations(costs):
    parser = RepairParser(costs)
    for letters in (
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("suaoSUAx", repeat=length)
    ):
        assert (
            best_parse(parser, letters)
            == find_min_cost_edits(letters_to_rows(letters), costs)[:2]
        ), letters


def test_chunked_parse_matches_single_chart_parse():
    rng = random.Random(1)
    for letters in (
        "".join(rng.choices("uauauasoUAx", k=length)) for length in range(13, 36, 2)
    ):
        assert RepairParser().parse(letters) == RepairParser(
            chart_rows=len(letters)
        ).parse(letters)
        assert (
            best_parse(RepairParser(chart_rows=1), letters)
            == find_min_cost_edits(letters_to_rows(letters))[:2]
        )


@pytest.mark.parametrize(
    "settings", [RepairSettings(), RepairSettings(segment_rows=4, fan_in=4)]
)
def test_reports_and_turns_match_reference(spark, monkeypatch, settings):
    monkeypatch.setattr(ordering, "SORTED_BUCKET_ROWS", 50)
    turns = [
        *make_random_turns(),
        *EDGE_CASE_TURNS,
        *[(904, 0, "user", "Same.")] * 120,
        *[(None, 9, "user", "Hm")] * 3,
    ]
    turns_df = make_df(spark, turns, TURNS_SCHEMA).selectExpr(
        "*", "1 AS position", "1 AS conversation", "1 AS audit"
    )
    repaired = repair_conversations(turns_df, settings)
    expected_reports, expected_turns = zip(*reference_repairs(turns))
    assert_same_rows(repaired.report(), expected_reports)
    assert_same_rows(repaired.turns(), itertools.chain(*expected_turns))
    audits = collect_rows(repaired.segments.select("audit"))
    assert max(len(audit.replace("I", "")) for (audit,) in audits) == min(
        settings.segment_rows, 150
    )


def test_empty_input(spark):
    repaired = repair_conversations(make_df(spark, [], TURNS_SCHEMA))
    assert repaired.report().collect() == repaired.turns().collect() == []
