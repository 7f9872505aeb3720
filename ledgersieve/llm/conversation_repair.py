"""Validate conversations and apply minimum-cost repairs so each is a system prompt followed by question-answer pairs.

Input rows are ``(conv_id, turn, role, text)``; other columns are ignored. Rows are ordered by turn (nulls first), with
ties broken by role and then text. A null role or text is treated as empty, rows with a null id form one conversation,
a repeated row counts as a duplicate, and empty input gives empty output. Only the first letter of a role is significant.

Each row is flagged with the first issue that applies: ``blank`` if it has no words, ``duplicate`` if the same role and
text occurred earlier, and ``truncated`` unless it ends in ``.``, ``!`` or ``?``. Blank and duplicate rows are always
deleted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ledgersieve.llm import repair_grammar as grammar
from ledgersieve.llm.expressions import WHITESPACE
from ledgersieve.llm.linking import with_group_aggregates
from ledgersieve.llm.repair_grammar import (
    DELETE,
    INSERT,
    KEEP,
    ChartCell,
    EditCosts,
    RepairParser,
    merge_spans,
)
from ledgersieve.operators.ordering import add_sorted_positions
from ledgersieve.sources.workspace import ScratchSpace, observe_metrics

ROW_ISSUE_TYPES = ("blank", "duplicate", "truncated")
ISSUE_TYPES = ("gaps", *ROW_ISSUE_TYPES, "illegal")

_SORT_COLUMNS = ("turn", "role", "text")
_TURN_SUMMARY_SQL = "struct(turn, left(role, 1) AS initial)"
_CELL_TYPE = pa.list_(
    pa.struct(
        [("cost", pa.int64()), ("audit", pa.string()), ("nonterminal", pa.string())]
    )
)
_AUDIT_SEGMENTS_TYPE = pa.list_(
    pa.struct([("segment", pa.int64()), ("audit", pa.string()), ("start", pa.int64())])
)


@dataclass(frozen=True)
class RepairSettings:
    """Edit costs and per-task limits for conversation repair.

    A task collects at most ``segment_rows`` rows of a conversation, or the chart cells of at most ``fan_in`` spans.
    Neither limit affects the result.
    """

    costs: EditCosts = EditCosts()
    segment_rows: int = 1024
    fan_in: int = 64

    def __post_init__(self) -> None:
        if self.segment_rows < 1 or self.fan_in < 2:
            raise ValueError(
                "a segment needs a row, and spans must be joined at least in pairs"
            )


@dataclass(frozen=True)
class RepairedConversations:
    """The result of :func:`repair_conversations`.

    ``segments`` has one row per ``conv_id`` and ``segment``, with its issue counts, ``audit`` and repaired ``messages``.
    ``is_whole`` is true for single-segment conversations.
    """

    segments: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired turns, renumbered from 0, with the ``edit`` applied. Inserted turns have empty text."""
        messages = self.segments.selectExpr(
            "conv_id", "start", "posexplode(messages) AS (place, message)"
        )
        return messages.selectExpr("conv_id", "start + place AS turn", "message.*")

    def report(self) -> DataFrame:
        """Return one row per conversation with its issue counts and the ``cost`` and ``audit`` of its repair.

        ``gaps`` counts missing turn numbers, and ``illegal`` counts invalid role transitions between adjacent rows.
        The audit has one letter per Keep, Rerole, Delete and Insert. Cost ties go to the lexicographically smallest audit.
        """
        return self.segments.groupBy("conv_id").agg(
            *(F.sum(name).alias(name) for name in ISSUE_TYPES),
            F.max("conversation_cost").alias("cost"),
            F.expr(
                "array_join(sort_array(collect_list((segment, audit))).audit, '') AS audit"
            ),
        )


def repair_conversations(
    turns: DataFrame, settings: RepairSettings = RepairSettings()
) -> RepairedConversations:
    """Repair every conversation. Those that fit in one segment need a single shuffle; longer ones are split across tasks."""
    rows = turns.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    sizes = (
        rows.groupBy("conversation")
        .count()
        .where(F.col("count") > settings.segment_rows)
    )
    sizes, metrics = observe_metrics(sizes, n_rows="sum(count)", longest="max(count)")
    with ScratchSpace() as scratch:
        long_convs = scratch.write(sizes)
        if not metrics.get["n_rows"]:
            return RepairedConversations(
                scratch.result(_repair_single_segment(rows, settings))
            )
        positioned = _add_positions_by_range(
            rows.join(long_convs, "conversation", "left_semi"),
            metrics.get["n_rows"],
            scratch,
        )
        multi_segment = _repair_multi_segment(
            positioned, metrics.get["longest"], settings, scratch
        )
        single_segment = _repair_single_segment(
            rows.join(long_convs, "conversation", "left_anti"), settings
        )
        return RepairedConversations(
            scratch.result(single_segment.union(multi_segment))
        )


def _repair_single_segment(rows: DataFrame, settings: RepairSettings) -> DataFrame:
    parsed = _with_min_cost_repair(
        _parse_segments(_add_positions_by_window(rows), settings)
    )
    return _apply_edits(parsed.selectExpr("*", "0L AS start", "true AS is_whole"))


def _repair_multi_segment(
    positioned: DataFrame,
    max_turns: int,
    settings: RepairSettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Tree-reduce only the chart cells, not the rows, then split the root's audit by segment and apply it."""
    segments = scratch.write(_parse_segments(positioned, settings))
    spans = segments.selectExpr("conversation", "segment AS span", "cell")
    n_spans = math.ceil(max_turns / settings.segment_rows)
    while n_spans > 1:
        siblings = spans.groupBy(
            "conversation", F.expr(f"span div {settings.fan_in} AS parent")
        )
        siblings = siblings.agg(
            F.expr("sort_array(collect_list((span, cell))).cell AS cells")
        )
        merged = _apply_elementwise_udf(
            lambda cells: _serialize_cell(
                merge_spans([*map(_deserialize_cell, cells)])
            ),
            "cells",
            _CELL_TYPE,
        )
        spans = siblings.select(
            "conversation", F.col("parent").alias("span"), merged.alias("cell")
        )
        n_spans = math.ceil(n_spans / settings.fan_in)
    segment_audits = F.inline_outer(
        _apply_elementwise_udf(
            lambda audit: _split_audit(audit, settings.segment_rows),
            "audit",
            _AUDIT_SEGMENTS_TYPE,
        )
    )
    edits = _with_min_cost_repair(spans).select(
        "conversation", "conversation_cost", "n_messages", segment_audits
    )
    segments_with_edits = segments.join(
        scratch.write(edits), ["conversation", "segment"]
    )
    return _apply_edits(segments_with_edits.withColumn("is_whole", F.lit(False)))


def _add_positions_by_window(rows: DataFrame) -> DataFrame:
    """Add each row's ``position``, a summary of the ``previous`` row, and the ``first`` position of its role and text."""
    turn_window = Window.partitionBy("conversation").orderBy(*_SORT_COLUMNS)
    position = F.row_number().over(turn_window) - 1
    previous = F.lag(F.expr(_TURN_SUMMARY_SQL)).over(turn_window)
    positioned = rows.withColumns({"position": position, "previous": previous})
    return positioned.withColumn(
        "first",
        F.min("position").over(Window.partitionBy("conversation", "role", "text")),
    )


def _add_positions_by_range(
    rows: DataFrame, n_rows: int, scratch: ScratchSpace
) -> DataFrame:
    """Add the same columns as :func:`_add_positions_by_window`, for conversations of any length.

    A unique row id breaks ties so that identical rows are also spread across partitions.
    """
    with_row_id = rows.withColumn("row", F.monotonically_increasing_id())
    positioned = scratch.write(
        add_sorted_positions(
            with_row_id, ["conversation"], [*_SORT_COLUMNS, "row"], n_rows, scratch
        ).drop("row")
    )
    lagged = positioned.selectExpr(
        "conversation", "position + 1 AS position", f"{_TURN_SUMMARY_SQL} AS previous"
    )
    messages = positioned.selectExpr(
        "conversation",
        "position",
        "(conversation, role, unhex(sha2(text, 256))) AS message",
    )
    first_positions = with_group_aggregates(
        messages, "message", F.min("position").alias("first")
    ).drop("message")
    return positioned.join(first_positions, ["conversation", "position"]).join(
        lagged, ["conversation", "position"], "left"
    )


def _parse_segments(positioned: DataFrame, settings: RepairSettings) -> DataFrame:
    """Return one row per conversation and segment with its issue counts, sorted ``rows`` and chart ``cell``."""
    last_char = F.right(F.rtrim("text", F.lit(WHITESPACE)), F.lit(1))
    role_initial = F.left("role", F.lit(1))
    issue_conditions = (
        last_char == "",
        F.col("position") > F.col("first"),
        ~last_char.isin(*".!?"),
    )
    flagged = positioned.withColumn(
        "fault",
        F.coalesce(
            *(
                F.when(condition, name)
                for condition, name in zip(issue_conditions, ROW_ISSUE_TYPES)
            )
        ),
    )

    role = F.when(role_initial.isin(*grammar.KNOWN_ROLES), role_initial).otherwise(
        grammar.OTHER_ROLE
    )
    terminal = F.when(F.isnull("fault"), role).when(
        F.col("fault") == "truncated", F.upper(role)
    )
    row = F.struct(
        "position", "role", "text", terminal.otherwise(grammar.UNUSABLE).alias("letter")
    )
    segments = flagged.groupBy(
        "conversation", F.expr(f"position div {settings.segment_rows} AS segment")
    ).agg(
        F.expr("sum(greatest(turn - previous.turn - 1, 0)) AS gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ROW_ISSUE_TYPES),
        F.count_if(
            ~F.concat("previous.initial", role_initial).isin(
                *grammar.VALID_ROLE_TRANSITIONS
            )
        ).alias("illegal"),
        F.sort_array(F.collect_list(row)).alias("rows"),
    )
    parser = RepairParser(settings.costs)
    terminals = F.array_join("rows.letter", "")
    return segments.withColumn(
        "cell",
        _apply_elementwise_udf(
            lambda symbols: _serialize_cell(parser.parse(symbols)),
            terminals,
            _CELL_TYPE,
        ),
    )


def _with_min_cost_repair(conversations: DataFrame) -> DataFrame:
    best = F.array_min(
        F.filter(
            "cell",
            lambda entry: entry["nonterminal"].isin(*grammar.ACCEPTING_NONTERMINALS),
        )
    )
    with_repair = conversations.withColumns(
        {"conversation_cost": best["cost"], "audit": best["audit"]}
    )
    return with_repair.withColumn(
        "n_messages", F.length(F.replace("audit", F.lit(DELETE)))
    )


def _apply_edits(segments: DataFrame) -> DataFrame:
    """Apply each segment's audit to its rows to build the repaired ``messages``.

    A step is one row's edit plus any insertions before it. New roles alternate backwards from the final answer.
    """
    format_message = "named_struct('role', {}, 'text', {}, 'edit', {})".format
    inserted = format_message("''", "''", f"'{INSERT}'")
    edited = format_message("get(rows, i).role", "get(rows, i).text", "right(step, 1)")
    is_retained = f"int(right(step, 1) NOT IN ('{DELETE}', '{INSERT}'))"
    step_messages = f"concat(array_repeat({inserted}, regexp_count(step, '{INSERT}')), array_repeat({edited}, {is_retained}))"
    steps = f"regexp_extract_all(audit, '{INSERT}*[^{INSERT}]|{INSERT}+', 0)"
    role = f"if(made.edit = '{KEEP}', made.role, if((n_messages - start - place) % 2 = 0, 'user', 'assistant'))"
    with_role = format_message(role, "made.text", "made.edit")
    messages = f"transform(flatten(transform({steps}, (step, i) -> {step_messages})), (made, place) -> {with_role}) AS messages"
    passthrough_cols = (
        "segment",
        "is_whole",
        *ISSUE_TYPES,
        "conversation_cost",
        "audit",
        "start",
    )
    return segments.selectExpr("conversation.conv_id", *passthrough_cols, messages)


def _split_audit(audit: str, segment_rows: int) -> list[tuple[int, str, int]]:
    """Split an audit into ``(segment, audit, start)``, where ``start`` counts the messages that earlier segments output."""
    segment_audits = re.findall(
        f"(?:{INSERT}*[^{INSERT}]){{1,{segment_rows}}}(?:{INSERT}+$)?", audit
    )
    offsets = accumulate(
        (len(edits) - edits.count(DELETE) for edits in segment_audits), initial=0
    )
    return list(zip(range(len(segment_audits)), segment_audits, offsets))


def _serialize_cell(cell: ChartCell) -> list[tuple[int, str, str]]:
    return [(cost, audit, nonterminal) for nonterminal, (cost, audit) in cell.items()]


def _deserialize_cell(entries: list[dict]) -> ChartCell:
    return {entry["nonterminal"]: (entry["cost"], entry["audit"]) for entry in entries}


def _apply_elementwise_udf(
    function: Callable[[Any], Any], column: Column | str, result_type: pa.DataType
) -> Column:
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [function(value) for value in batch.to_pylist()], result_type
            )

    return F.arrow_udf(apply, from_arrow_type(result_type))(column)
