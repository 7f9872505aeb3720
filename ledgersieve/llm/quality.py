"""Heuristic quality filters, compiled from thresholds into one projection of built-in functions (Rae et al., 2021)."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.expressions import WORD_PATTERN, bind, unique_column_name

REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are from at or have not
    der die das und zu den von mit ist des sich nicht für auf dem ein eine als auch im
    de la le et les en un une du que qui dans pour pas par sur au avec est
    el y los las del se por con una para su al es lo como
""".split()

# Maps each ratio to its (numerator, denominator). A ratio with a zero denominator is 0.
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "exclamation_ratio": ("n_exclamations", "n_words"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}
COUNT_METRICS = tuple(
    dict.fromkeys(
        count for ratio in RATIO_METRICS.values() for count in reversed(ratio)
    )
)


class QualityThreshold(NamedTuple):
    """Inclusive bounds that a count or ratio metric must satisfy for a document to be kept."""

    measure: str
    least: float = -math.inf
    most: float = math.inf


QUALITY_THRESHOLDS = (
    QualityThreshold("n_words", least=10),
    QualityThreshold("mean_word_length", least=2.5, most=12),
    QualityThreshold("symbol_ratio", most=0.1),
    QualityThreshold("exclamation_ratio", most=0.3),
    QualityThreshold("stop_word_ratio", least=0.03),
    QualityThreshold("repeat_word_ratio", most=0.2),
    QualityThreshold("dup_line_ratio", most=0.3),
    QualityThreshold("bullet_line_ratio", most=0.9),
    QualityThreshold("ellipsis_line_ratio", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[QualityThreshold] = QUALITY_THRESHOLDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Add the ``COUNT_METRICS`` and ``RATIO_METRICS`` columns, plus ``failed_rules`` and ``kept``.

    ``failed_rules`` lists the out-of-range metrics in ``thresholds`` order. Words are split on ASCII whitespace.
    Lines are split on ``\\n`` and counted only if they contain a word; a duplicate line equals an earlier one.
    Repeated words are those covered by a 5-gram that occurs more than once. Null text is treated as empty, so all
    its metrics are 0. Rows are evaluated independently, with no shuffle.

    The default stop words cover English, German, French and Spanish, so good text in any other language fails
    ``stop_word_ratio``. For other languages, pass suitable ``stop_words`` or omit that threshold.
    """
    if unknown_metrics := {threshold.measure for threshold in thresholds} - {
        *COUNT_METRICS,
        *RATIO_METRICS,
    }:
        raise ValueError(f"no such measure: {', '.join(sorted(unknown_metrics))}")
    counts = _counts(F.coalesce("text", F.lit("")), stop_words)
    tmp_col = unique_column_name(docs, "quality")
    evaluated_df = docs.withColumn(
        tmp_col, bind(counts, lambda values: _evaluate_thresholds(values, thresholds))
    )
    fields = (*COUNT_METRICS, *RATIO_METRICS, "failed_rules", "kept")
    return evaluated_df.withColumns(
        {name: F.col(tmp_col)[name] for name in fields}
    ).drop(tmp_col)


def _evaluate_thresholds(
    counts: Column, thresholds: Sequence[QualityThreshold]
) -> Column:
    metrics = {name: counts[name] for name in COUNT_METRICS}
    metrics |= {
        name: counts[num] / F.greatest(counts[denom], F.lit(1))
        for name, (num, denom) in RATIO_METRICS.items()
    }
    violations = [
        F.when(~metrics[name].between(lower, upper), name)
        for name, lower, upper in thresholds
    ]
    failed_rules = F.filter(
        F.array(*violations).cast("array<string>"), lambda name: name.isNotNull()
    )
    return _named_struct(
        **metrics, failed_rules=failed_rules, kept=F.size(failed_rules) == 0
    )


def _counts(text: Column, stop_words: Iterable[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def compute_counts(parsed: Column) -> Column:
        words, lines = parsed["words"], parsed["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_exclamations": F.octet_length(text)
            - F.octet_length(F.replace(text, F.lit("!"))),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(BULLET_LINE_PATTERN))
            ),
            "n_ellipsis_lines": F.size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return _named_struct(
            **{name: value.cast("bigint") for name, value in counts.items()}
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(
        _named_struct(
            words=F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), lines=lines
        ),
        compute_counts,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, skipping the exact comparison if all n-gram hashes are distinct."""
    n_ngrams = F.size(words) - (REPEAT_WINDOW - 1)
    starts = F.sequence(F.lit(0), n_ngrams - 1)

    def get_ngram(values: Column, start: Column) -> list[Column]:
        return [F.get(values, start + offset) for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                F.get(sorted_ngrams, i - 1)["words"],
                F.get(sorted_ngrams, i + 1)["words"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        spans = F.transform(
            dup_starts,
            lambda start, i: F.least(
                F.get(dup_starts, i + 1) - start, F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(spans, F.lit(0), lambda acc, x: acc + x)

    word_hashes = F.transform(words, lambda word: F.xxhash64(word))
    hashes = bind(
        word_hashes,
        lambda hashed: F.transform(
            starts, lambda start: F.xxhash64(*get_ngram(hashed, start))
        ),
    )
    ngrams = F.transform(
        starts,
        lambda start: _named_struct(
            words=F.concat_ws(" ", *get_ngram(words, start)), start=start
        ),
    )
    return (
        F.when(n_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_ngrams, 0)
        .otherwise(
            bind(bind(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
        )
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
