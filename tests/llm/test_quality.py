"""Test quality metrics against a pure-Python reference, and quality rules against the labels."""

import random
import re
from collections import Counter

import pytest

from ledgersieve.llm.quality import QualityThreshold, apply_quality_rules
from ledgersieve.llm.queries import quality_report
from tests.llm.texts import EDGE_CASE_TEXTS, load_source_texts, documents, generate_text
from tests.support import assert_same_rows, data_dir, get_physical_plan, collect_rows

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "A\n", "a\r\n", "\n", "😀#\xa0", "<\x0b"]
    texts = [
        *EDGE_CASE_TEXTS,
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(120)),
        (200, "a " * 5),
        (201, "a " * 30_000),
    ]
    result_df = apply_quality_rules(
        documents(spark, texts, ["kept", "_quality", "words", "n_words"])
    )
    assert_same_rows(
        result_df.select(*COUNT_COLUMNS),
        [(doc_id, *reference_counts(text or "")) for doc_id, text in texts],
    )
    assert not re.search("Exchange|Python|Generate", get_physical_plan(result_df))
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_each_rule_rejects_violations_and_thresholds_are_inclusive(spark):
    lines = [generate_text(seed, 12) for seed in range(8)]
    phrase = generate_text(9, 5)
    cases = {
        generate_text(1, 10): [],
        generate_text(1, 9): ["n_words"],
        f"{generate_text(1, 20)}##": [],
        f"{generate_text(1, 20)}###": ["symbol_ratio"],
        f"{generate_text(1, 20)}!!!!!!!": ["exclamation_ratio"],
        f"{generate_text(1, 20)}{'g' * 200}": ["mean_word_length"],
        " ".join(f"word{number}" for number in range(20)): ["stop_word_ratio"],
        f"{phrase} {generate_text(1, 40)} {phrase}": [],
        f"{phrase} {generate_text(1, 39)} {phrase}": ["repeat_word_ratio"],
        "\nMenu\n".join(lines): ["dup_line_ratio"],
        "".join(f" - {line}\n" for line in lines): ["bullet_line_ratio"],
        "...\n".join(lines): ["ellipsis_line_ratio"],
        None: ["n_words", "mean_word_length", "stop_word_ratio"],
    }
    docs_df = documents(spark, enumerate(cases))
    result_df = apply_quality_rules(docs_df).select("text", "failed_rules", "kept")
    assert_same_rows(
        result_df,
        [
            (text, failed_rules, not failed_rules)
            for text, failed_rules in cases.items()
        ],
    )
    assert apply_quality_rules(docs_df, []).filter("NOT kept").isEmpty()
    with pytest.raises(ValueError, match="vowels"):
        apply_quality_rules(docs_df, [QualityThreshold("vowels", most=1)])


def test_quality_query_matches_reference_counts_and_labels(spark):
    report_df = quality_report(spark, data_dir("sf0.01"))
    assert_same_rows(
        report_df.select(*COUNT_COLUMNS),
        [
            (doc_id, *reference_counts(text))
            for doc_id, text in load_source_texts("sf0.01")
        ],
    )
    labeled_df = report_df.join(
        spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        collect_rows(
            labeled_df.selectExpr("if(base_failed, -1, quality) kind", "int(kept) kept")
            .groupBy("kind")
            .avg("kept")
        )
    )
    assert pass_rates[-1] == 0 and pass_rates[0] < 0.1 and pass_rates[1] > 0.98
