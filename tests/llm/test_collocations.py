"""Tests that phrase mining matches brute-force counts, regardless of which candidates the sample produces."""

import logging
import random
import re
from collections import Counter
from dataclasses import replace

import duckdb
import pytest

from ledgersieve.llm.batches import share
from ledgersieve.llm.collocations import (
    PhraseSettings,
    cohesion_score,
    find_frequent_phrases,
    rank_collocations,
)
from ledgersieve.llm.phrase_counting import CountingPass, PhraseBloomFilter
from ledgersieve.llm.queries import top_collocations
from ledgersieve.llm.queries_sql import TOP_COLLOCATIONS
from ledgersieve.session import session_settings
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from tests.support import (
    assert_same_rows,
    data_dir,
    make_df,
    get_physical_plan,
    collect_rows,
)

SETTINGS = PhraseSettings(min_count=4, sample_share=0.4)
FREQUENT_PHRASES_SCHEMA = "lang string, phrase string, n_words int, count bigint"


def make_synthetic_corpus():
    rng = random.Random(0)
    words = [
        "a",
        "B",
        "b",
        "É",
        "é",
        "😀",
        "Ａ",
        "x\0y",
        "no\xa0break",
        "-",
        "New York",
        "as a matter of fact",
    ]
    separators = [*" " * 12, "\t", "  ", *".,;:!?\n\x0b\x0c\r"]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        for _ in range(90)
    ]
    rows = [(rng.choice(["en", "en", "de", "", None, "und"]), text) for text in texts]
    rows += [
        ("fr", "ha " * 9),
        *[("fr", "un deux trois quatre cinq six")] * 4,
        *[("fr", "un de trop")] * 3,
    ]
    return [
        *rows,
        *(("odd", text) for _, text in EDGE_CASE_TEXTS),
        (None, None),
        ("silent", "..."),
    ]


CORPUS = make_synthetic_corpus()


def reference_frequent_phrases(rows, min_count):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            counts[lang, "", 0] += len(words)
            counts.update(
                (lang, " ".join(words[i : i + n]), n)
                for n in range(1, 6)
                for i in range(len(words) - n + 1)
            )
    return [
        (*phrase_key, count)
        for phrase_key, count in counts.items()
        if count >= min_count
    ]


def reference_ranking(frequent_phrases, top_k, subsumption_percent):
    for lang in {row[0] for row in frequent_phrases}:
        counts, scored = {
            phrase: count
            for row_lang, phrase, _, count in frequent_phrases
            if row_lang == lang
        }, []
        for phrase, phrase_count in counts.items():
            words = phrase.split(" ")
            superphrase_counts = (
                count
                for other, count in counts.items()
                if other != phrase and f" {phrase} " in f" {other} "
            )
            if len(words) > 1 and not any(
                100 * count >= subsumption_percent * phrase_count
                for count in superphrase_counts
            ):
                split_counts = [
                    (counts[" ".join(words[:k])], counts[" ".join(words[k:])])
                    for k in range(1, len(words))
                ]
                scores = [
                    1000 * phrase_count * counts[""] // (left * right)
                    for left, right in split_counts
                ]
                scored.append(
                    (
                        phrase,
                        phrase_count,
                        *split_counts[scores.index(min(scores))],
                        counts[""],
                        min(scores),
                    )
                )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[:top_k], start=1)
        )


@pytest.mark.parametrize(
    ("changes", "allowed_passes"),
    [
        ({}, range(2, 6)),
        ({"sample_share": 0.0}, [5]),
        ({"sample_share": 1.0}, [1]),
        ({"max_filter_bytes": 8}, [1]),
    ],
    ids=["lossy sample", "empty sample", "perfect sample", "saturated filter"],
)
def test_counts_are_exact_and_only_missed_candidates_need_extra_passes(
    spark, caplog, changes, allowed_passes
):
    docs = make_df(spark, CORPUS, "lang string, text string").selectExpr(
        "*", "1 AS phrase", "1 AS count", "1 AS bucket"
    )
    with caplog.at_level(logging.INFO, "ledgersieve.llm.collocations"):
        frequent_phrases = find_frequent_phrases(docs, replace(SETTINGS, **changes))
    assert_same_rows(
        frequent_phrases, reference_frequent_phrases(CORPUS, SETTINGS.min_count)
    )
    assert caplog.text.count(f"for a count of {SETTINGS.min_count}:") in allowed_passes


@pytest.mark.parametrize(
    ("top", "percent", "broadcast_limit"), [(2000, 100, "10m"), (7, 60, "-1")]
)
def test_ranking_uses_lowest_scoring_split_and_drops_subsumed_phrases(
    spark, top, percent, broadcast_limit
):
    frequent_phrases = reference_frequent_phrases(CORPUS, SETTINGS.min_count)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        ranked = collect_rows(
            rank_collocations(
                make_df(spark, frequent_phrases, FREQUENT_PHRASES_SCHEMA), top, percent
            )
        )
    assert_same_rows(ranked, reference_ranking(frequent_phrases, top, percent))
    french_phrases = {row[2] for row in ranked if row[0] == "fr" and "ha" not in row[2]}
    assert french_phrases == {"un deux trois quatre cinq", "deux trois quatre cinq six"}


def test_counting_pass_shuffles_once(spark):
    texts = make_df(spark, CORPUS[:3], "lang string, text string").selectExpr(
        "lang", "binary(text) AS text"
    )
    assert (
        get_physical_plan(
            CountingPass([share(spark, PhraseBloomFilter.empty())], 5).count(texts, 4)
        ).count("Exchange")
        == 1
    )


def test_scores_are_exact_beyond_64_bits(spark):
    large_count = 10**15
    counts = [
        (large_count, large_count + 1, large_count - 1, large_count),
        (large_count - 1, large_count, large_count, large_count + 1),
        (100, 100, 101, large_count + 7),
    ]
    scores = make_df(spark, counts, "a bigint, l bigint, r bigint, n bigint").select(
        cohesion_score()
    )
    assert collect_rows(scores) == [
        (1000 * phrase_count * total_words // (left * right),)
        for phrase_count, left, right, total_words in counts
    ]


def test_empty_input(spark):
    assert (
        rank_collocations(find_frequent_phrases(documents(spark, []))).collect() == []
    )


def test_top_collocations_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{data_dir('sf0.01')}/documents.parquet'"
    )
    actual = top_collocations(spark, data_dir("sf0.01"))
    expected = connection.sql(TOP_COLLOCATIONS)
    assert actual.dtypes == [
        (name, "string" if name in ("lang", "phrase") else "bigint")
        for name in expected.columns
    ]
    assert_same_rows(actual, expected.fetchall())
    assert actual.count() > 20
