"""Exact, sampling-based mining of phrases whose words co-occur far more often than chance (Toivonen, 1996).

Candidate phrases are mined from a sample. One pass over all texts counts them exactly, along with their negative
border: the non-candidates whose longest prefix and suffix are both candidates. A frequent phrase can only have been
missed if it contains a frequent border phrase. Such *failures* are added to the candidates, and expansion passes
count the new border until no failures remain. The sample therefore affects only the cost, never the result.

Texts are lowercased (A-Z only), split into segments at ``.,;:!?`` and line breaks, and tokenised on spaces and tabs.
Phrases lie within a segment, may overlap, and are counted per ``lang``. A null language is treated as ``und`` and a
null text as empty. Duplicate rows are all counted, and other columns are ignored. The result is empty if no phrase
is frequent.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import reduce

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.llm.batches import BATCH_SETTING, share
from ledgersieve.llm.bloom import MAX_FILTER_BYTES
from ledgersieve.llm.phrase_counting import CountingPass, PhraseBloomFilter
from ledgersieve.operators.ordering import top_k_per_group
from ledgersieve.operators.skew import LookupTable
from ledgersieve.session import partitions_for, session_settings, shuffle_partitions
from ledgersieve.sources.workspace import ScratchSpace, observe_metrics

log = logging.getLogger(__name__)

# Tasks pre-aggregate each batch before the shuffle, which bounds working memory at about 50x the batch size in bytes.
_ARROW_BATCH_CONF = {
    BATCH_SETTING: "4m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100000",
}
# Minimum and maximum bytes of text whose counts are aggregated by one task.
_LEAST_TASK_BYTES = 1 << 20
_MOST_TASK_BYTES = 8 << 20


@dataclass(frozen=True)
class PhraseSettings:
    """Phrase mining settings. A phrase of up to ``max_words`` is frequent if it occurs at least ``min_count`` times.

    The other settings only affect the cost. ``sample_share`` is the fraction of documents sampled. A phrase becomes a
    candidate if its sample count reaches ``min_count`` scaled by ``sample_share`` and ``lowering``. Each broadcast is
    capped at ``max_filter_bytes``.
    """

    min_count: int = 100
    max_words: int = 5
    sample_share: float = 0.1
    lowering: float = 0.5
    max_filter_bytes: int = MAX_FILTER_BYTES

    @property
    def sample_min_count(self) -> int:
        return max(2, math.floor(self.min_count * self.sample_share * self.lowering))


def find_frequent_phrases(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Return ``(lang, phrase, n_words, count)`` for every frequent phrase and word.

    The row for the empty phrase (``n_words = 0``) holds the total word count of its language.
    """
    spark = docs.sparkSession
    sanitize_sql = "make_valid_utf8(nvl({}, '{}'))".format
    texts_df = docs.selectExpr(
        f"{sanitize_sql('lang', 'und')} AS lang",
        f"binary({sanitize_sql('text', '')}) AS text",
    )
    with ScratchSpace() as scratch, session_settings(spark, _ARROW_BATCH_CONF):
        sample_df, metrics = observe_metrics(
            texts_df.sample(settings.sample_share, seed=0),
            n_bytes="sum(octet_length(text))",
        )
        sample_df, n_bytes = scratch.write(sample_df), metrics.get["n_bytes"]
        sample_miner = _FrequentPhraseMiner(
            share(spark, PhraseBloomFilter.empty()),
            settings.sample_min_count,
            settings,
            scratch,
        )
        sample_miner.close(sample_df, n_bytes)
        candidate_filter = PhraseBloomFilter.of(
            sample_miner.frequent, sample_miner.n_frequent, settings.max_filter_bytes
        )
        scratch.release(sample_df)

        corpus_miner = _FrequentPhraseMiner(
            share(spark, candidate_filter), settings.min_count, settings, scratch
        )
        corpus_miner.count(
            texts_df, math.ceil(n_bytes / settings.sample_share) if n_bytes else None
        )
        if not corpus_miner.is_closed:
            corpus_miner.close(*corpus_miner.unfinished_pieces(texts_df))
        n_words_sql = "if(phrase = '', 0, size(split(phrase, ' '))) AS n_words"
        return scratch.result(
            corpus_miner.frequent.selectExpr(
                "lang", "phrase", n_words_sql, "count"
            ).hint("rebalance")
        )


def rank_collocations(
    frequent_df: DataFrame, top_k: int = 2000, subsumption_percent: int = 100
) -> DataFrame:
    """Return the top multi-word phrases per language as ``(lang, rank, phrase, a, l, r, n, score)``.

    A phrase that occurs ``a`` times among ``n`` words is split into a prefix and suffix that occur ``l`` and ``r``
    times. Its score is the minimum over all split points, taking the earliest on ties. It is excluded if a longer
    frequent phrase contains it and occurs at least ``subsumption_percent`` percent as often. Ranking ties are broken
    by ``a`` and then by the phrase's byte order.
    """
    candidates_df = frequent_df.filter("n_words > 1").withColumnRenamed("count", "a")
    # A phrase is at least as frequent as any phrase containing it, so checking one-word extensions is sufficient.
    subphrases_df = candidates_df.withColumn(
        "phrase",
        F.expr(
            f"explode(array({_subphrase_sql('n_words - 1')}, {_subphrase_sql('1 - n_words')}))"
        ),
    )
    extension_counts_df = subphrases_df.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    unsubsumed_df = candidates_df.join(
        extension_counts_df, ["lang", "phrase"], "left"
    ).filter(f"100 * nvl(longer, -1) < {subsumption_percent} * a")

    join_key_sql = "concat({}, '.', lang) AS {}".format
    splits_df = unsubsumed_df.selectExpr(
        "*", "explode(sequence(1, n_words - 1)) AS cut"
    ).selectExpr(
        "lang",
        "phrase",
        "a",
        "cut",
        join_key_sql(_subphrase_sql("cut"), "first"),
        join_key_sql(_subphrase_sql("cut - n_words"), "rest"),
        join_key_sql("''", "none"),
    )
    with ScratchSpace() as scratch:
        count_lookup = LookupTable(
            frequent_df.selectExpr(join_key_sql("phrase", "part"), "count"), key="part"
        )
        splits_df = count_lookup.attach_each(
            scratch.write(splits_df), {"first": "l_", "rest": "r_", "none": "n_"}
        )
        splits_df = splits_df.withColumnsRenamed(
            {f"{name}_count": name for name in "lrn"}
        ).withColumn("score", cohesion_score())
        min_scores_df = splits_df.groupBy("lang", "phrase", "a").agg(
            F.expr("min((score, cut, l, r, n)) AS weakest")
        )
        sort_order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
        ranked_df = top_k_per_group(
            min_scores_df.select("lang", "phrase", "a", "weakest.*"),
            ["lang"],
            sort_order,
            top_k,
            "rank",
        )
        return scratch.result(
            ranked_df.selectExpr(
                "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
            )
        )


def cohesion_score() -> Column:
    """Return the scaled observed-to-expected ratio ``floor(1000 a n / (l r))``. Decimals keep the products exact."""
    return F.expr("1000 * a::decimal(19, 0) * n div (l::decimal(19, 0) * r)")


class _FrequentPhraseMiner:
    """Runs counting passes over a corpus. The first counts the candidates and their border; failures extend both."""

    def __init__(
        self,
        candidate_filter: Broadcast[PhraseBloomFilter],
        min_count: int,
        settings: PhraseSettings,
        scratch: ScratchSpace,
    ):
        self._min_count = min_count
        self._settings = settings
        self._scratch = scratch
        self._next_pass = CountingPass([candidate_filter], settings.max_words)
        self._found: list[DataFrame] = []
        self.n_frequent = 0
        self.is_closed = False

    @property
    def frequent(self) -> DataFrame:
        return reduce(DataFrame.union, self._found)

    def count(self, texts_df: DataFrame, n_bytes: int | None) -> None:
        """Run the next pass over about ``n_bytes`` of text and add its border failures to the candidates."""
        spark = texts_df.sparkSession
        settings = self._settings
        n_partitions = n_bytes is not None and partitions_for(
            spark, n_bytes, _LEAST_TASK_BYTES, _MOST_TASK_BYTES
        )
        counts_df = self._next_pass.count(
            texts_df, n_partitions or shuffle_partitions(spark)
        )
        is_failure = F.col("on_border") & (
            F.size(F.split("phrase", " ")) < settings.max_words
        )
        frequent_df = counts_df.filter(F.col("count") >= self._min_count).withColumn(
            "failed", is_failure
        )
        frequent_df, metrics = observe_metrics(
            frequent_df, n_frequent="count(*)", n_failed="count_if(failed)"
        )
        self._found.append(self._scratch.write(frequent_df))
        self.n_frequent, n_failed = (
            self.n_frequent + metrics.get["n_frequent"],
            metrics.get["n_failed"],
        )
        log.info(
            "pass %d for a count of %d: %d border failures",
            len(self._found),
            self._min_count,
            n_failed,
        )
        self.is_closed = not n_failed
        if n_failed:
            failure_filter = PhraseBloomFilter.of(
                self._found[-1].filter("failed"), n_failed, settings.max_filter_bytes
            )
            self._next_pass = CountingPass(
                [*self._next_pass.filters, share(spark, failure_filter)],
                settings.max_words,
            )

    def close(self, texts_df: DataFrame, n_bytes: int) -> None:
        while not self.is_closed:
            self.count(texts_df, n_bytes)

    def unfinished_pieces(self, texts_df: DataFrame) -> tuple[DataFrame, int]:
        """Materialise the text segments relevant to the next pass and return them with their size in bytes.

        Later passes can reuse them: any uncounted frequent phrase contains a phrase that the next pass counts, so
        none of its occurrences are lost.
        """
        segments_df, metrics = observe_metrics(
            self._next_pass.relevant_pieces(texts_df), n_bytes="sum(octet_length(text))"
        )
        return self._scratch.write(segments_df), metrics.get["n_bytes"]


def _subphrase_sql(n_words: str) -> str:
    """Return SQL for the first ``n_words`` words of a phrase, or the last ones if ``n_words`` is negative."""
    return f"substring_index(phrase, ' ', {n_words})"
