"""Remove exact and near-duplicate lines across a corpus using MinHash (Broder, 1997). Runs entirely in the JVM."""

from __future__ import annotations

import random
from contextlib import AbstractContextManager
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgersieve.llm.bloom import BlockedBloomFilter
from ledgersieve.llm.expressions import (
    WHITESPACE,
    bind,
    count_at_most,
    intersection_size,
    unique_column_name,
)
from ledgersieve.llm.identity import document_key, join_distinct_documents
from ledgersieve.llm.linking import (
    Candidates,
    BucketRefiner,
    PairVerifier,
    with_group_aggregates,
)
from ledgersieve.llm.repeats import find_duplicate_hashes
from ledgersieve.llm.union_find import replace_with_roots
from ledgersieve.session import session_settings, shuffle_partitions
from ledgersieve.sources.workspace import ScratchSpace

_POSITION_COLUMNS = ("id", "text_hash", "line_no")
_DIGEST_COLUMNS = ("digest", "digest_2")
_PARITY_WORDS = 16
# Shuffling a shingle twice (to count it, then to rank it) costs about as much as this many pairwise line comparisons.
_COMPARISONS_PER_SHINGLE = 4
# Computing signatures updates a group for every character, so enlarge the aggregate's fast hash map.
# The output consists of hashes, which gain nothing from Parquet dictionary encoding.
_HIGH_CARDINALITY_AGG_CONF = {
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19",
    "spark.sql.codegen.aggregate.map.twolevel.partialOnly": "false",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class LineDedupSettings:
    """Two lines match if they share an LSH band and the Jaccard similarity of their character shingles is at least ``threshold``.

    Shingles are hash-partitioned into ``parts``, and each part into ``band_rows`` bins. A band takes one minimum from
    every bin of a part. Each part has ``bands_per_part`` bands, so a shingle is permuted only that many times
    (Li, Owen and Zhang, 2012). With the defaults, a pair with similarity 0.8 shares a band with probability 0.998, and
    a pair at 0.9 is missed with probability 3e-6. Characters are UTF-16 code units, so an emoji counts as two.
    """

    threshold: float = 0.8
    shingle_chars: int = 10
    parts: int = 6
    bands_per_part: int = 2
    band_rows: int = 4


def deduplicate_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Keep only the first line of each connected component of matches in ``text``; add ``n_lines`` and ``n_removed``.

    Lines are ordered by ``doc_id`` (nulls last), then by position. They are split on ``\\n`` and compared with
    surrounding whitespace stripped; a line shorter than a shingle only matches exact duplicates. Blank lines are
    neither counted nor removed, and null text stays null. Rows with the same id and text are returned once.
    """
    with ScratchSpace() as scratch:
        texts = docs.select(document_key().alias("key"), "text").select("key.*", "text")
        with session_settings(docs.sparkSession, _HIGH_CARDINALITY_AGG_CONF):
            with _limit_partition_size(docs.sparkSession):
                signatures, n_lines = scratch.write_counting(
                    _compute_signatures(
                        _get_first_occurrences(_explode_lines(texts)), settings
                    )
                )
        band_cols = signatures.drop("node", *_POSITION_COLUMNS).columns
        duplicate_hashes = find_duplicate_hashes(
            signatures.select(*band_cols), n_lines, scratch
        )
        postings = signatures.select(
            F.stack(F.lit(len(band_cols)), *band_cols).alias("bucket"),
            "node",
            F.lit(True).alias("leads"),
        )
        candidates = Candidates(
            postings.dropna(subset="bucket"), scratch, duplicate_hashes
        )
        nodes, n_nodes = scratch.write_counting(candidates.nodes)
        prefiltered = BlockedBloomFilter(nodes, F.col("node"), n_nodes).possible_hits(
            signatures, F.col("node")
        )
        candidate_lines = scratch.write(
            prefiltered.join(nodes, "node").select(
                "node", *_POSITION_COLUMNS, F.array(*band_cols).alias("bands")
            )
        )

        verifier = _build_verifier(texts, candidate_lines, n_nodes, settings, scratch)
        forest = candidates.forest(verifier, _build_prefix_filter(settings, scratch))
        members = replace_with_roots(
            candidate_lines.select(
                F.col("node"), F.struct(*_POSITION_COLUMNS).alias("position")
            ),
            forest,
            "node",
        )
        duplicates = with_group_aggregates(
            members, "node", F.min("position").alias("first")
        ).filter("position > first")
        keep_flags = signatures.selectExpr(*_POSITION_COLUMNS, "true AS stays").union(
            duplicates.selectExpr("position.*", "false")
        )
        line_numbers_sql = "array_except(collect_list(if(stays, line_no, NULL)), collect_list(if(stays, NULL, line_no)))"
        # Repartition first: a document's lines are spread across partitions, so partial aggregation would only
        # build single-element lists.
        by_document = keep_flags.repartition("id", "text_hash").groupBy(
            "id", "text_hash"
        )
        retained_lines = scratch.result(
            by_document.agg(F.expr(f"{line_numbers_sql} AS numbers"))
        )
    return _rebuild_documents(docs, retained_lines)


def _limit_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Shrink shuffle partitions so each task's lines fit in the aggregate's fast hash map, which is one memory page."""
    settings = {
        "spark.sql.shuffle.partitions": str(3 * shuffle_partitions(spark)),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    }
    return session_settings(spark, settings)


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        "id",
        "text_hash",
        F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"),
    )
    return lines.withColumn("line", _strip_whitespace(F.col("line"))).filter(
        "line <> ''"
    )


def _get_first_occurrences(lines: DataFrame) -> DataFrame:
    """Keep the first occurrence of each line. Each task shuffles only its own first copy, so common lines cause no skew."""
    hashed = lines.selectExpr(
        "*", "xxhash64(line) AS digest", "xxhash64(1, line) AS digest_2"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_DIGEST_COLUMNS).orderBy(*_POSITION_COLUMNS)
    )
    return hashed.withColumn("place", row_number).filter("place = 1").drop("place")


def _compute_signatures(lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Give each distinct line a node id and one column per band. The input is partitioned by digest, so no shuffle is needed."""
    key_cols = (*_DIGEST_COLUMNS, *_POSITION_COLUMNS)
    shingles = (
        lines.select(*key_cols, _to_code_units(F.col("line")).alias("units"))
        .select(
            "*",
            F.explode_outer(_shingle_starts(F.col("units"), settings)).alias("start"),
        )
        .select(
            *key_cols,
            _shingle_hash(F.col("units"), F.col("start"), settings).alias("hash"),
        )
        .selectExpr(
            *key_cols,
            f"(hash & 65535) * {settings.parts} >> 16 AS part",
            f"(hash >> 16 & 65535) * {settings.band_rows} >> 16 AS band_row",
            "hash >>> 33 AS value",
        )
    )
    # Multiplying by an odd number permutes the 32-bit integers.
    rng = random.Random(0)
    format_minhash = (
        "min(value * {}L & 4294967295L) FILTER (WHERE band_row = {})".format
    )
    minhash_exprs = [
        [
            format_minhash(rng.getrandbits(32) | 1, row)
            for row in range(settings.band_rows)
        ]
        for _ in range(settings.bands_per_part)
    ]
    bands = (
        F.expr(f"xxhash64({', '.join(row_exprs)}) AS band_{band}")
        for band, row_exprs in enumerate(minhash_exprs)
    )
    by_part = shingles.groupBy(*key_cols, "part").agg(*bands)
    band_cols = [
        F.max(F.when(F.col("part") == part, F.col(f"band_{band}"))).alias(
            f"band_{part}_{band}"
        )
        for part in range(settings.parts)
        for band in range(settings.bands_per_part)
    ]
    signatures = by_part.groupBy(*key_cols).agg(*band_cols)
    return signatures.select(F.monotonically_increasing_id().alias("node"), "*").drop(
        *_DIGEST_COLUMNS
    )


def _build_verifier(
    texts: DataFrame,
    candidate_lines: DataFrame,
    n_candidates: int,
    settings: LineDedupSettings,
    scratch: ScratchSpace,
) -> PairVerifier:
    """Build a Jaccard verifier, fetching text only for lines that share a band. Shingles are computed after the last shuffle."""
    doc_hash = F.col("text_hash")
    position_hash = F.xxhash64(*_POSITION_COLUMNS)
    threshold = Fraction(str(settings.threshold))
    lines = _explode_lines(
        BlockedBloomFilter(candidate_lines, doc_hash, n_candidates).possible_hits(
            texts, doc_hash
        )
    )
    candidate_texts = (
        BlockedBloomFilter(candidate_lines, position_hash, n_candidates)
        .possible_hits(lines, position_hash)
        .join(candidate_lines, list(_POSITION_COLUMNS))
    )

    def compute_shingles(line: Column) -> Column:
        hashes = _shingle_hashes(line.line, settings)
        return F.struct(
            line.bands.alias("bands"),
            hashes.alias("shingles"),
            F.expr("NULL::array<bigint> AS parity"),
        )

    def deduplicate_shingles(line: Column) -> Column:
        return line.withField("shingles", F.array_distinct(line.shingles))

    def sort_shingles(line: Column) -> Column:
        return line.withField("shingles", F.sort_array(line.shingles))

    def add_parity(line: Column) -> Column:
        return line.withField("parity", bind(line.shingles, _parity_bits))

    def is_similar(a: Column, b: Column) -> Column:
        def meets_threshold(n_different: Column) -> Column:
            margin = threshold.denominator - threshold.numerator
            return (
                n_different * (threshold.denominator + threshold.numerator)
                <= total_size * margin
            )

        total_size = F.size(a.shingles).cast("bigint") + F.size(b.shingles)
        # Use a loop because an unrolled sum would make the generated method too long for the JVM to compile.
        bit_diffs = F.zip_with(
            a.parity, b.parity, lambda left, right: F.bit_count(left.bitwiseXOR(right))
        )
        min_different = F.aggregate(
            bit_diffs, F.lit(0), lambda acc, n_bits: acc + n_bits
        )
        passes_length = meets_threshold(
            F.abs(F.size(a.shingles).cast("bigint") - F.size(b.shingles))
        )
        passes_parity = meets_threshold(
            F.coalesce(min_different, F.lit(0)).cast("bigint")
        )
        passes_filters = (
            passes_length & F.arrays_overlap(a.bands, b.bands) & passes_parity
        )
        return F.when(
            passes_filters,
            meets_threshold(total_size - 2 * intersection_size(a.shingles, b.shingles)),
        )

    payloads = scratch.write(
        candidate_texts.selectExpr("node", "struct(bands, line) AS payload")
    )
    return PairVerifier(
        payloads,
        is_similar,
        unpacking=(compute_shingles, deduplicate_shingles),
        indexing=(sort_shingles, add_parity),
    )


def _build_prefix_filter(
    settings: LineDedupSettings, scratch: ScratchSpace
) -> BucketRefiner:
    """Build a refiner that re-buckets lines by their rarest shingles.

    This separates templated lines, which share bands but differ too much to match. With shingles sorted rarest first,
    the whole overlap of two matching lines lies at or after their first common shingle. For threshold t, that overlap
    is at least t of either line and 2t / (1 + t) of the shorter one, which gives the indexing prefix (``leads``).
    """
    numerator, denominator = Fraction(str(settings.threshold)).as_integer_ratio()

    def build_postings(lines: DataFrame) -> DataFrame:
        distinct_hashes = F.array_distinct(
            _shingle_hashes(F.col("payload.line"), settings)
        )
        shingles = scratch.write(
            lines.select("node", F.explode_outer(distinct_hashes).alias("bucket"))
        )
        ranked = with_group_aggregates(
            shingles, "bucket", F.expr("count(*) AS n_lines")
        ).selectExpr(
            "*",
            "count(*) OVER (PARTITION BY node) AS size",
            "count(*) OVER (PARTITION BY node ORDER BY n_lines DESC, bucket) AS to_come",
        )
        prefix_shingles = ranked.filter(
            f"n_lines > 1 AND to_come * {denominator} >= size * {numerator}"
        )
        in_indexing_prefix = (
            f"to_come * {denominator + numerator} >= size * {2 * numerator} AS leads"
        )
        postings = scratch.write(
            prefix_shingles.selectExpr("bucket", "node", in_indexing_prefix)
        )
        scratch.release(shingles)
        return postings

    return BucketRefiner(
        build_postings,
        lambda payload: F.length(payload.line).cast("bigint")
        * _COMPARISONS_PER_SHINGLE,
    )


def _parity_bits(hashes: Column) -> Column:
    """Build a parity bitmap from sorted hashes.

    Each hash flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of the sets'
    symmetric difference.
    """

    def compute_word(bounds: Column, index: Column) -> Column:
        word_hashes = F.slice(
            hashes, bounds[index] + 1, bounds[index + 1] - bounds[index]
        )
        one = F.lit(1).cast("bigint")
        return F.aggregate(
            word_hashes,
            one,
            lambda bits, x: bits.bitwiseXOR(
                F.call_function("shiftleft", one, F.hash(x))
            ),
        )

    range_maxima = F.array(
        *(
            F.lit(2**64 // _PARITY_WORDS * n - 2**63 - 1)
            for n in range(1, _PARITY_WORDS + 1)
        )
    )
    offsets = F.concat(
        F.array(F.lit(0)),
        F.transform(range_maxima, lambda range_max: count_at_most(hashes, range_max)),
    )
    return bind(
        offsets,
        lambda bounds: F.transform(
            range_maxima, lambda _, index: compute_word(bounds, index)
        ),
    )


def _rebuild_documents(docs: DataFrame, retained_lines: DataFrame) -> DataFrame:
    numbers_col = unique_column_name(docs, "numbers")
    result_col = unique_column_name(docs, "result")
    retained_indices = F.coalesce(numbers_col, F.array().cast("array<int>"))

    def rebuild(lines: Column) -> Column:
        def join_lines(blank_indices: Column) -> Column:
            text = F.array_join(
                F.transform(
                    F.sort_array(F.concat(retained_indices, blank_indices)),
                    lambda i: lines[i],
                ),
                "\n",
            )
            return F.struct(
                text.alias("text"),
                F.coalesce(F.array_size(lines) - F.size(blank_indices), F.lit(0)).alias(
                    "n"
                ),
            )

        return bind(
            F.array_compact(
                F.transform(
                    lines, lambda line, i: F.when(_strip_whitespace(line) == "", i)
                )
            ),
            join_lines,
        )

    joined = join_distinct_documents(
        docs, retained_lines.withColumnRenamed("numbers", numbers_col), "left"
    )
    rebuilt = joined.withColumn(result_col, bind(F.split("text", "\n"), rebuild))
    result = F.col(result_col)
    columns = {
        "text": result.text,
        "n_lines": result.n.cast("bigint"),
        "n_removed": (result.n - F.size(retained_indices)).cast("bigint"),
    }
    return rebuilt.withColumns(columns).drop(numbers_col, result_col)


def _strip_whitespace(line: Column) -> Column:
    """Strip surrounding whitespace. Trimming decodes the whole line, so it is skipped unless an end could be whitespace."""
    may_need_trim = (line < "!") | (
        F.substring(line.cast("binary"), -1, 1) <= F.lit(b" ")
    )
    return F.when(may_need_trim, F.btrim(line, F.lit(WHITESPACE))).otherwise(line)


def _to_code_units(line: Column) -> Column:
    """Encode as UTF-16 (two bytes per code unit) so that a shingle can be sliced in constant time at any line length."""
    return F.encode(line, "UTF-16LE")


def _shingle_hashes(line: Column, settings: LineDedupSettings) -> Column:
    def hash_shingles(code_units: Column) -> Column:
        return F.transform(
            _shingle_starts(code_units, settings),
            lambda start: _shingle_hash(code_units, start, settings),
        )

    return bind(_to_code_units(line), hash_shingles)


def _shingle_starts(code_units: Column, settings: LineDedupSettings) -> Column:
    return F.sequence(
        F.lit(1),
        F.greatest(F.length(code_units) - 2 * settings.shingle_chars + 1, F.lit(1)),
        F.lit(2),
    )


def _shingle_hash(
    code_units: Column, start: Column, settings: LineDedupSettings
) -> Column:
    return F.xxhash64(F.substring(code_units, start, F.lit(2 * settings.shingle_chars)))
