"""Feature vector assembly, with a single feature order shared by training and scoring.

Vectors stay sparse from the feature table to the model, so the cost per account depends on its non-zero values,
even when a dirty category column makes the matrix very wide. Dense arrays are only built on request, for output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgersieve.functions import sparse
from ledgersieve.operators.skew import HotKeys, LookupTable, bounded_task_settings
from ledgersieve.operators.vocabulary import Vocabulary
from ledgersieve.schemas import SIDES
from ledgersieve.sources.workspace import snapshot

_PASSTHROUGH_COLUMNS = ("acct", "label")


@dataclass(frozen=True)
class FeatureLayout:
    """Mapping of features to vector positions, whose size is independent of the vocabulary size.

    Each item in ``parts`` is a feature name, or a ``<side>_<category>_`` prefix representing the counts of all values
    of that category. Those count features share the prefix, so they stay contiguous when features are sorted by name.
    """

    parts: tuple[str, ...]
    vocabulary: Vocabulary

    def __post_init__(self) -> None:
        if missing_prefixes := sorted(
            _category_prefix_sizes(self.vocabulary).keys() - set(self.parts)
        ):
            raise ValueError(
                f"the feature order has no place for the counts of {', '.join(missing_prefixes)}"
            )

    @classmethod
    def by_name(cls, features: DataFrame, vocabulary: Vocabulary) -> FeatureLayout:
        """Build a layout of the numeric columns and category counts from ``account_features``, in code point order."""
        fields = [
            field for field in features.schema if field.name not in _PASSTHROUGH_COLUMNS
        ]
        numeric_cols = [
            field.name for field in fields if isinstance(field.dataType, NumericType)
        ]
        return cls(
            tuple(sorted([*numeric_cols, *_category_prefix_sizes(vocabulary)])),
            vocabulary,
        )

    @property
    def width(self) -> int:
        return sum(self._widths)

    @property
    def columns(self) -> dict[str, int]:
        """The vector position of each feature, excluding category counts."""
        prefix_sizes = _category_prefix_sizes(self.vocabulary)
        return {
            part: start
            for part, start in self._starts.items()
            if part not in prefix_sizes
        }

    def followed_by(self, names: Sequence[str]) -> FeatureLayout:
        return replace(self, parts=(*self.parts, *names))

    def count_position(self, side: str, position_sql: str) -> str:
        """Return SQL that maps a vocabulary position to the vector position of its count for ``side``."""
        when_clauses = (
            f"WHEN {position_sql} < {span.stop} THEN {self._starts[f'{side}_{category}_'] - span.start}"
            for category, span in self.vocabulary.spans.items()
        )
        return f"{position_sql} + CASE {' '.join(when_clauses)} END"

    def names(self) -> DataFrame:
        """Return a ``(position, feature)`` row for every feature."""
        entries = self.vocabulary.entries
        column_positions = self.columns
        data = {
            "position": pa.array(column_positions.values(), pa.int32()),
            "feature": pa.array(list(column_positions), pa.string()),
        }
        feature_names = entries.sparkSession.createDataFrame(pa.table(data))
        for side in self.counted_sides:
            name_sql = f"concat('{side}_', category, '_', category_value)"
            feature_names = feature_names.union(
                entries.selectExpr(self.count_position(side, "position"), name_sql)
            )
        return feature_names

    @property
    def counted_sides(self) -> Sequence[str]:
        return SIDES if self.vocabulary.size else ()

    @cached_property
    def _widths(self) -> list[int]:
        prefix_sizes = _category_prefix_sizes(self.vocabulary)
        return [prefix_sizes.get(part, 1) for part in self.parts]

    @cached_property
    def _starts(self) -> dict[str, int]:
        return dict(zip(self.parts, accumulate(self._widths, initial=0)))


@dataclass(frozen=True)
class FeatureMatrix:
    """One sparse ``features`` vector per account in ``rows``, with positions defined by ``layout``."""

    rows: DataFrame
    layout: FeatureLayout
    is_stored: bool = False

    @classmethod
    def from_dense(cls, df: DataFrame, names: Sequence[str]) -> FeatureMatrix:
        """Build a matrix from externally computed dense ``features`` arrays, ordered as in ``names``."""
        layout = FeatureLayout(tuple(names), Vocabulary.empty(df.sparkSession))
        return cls(
            df.withColumn("features", F.expr(sparse.from_dense("features"))), layout
        )

    def dense(self) -> DataFrame:
        """Return the rows with ``features`` converted to dense arrays."""
        return self.rows.withColumn(
            "features", F.expr(sparse.to_dense("features", self.layout.width))
        )

    def stored(self) -> FeatureMatrix:
        """Return the matrix with its rows materialised for repeated reads. No-op if already materialised."""
        return (
            self
            if self.is_stored
            else replace(self, rows=snapshot(self.rows), is_stored=True)
        )


def embedding_names(width: int) -> list[str]:
    """Return a feature name for each embedding dimension."""
    return [f"gnn_feat_{position}" for position in range(width)]


def coalesce_to_zeros(column: str, width: int) -> str:
    """Return SQL that replaces a null array with an array of zeros."""
    return f"coalesce({column}, array_repeat(0D, {width}))"


def build_feature_matrix(features: DataFrame, vocabulary: Vocabulary) -> FeatureMatrix:
    """Assemble the output of ``account_features`` into vectors with features sorted by name."""
    return assemble_features(features, FeatureLayout.by_name(features, vocabulary))


def assemble_features(features: DataFrame, layout: FeatureLayout) -> FeatureMatrix:
    """Assemble vectors in a given layout, such as a saved model's, keeping ``acct`` and ``label`` if present.

    The category counts must have been computed with the layout's vocabulary.
    """
    if missing_cols := sorted(layout.columns.keys() - set(features.columns)):
        raise ValueError(
            f"the ledger does not provide these features: {', '.join(missing_cols)}"
        )
    column_entries = (
        sparse.entry(position, f"double(`{name}`)")
        for name, position in layout.columns.items()
    )
    array_exprs = [sparse.filter_nonzero(f"array({', '.join(column_entries)})")]
    for side in layout.counted_sides:
        reindexed_entry = sparse.entry(
            layout.count_position(side, "entry.position"), "double(entry.value)"
        )
        array_exprs.append(
            f"transform({side}_category_counts, entry -> {reindexed_entry})"
        )
    passthrough_cols = [
        name for name in _PASSTHROUGH_COLUMNS if name in features.columns
    ]
    return FeatureMatrix(
        features.selectExpr(
            *passthrough_cols,
            f"sort_array(concat({', '.join(array_exprs)})) AS features",
        ),
        layout,
    )


def attach_embeddings(
    accounts: DataFrame, embeddings: DataFrame, width: int
) -> DataFrame:
    """Add ``in_graph`` and ``embedding``, which is all zeros for accounts not in the graph."""
    embeddings = embeddings.select("acct", "embedding")
    is_key_only = accounts.dtypes == embeddings.dtypes[:1]
    joined = (
        _left_join_embeddings(accounts, embeddings)
        if is_key_only
        else accounts.join(embeddings, "acct", "left")
    )
    return joined.selectExpr(
        *accounts.columns,
        "embedding IS NOT NULL AS in_graph",
        f"{coalesce_to_zeros('embedding', width)} AS embedding",
    )


def _left_join_embeddings(accounts: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Left join embeddings onto an ``acct``-only DataFrame, shuffling the join keys but not the much wider vectors.

    Nearly every embedding matches exactly one account row, so only unmatched or duplicate keys need a lookup.
    """
    embeddings = embeddings.filter("acct IS NOT NULL")
    grouped_keys = (
        accounts.withColumn("listed", F.lit(True))
        .union(embeddings.selectExpr("acct", "false"))
        .groupBy("acct")
    )
    key_counts = grouped_keys.agg(
        F.expr("int(count_if(listed)) AS copies"),
        F.expr("bool_or(NOT listed) AS embedded"),
    )
    with bounded_task_settings(accounts):
        mismatched_keys = snapshot(key_counts.filter("copies <> 1 OR NOT embedded"))
    embeddings_with_counts = LookupTable(
        mismatched_keys.filter("embedded"), selective=True
    ).attach(embeddings)
    combined = embeddings_with_counts.unionByName(
        mismatched_keys.filter("NOT embedded"), allowMissingColumns=True
    )
    return combined.selectExpr(
        "acct", "explode(array_repeat(embedding, coalesce(copies, 1))) AS embedding"
    )


def append_embedding_features(
    matrix: FeatureMatrix, embeddings: DataFrame, width: int
) -> FeatureMatrix:
    """Append each account's embedding to its feature vector, and add ``in_graph``."""
    extended_features = F.expr(
        f"concat(features, {sparse.from_dense('embedding', start=matrix.layout.width)})"
    )
    rows = (
        attach_embeddings(matrix.rows, embeddings, width)
        .withColumn("features", extended_features)
        .drop("embedding")
    )
    return FeatureMatrix(rows, matrix.layout.followed_by(embedding_names(width)))


def build_scoring_matrix(targets: DataFrame, matrix: FeatureMatrix) -> FeatureMatrix:
    """Add ``has_history`` and ``features`` to every target row; accounts without history get a zero vector."""
    target_lookup = LookupTable(targets.select("acct").distinct(), selective=True)
    # Both sides are unique by account, so take hot keys from the targets to avoid computing the matrix just to sample it.
    target_features = target_lookup.attach(
        matrix.rows.select("acct", "features"),
        how="left_semi",
        hot=HotKeys(target_lookup.table, ["acct"]),
    )
    feature_exprs = (
        "features IS NOT NULL AS has_history",
        "coalesce(features, array()) AS features",
    )
    rows = (
        LookupTable(target_features)
        .attach(targets)
        .selectExpr(*targets.drop("label").columns, *feature_exprs)
    )
    return FeatureMatrix(rows, matrix.layout)


def feature_coverage(matrix: FeatureMatrix, tolerance: float = 1e-6) -> DataFrame:
    """Count all and alerted accounts whose absolute value exceeds ``tolerance``, per ``position`` and ``feature``.

    Features with very low coverage give the model no useful signal but add cost to every training pass.
    """
    entries = matrix.rows.selectExpr("label", "inline(features)").filter(
        F.abs("value") > tolerance
    )
    counts = entries.groupBy("position").agg(
        F.expr("count(*) AS n_accounts"), F.expr("sum(label) AS n_alerted")
    )
    return (
        matrix.layout.names()
        .join(counts, "position", "left")
        .fillna(0, ["n_accounts", "n_alerted"])
    )


def _category_prefix_sizes(vocabulary: Vocabulary) -> dict[str, int]:
    return {
        f"{side}_{category}_": size
        for side in SIDES
        for category, size in vocabulary.sizes.items()
    }
