"""Vocabularies for the ledger's categorical columns. Each value becomes a sender-side and a receiver-side feature.

A dirty column can have unbounded cardinality, so values are counted, indexed and looked up on the executors.
Only the cardinality of each column is returned to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgersieve.operators.ledger import split_endpoints_by_skew
from ledgersieve.operators.ordering import add_sorted_positions
from ledgersieve.operators.skew import (
    ExactHotKeys,
    HotKeys,
    LookupTable,
    partitions_by_size,
)
from ledgersieve.schemas import CATEGORY_DEFAULTS, COLUMN_TYPES
from ledgersieve.sources import files
from ledgersieve.sources.workspace import ScratchSpace, observe_metrics, new_temp_path

CATEGORY_COLUMNS = tuple(CATEGORY_DEFAULTS)

_ENTRY_TYPES = {
    "category": "string",
    "category_value": "string",
    "position": "int",
    "n_transfers": "bigint",
}


@dataclass(frozen=True)
class Vocabulary:
    """``entries`` has each ``category`` and non-null ``category_value`` with its ``position`` and ``n_transfers``.

    Positions are contiguous and zero-based, sorted by category and then by value in code point order. ``sizes``
    maps each category to its cardinality.
    """

    entries: DataFrame
    sizes: Mapping[str, int]

    @classmethod
    def empty(cls, spark: SparkSession) -> Vocabulary:
        return cls(
            spark.range(0).selectExpr(
                *(f"{dtype}(NULL) AS {name}" for name, dtype in _ENTRY_TYPES.items())
            ),
            {},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        sizes = files.read_json(
            spark, files.require_path(spark, f"{path}/sizes.json", "vocabulary")
        )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _ENTRY_TYPES.items())
        return cls(spark.read.schema(schema).parquet(f"{path}/entries"), sizes)

    def save(self, path: str) -> Vocabulary:
        """Write to a new directory and return the saved copy. ``sizes.json`` is written last as a success marker."""
        self.entries.select(*_ENTRY_TYPES).write.parquet(f"{path}/entries")
        files.create_json(
            self.entries.sparkSession, f"{path}/sizes.json", dict(self.sizes)
        )
        return self.load(self.entries.sparkSession, path)

    @property
    def size(self) -> int:
        return sum(self.sizes.values())

    @property
    def spans(self) -> dict[str, range]:
        """The position range of each category's values."""
        return _position_ranges(self.sizes)

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``position`` of each row's ``value_key`` (see :func:`value_key`), or null if out of vocabulary.

        The entries are broadcast if they are small enough. Otherwise the hot keys are salted.
        """
        when_clauses = (
            f"WHEN '{name}' THEN {value_key(name, 'category_value')}"
            for name in CATEGORY_COLUMNS
        )
        key_sql = f"CASE category {' '.join(when_clauses)} END AS value_key"
        lookup = LookupTable(
            self.entries.selectExpr(key_sql, "position"), key="value_key"
        )
        hot_keys = (
            None
            if lookup.is_small
            else ExactHotKeys(self.entries.selectExpr(key_sql, "n_transfers"))
        )
        return lookup.attach(df, hot=hot_keys)


def value_key(column: str, value: str | None = None) -> str:
    """Return SQL for a compact join key that encodes a ledger column and its value. A null value gives a null key."""
    return f"concat('{list(COLUMN_TYPES['transfers']).index(column):x}', {value or column})"


def fit_vocabulary(
    df: DataFrame,
    columns: Sequence[str] = CATEGORY_COLUMNS,
    path: str | None = None,
    min_transfers: int = 1,
    weight: str = "1",
) -> Vocabulary:
    """Index the values of categorical columns and save them to ``path``, by default in the shared directory.

    Values in fewer than ``min_transfers`` transfers are dropped. ``weight`` is a SQL expression for the number of
    transfers each row represents.
    """
    values = df.selectExpr(f"{weight} AS weight", _unpivot_sql(columns)).filter(
        "category_value IS NOT NULL"
    )
    counts = values.groupBy("category", "category_value").agg(
        F.expr("sum(weight) AS n_transfers")
    )
    size_exprs = {name: f"count_if(category = '{name}')" for name in sorted(columns)}
    counts, sizes = observe_metrics(
        counts.filter(F.col("n_transfers") >= min_transfers), **size_exprs
    )
    with ScratchSpace() as scratch:
        counts = scratch.write(counts)
        indexed = add_sorted_positions(
            counts, ["category"], ["category_value"], sum(sizes.get.values()), scratch
        )
        offset_cases = " ".join(
            f"WHEN '{name}' THEN {span.start}"
            for name, span in _position_ranges(sizes.get).items()
        )
        entries = indexed.withColumn(
            "position", F.expr(f"int(position + CASE category {offset_cases} END)")
        )
        return Vocabulary(entries, sizes.get).save(
            path or new_temp_path(df.sparkSession, "vocabulary")
        )


def category_count_rows(
    ledger: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Count transfers per account, side, categorical column and value, in long format.

    Regular accounts are shuffled before unpivoting. Hot accounts are pre-aggregated before the shuffle.
    """

    def count_values(endpoints: DataFrame) -> DataFrame:
        values = endpoints.selectExpr(
            "acct", "side", _unpivot_sql(CATEGORY_COLUMNS)
        ).filter("category_value IS NOT NULL")
        return values.groupBy("acct", "side", "category", "category_value").agg(
            F.expr("count(*) AS n_rows")
        )

    regular_endpoints, hot_endpoints = split_endpoints_by_skew(
        ledger, hot_keys or HotKeys(ledger)
    )
    repartitioned = regular_endpoints.repartition(partitions_by_size(ledger), "acct")
    return count_values(repartitioned).union(
        count_values(hot_endpoints.filter("acct IS NOT NULL"))
    )


def _unpivot_sql(columns: Sequence[str]) -> str:
    """Return SQL that unpivots ``columns`` into ``category`` and ``category_value`` rows."""
    pairs = ", ".join(f"'{name}', {name}" for name in columns)
    return f"stack({len(columns)}, {pairs}) AS (category, category_value)"


def _position_ranges(sizes: Mapping[str, int]) -> dict[str, range]:
    names = sorted(sizes)
    bounds = pairwise(accumulate((sizes[name] for name in names), initial=0))
    return {name: range(start, stop) for name, (start, stop) in zip(names, bounds)}
