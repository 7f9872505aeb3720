"""Tests for vocabularies, features, vectors and edges when cardinality is too high to collect or store densely."""

import math
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from ledgersieve.config import LedgerSettings, RiskSettings
from ledgersieve.functions import sparse
from ledgersieve.operators import ordering
from ledgersieve.operators.ledger import normalise
from ledgersieve.operators.vocabulary import Vocabulary, fit_vocabulary, value_key
from ledgersieve.plans import stages
from ledgersieve.session import session_settings
from ledgersieve.sources.store import StoredTable, Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_rows,
    stopping,
)

N_VALUES, N_PAYERS, N_PAYEES = 200_000, 1000, 50


def channel_name(index):
    return f"terminal {index}"


def make_ledger(spark, n_channels, n_transfers):
    columns = (
        f"concat('payer', id % {N_PAYERS}) AS from_acct",
        f"concat('payee', id % {N_PAYEES}) AS to_acct",
        f"concat('terminal ', id % {n_channels}) AS channel_type",
        "100D AS txn_amt",
        "1 AS txn_date",
        "'10:00' AS txn_time",
    )
    return normalise(
        spark.range(n_transfers, numPartitions=4).selectExpr(*columns), LedgerSettings()
    )


def count_stored_values(df):
    """Count the values in a DataFrame's underlying Parquet files, regardless of encoding."""
    footers = [pq.read_metadata(Path(urlparse(path).path)) for path in df.inputFiles()]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    return sum(
        row_group.column(i).num_values
        for row_group in row_groups
        for i in range(row_group.num_columns)
    )


@pytest.fixture(scope="module")
def payees(spark):
    return spark.range(N_PAYEES).selectExpr("concat('payee', id) AS acct")


@pytest.fixture(scope="module")
def wide(spark, payees, tmp_path_factory):
    """Return a warehouse with features built from a ledger in which every transfer has a unique channel.

    During the build, each collect to the driver is limited to the maximum number of hot keys
    (the shuffle partition count).
    """
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("wide"))
    ledger_df = make_ledger(spark, N_VALUES, N_VALUES)
    original_collect = type(ledger_df).collect

    def collect_with_size_check(df):
        rows = original_collect(df)
        assert len(rows) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
        return rows

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(ledger_df), "collect", collect_with_size_check)
        for name in ("toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(ledger_df), name, None)
        stages.feature_stage(warehouse, ledger_df, payees, RiskSettings())
    return warehouse


@pytest.fixture(scope="module")
def vocabulary(wide):
    return stages.load_vocabulary(wide.table(stages.ACCOUNT_FEATURES))


def test_vocabulary_indexes_all_values_in_code_point_order(vocabulary):
    values = [("channel_type", channel_name(i), 1) for i in range(N_VALUES)]
    values += [
        ("from_acct_type", "00", N_VALUES),
        ("is_self_txn", "UNK", N_VALUES),
        ("to_acct_type", "00", N_VALUES),
    ]
    expected = [
        (category, value, position, n)
        for position, (category, value, n) in enumerate(sorted(values))
    ]
    assert sorted(collect_rows(vocabulary.entries)) == expected
    assert vocabulary.spans["is_self_txn"] == range(N_VALUES + 1, N_VALUES + 2)


@pytest.mark.parametrize("bucket_rows", [2, 1000])
def test_edge_case_values_get_the_same_positions_for_any_bucket_size(
    spark, monkeypatch, tmp_path, bucket_rows
):
    monkeypatch.setattr(ordering, "SORTED_BUCKET_ROWS", bucket_rows)
    values = [
        "",
        " ",
        "a",
        "A",
        "a ",
        "a_b",
        "é",
        "Ａ",
        "😀",
        "櫃台(2)",
        "'",
        "`",
        "\0",
    ]
    df = make_df(
        spark,
        [(value, None) for value in [*values * 2, None]],
        "channel_type string, is_self_txn string",
    )
    fit_vocabulary(df, df.columns, str(tmp_path / "vocabulary"))
    loaded = Vocabulary.load(spark, str(tmp_path / "vocabulary"))
    assert_same_rows(
        loaded.entries,
        [("channel_type", value, n, 2) for n, value in enumerate(sorted(values))],
    )
    assert loaded.sizes == {"channel_type": len(values), "is_self_txn": 0}


def test_large_vocabulary_is_not_broadcast_and_hot_value_is_spread_across_partitions(
    spark,
):
    channel_expr = "if(id % 3 = 0, 'counter', concat('terminal ', id)) AS channel_type"
    df = spark.range(300_000, numPartitions=16).selectExpr(channel_expr)
    long_df = df.selectExpr(f"{value_key('channel_type')} AS value_key")
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1m",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        encoded_df = fit_vocabulary(df, ["channel_type"]).encode(long_df)
        assert "SortMergeJoin" in get_physical_plan(encoded_df)
        partition_counts_df = encoded_df.groupBy(F.spark_partition_id()).agg(
            F.count("position"), F.count_if(F.col("position") == 0)
        )
        _, encoded_counts, hot_value_counts = zip(*partition_counts_df.collect())
    assert (sum(encoded_counts), sum(hot_value_counts)) == (300_000, 100_000) and max(
        hot_value_counts
    ) <= 50_000


def test_category_counts_align_with_feature_names(wide):
    matrix = stages.load_feature_matrix(wide)
    positions, names = zip(*sorted(collect_rows(matrix.layout.names())))
    assert positions == tuple(range(36 + 2 * (N_VALUES + 3))) and list(names) == sorted(
        names
    )
    for side, account, n_accounts in (
        ("from", "payer7", N_PAYERS),
        ("to", "payee7", N_PAYEES),
    ):
        entries = collect_rows(
            matrix.rows.where(F.col("acct") == account).select(F.inline("features"))
        )
        assert entries == sorted(entries)
        features = {names[position]: value for position, value in entries}
        expected_counts = {
            f"{side}_channel_type_{channel_name(i)}": 1
            for i in range(7, N_VALUES, n_accounts)
        }
        assert {
            name: value for name, value in features.items() if "channel_type" in name
        } == expected_counts
        assert (
            features[f"{side}_is_self_txn_UNK"]
            == features[f"{side}_ch_nuniq"]
            == len(expected_counts)
        )


def test_feature_and_vector_storage_scales_with_nonzero_counts(wide):
    n_nonzero = 2 * N_VALUES
    n_accounts = N_PAYERS + N_PAYEES
    for df in (
        wide.table(stages.ACCOUNT_FEATURES).read(),
        stages.load_feature_matrix(wide).stored().rows,
    ):
        assert (
            2 * n_nonzero < count_stored_values(df) < 2 * (n_nonzero + 48 * n_accounts)
        )


def test_stored_edge_size_is_independent_of_channel_cardinality(
    spark, payees, tmp_path
):
    for n_channels in (3, 2000):
        warehouse = Warehouse(spark, tmp_path / str(n_channels))
        edges_df = stages.graph_stage(
            warehouse, make_ledger(spark, n_channels, 2000), payees, payees
        ).edges
        assert (
            count_stored_values(warehouse.table(stages.GRAPH_EDGES).read()) == 6 * 2000
        )
        onehot_df = edges_df.selectExpr(
            "size(channel_onehot)", "array_position(channel_onehot, 1D)"
        ).distinct()
        assert_same_rows(onehot_df, [(n_channels, i + 1) for i in range(n_channels)])
        assert "array_repeat" not in get_physical_plan(edges_df.select("src", "dst"))


def test_interrupted_overwrite_keeps_features_and_vocabulary_consistent(
    spark, payees, warehouse
):
    stages.feature_stage(warehouse, make_ledger(spark, 2, 10), payees, RiskSettings())
    with stopping(StoredTable, "replace"):
        stages.feature_stage(
            warehouse, make_ledger(spark, 9, 10), payees, RiskSettings()
        )
    counts_df = (
        stages.load_features(warehouse)
        .where("acct = 'payer3'")
        .select("from_category_counts")
    )
    assert collect_rows(counts_df) == [([0, 1, 1, 1, 1],)]


def test_sparse_vector_round_trip_is_lossless(spark):
    dense = [
        [0.0] * 4,
        [0.1 + 0.2, 0.0, 0.0, -1 / 3],
        [0.0, 5e-324, 1.7976931348623157e308, 0.0],
        [math.inf, 1, 2, 3],
    ]
    entries_df = make_df(spark, zip(dense), "dense array<double>").selectExpr(
        f"{sparse.from_dense('dense')} AS entries"
    )
    converted = entries_df.select(
        sparse.to_ml_vector("entries", 4), F.expr(sparse.to_dense("entries", 4))
    ).collect()
    for values, (vector, restored) in zip(dense, converted, strict=True):
        assert isinstance(vector, SparseVector) and len(
            vector.indices
        ) == 4 - values.count(0)
        assert list(vector.toArray()) == restored == values
