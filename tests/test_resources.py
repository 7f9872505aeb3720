"""Tests for the executor memory and disk usage of expensive jobs, using a synthetic ledger."""

import random
import time
from contextlib import contextmanager
from pathlib import Path

import pytest

from ledgersieve.config import RiskSettings
from ledgersieve.operators import skew
from ledgersieve.operators.encoder import propagation
from ledgersieve.operators.profiles import account_features
from ledgersieve.operators.subgraph import node_degrees
from ledgersieve.plans import stages
from ledgersieve.queries import features, features_sql, investigations
from ledgersieve.queries.common import converted_ledger, transfer_graph
from ledgersieve.sources.store import StoredTable
from ledgersieve.sources.tables import Tables
from ledgersieve.sources.workspace import ScratchSpace
from tests import odd_rows
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    collect_rows,
    make_transfer,
    write_tables,
)
from tests.test_physical_plans import get_shuffle_keys


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(3)
    accounts = [None, *["hub"] * 30, *(f"a{i}" for i in range(100))]
    transfers = [
        make_transfer(
            *rng.choices(accounts, k=2),
            float(rng.randrange(3000)),
            day % 120,
            channel_type=rng.choice("abc"),
        )
        for day in range(600)
    ]
    other_tables = {
        "alerts": [("a1", 99)],
        "targets": [("hub",), ("a2",)],
        "csv_lines": odd_rows.CSV_LINES,
    }
    return Tables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("resources"), transfers=transfers, **other_tables
        ),
    )


@pytest.fixture(scope="module")
def graph(tables):
    return transfer_graph(tables)


@pytest.fixture
def known_hub(monkeypatch):
    """Force "hub" to be a hot key, since the test ledger is too small to trigger skew detection."""
    monkeypatch.setattr(skew.HotKeys, "shards", {"hub": 2})


@pytest.fixture
def sized_writes(spark, monkeypatch):
    """Record, for each table write, whether input split size and shuffle partition count were tuned to the data."""
    original_write = StoredTable._write
    tuned_flags = []

    def spy_write(*args):
        tuned_flags.append(
            spark._jconf.filesMaxPartitionBytes() == 1000
            and spark._jconf.numShufflePartitions() > 8
        )
        return original_write(*args)

    monkeypatch.setattr(skew, "TASK_BYTES", 1000)
    monkeypatch.setattr(StoredTable, "_write", spy_write)
    yield tuned_flags
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def assert_matches_sql_with_hubs_isolated(tables, query, sql):
    with executed_plans(tables.spark) as plans:
        assert_matches_sql(query(tables.spark, tables.folder), sql, tables.folder)
    assert any("= hub)" in plan for plan in plans)


@contextmanager
def leaving_no_shuffle_files(spark):
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            path
            for local_dir in block_manager.localDirsString()
            for path in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    yield
    deadline = time.monotonic() + 3
    while (
        leaked_files := list_shuffle_files() - existing_files
    ) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not leaked_files


def test_partial_aggregates_are_not_reshuffled_with_hot_keys(tables, known_hub):
    ledger_df = converted_ledger(tables)
    with ScratchSpace() as scratch:
        features_df, _ = account_features(
            ledger_df, RiskSettings(), keep=scratch.cache, hubs=skew.HotKeys(ledger_df)
        )
        assert get_shuffle_keys(features_df) == []


def test_feature_matrix_preaggregates_only_hot_keys(tables, known_hub):
    assert_matches_sql_with_hubs_isolated(
        tables, features.model_matrix, features_sql.MODEL_MATRIX
    )


def test_block_vectors_are_mapped_to_accounts_without_a_join(spark, graph):
    with propagation.blocked_graph(graph) as blocked, executed_plans(spark) as plans:
        degrees_df = blocked.per_account(
            blocked.blocks, lambda block: block["degrees"], ["degrees"], "degrees"
        )
    assert plans and not any("Join" in plan for plan in plans)
    assert_same_rows(
        degrees_df,
        collect_rows(
            node_degrees(graph).selectExpr(
                "acct", "array(double(out_deg), double(in_deg))"
            )
        ),
    )


def test_ledger_and_graph_stages_tune_partitions_to_data_size(
    tables, warehouse, sized_writes
):
    ledger_df = stages.prepare_stage(
        warehouse, tables.transfers, tables.alerts, tables.ledger_rules
    )
    stages.graph_stage(warehouse, ledger_df, tables.alerts, tables.targets)
    assert sized_writes == [True] * 3


def test_point_in_time_profiles_tune_partitions_to_data_size(
    spark, tables, sized_writes
):
    investigations.point_in_time_profiles(spark, tables.folder)
    assert sized_writes == [True]


def test_category_counts_preaggregate_only_hot_keys(tables, known_hub):
    assert_matches_sql_with_hubs_isolated(
        tables, features.account_category_counts, features_sql.ACCOUNT_CATEGORY_COUNTS
    )


def test_quality_report_tunes_partitions_to_data_size(spark, tables, sized_writes):
    investigations.ledger_quality_report(spark, tables.folder)
    assert sized_writes == [True]


def test_feature_separation_preaggregates_only_hot_keys(spark, odd_tables, known_hub):
    tables = Tables(spark, odd_tables)
    assert_matches_sql_with_hubs_isolated(
        tables, features.feature_separation, features_sql.FEATURE_SEPARATION
    )
