"""Tests for stored tables and the shared checkpoint directory."""

import csv
import datetime
import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ledgersieve.sources import store
from ledgersieve.sources.workspace import new_temp_path, get_checkpoint_dir
from tests.support import assert_same_rows, make_df

SCHEMA = "acct string, label int"
DAY = datetime.date(2025, 5, 2)


def make_failing_df(spark):
    return spark.range(4, numPartitions=4).selectExpr(
        "if(id = 3, raise_error('stopped'), 'x') AS acct", "1 AS label"
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(make_df(spark, [("a", 0)], SCHEMA), source="first")
    with pytest.raises(PySparkException):
        table.replace(make_failing_df(spark), source="second")
    reopened = warehouse.table("t")
    assert (reopened.version, reopened.notes) == (1, {"source": "first"})
    assert_same_rows(reopened.read(), [("a", 0)])


def test_overwriting_table_from_itself_preserves_reader_snapshots(spark, warehouse):
    table = (
        warehouse.table("t")
        .append(make_df(spark, [("a", 0)], SCHEMA))
        .append(make_df(spark, [("b", 1)], SCHEMA))
    )
    snapshot_df = table.read()
    assert_same_rows(table.replace(snapshot_df.filter("label = 1")).read(), [("b", 1)])
    assert_same_rows(snapshot_df, [("a", 0), ("b", 1)])


def test_upserts_replace_rows_by_key_and_are_compacted(spark, warehouse, monkeypatch):
    monkeypatch.setattr(store, "MAX_UPSERT_FOLDERS", 2)
    table = warehouse.table("t")
    for rows in (
        [("a", 0), ("a", 1), (None, 0), ("b", 0)],
        [("a", 2)],
        [(None, 3), ("c", 3)],
        [("c", 4), ("c", 5)],
    ):
        table.upsert(make_df(spark, rows, SCHEMA), key=["acct"])
    assert_same_rows(table.read(), [("a", 2), ("b", 0), (None, 3), ("c", 4), ("c", 5)])
    assert len({os.path.dirname(path) for path in table.read().inputFiles()}) == 2
    with pytest.raises(ValueError, match="keyed"):
        table.append(make_df(spark, [], SCHEMA))


def test_replace_partitions_overwrites_only_listed_partitions_even_with_no_rows(
    spark, warehouse
):
    table = warehouse.table("t").replace_partitions(
        make_df(spark, [("a", 1), ("b", 2), ("c", 12)], SCHEMA), F.col("label")
    )
    table.replace_partitions(
        make_df(spark, [("d", 1)], SCHEMA), F.col("label"), only=[1, 2]
    )
    assert_same_rows(table.read(), [("d", 1), ("c", 12)])
    assert_same_rows(table.read(partitions=[2, 12]), [("c", 12)])


def test_checkpoint_dir_is_used_for_temp_paths_and_required_on_a_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_temp_path(spark, "job")
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
