"""Tests that join and ordering operators give exact results and balanced partitions on skewed data."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from ledgersieve.operators.ordering import (
    running_totals,
    add_shuffled_positions,
    top_k_per_group,
)
from ledgersieve.operators.skew import LookupTable
from ledgersieve.session import session_settings
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

N_ROWS = 600_000


def largest_partition_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def without_broadcasts(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def uneven(spark):
    """Return a skewed DataFrame in which a third of the rows share one account and another third have a null key."""
    account_expr = (
        "CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(1 + id % 5000) END AS acct"
    )
    return spark.range(N_ROWS, numPartitions=24).selectExpr("id", account_expr)


def test_shuffle_join_spreads_hot_and_null_keys_across_partitions(
    spark, without_broadcasts, uneven
):
    lookup = LookupTable(
        spark.range(2501).selectExpr("string(id) AS acct", "id AS value")
    )
    joined_df = lookup.attach(uneven)
    assert not lookup.is_small
    assert largest_partition_share(joined_df) < 0.25
    checks_df = joined_df.selectExpr(
        "count(*)", "bool_and(value <=> if(int(acct) <= 2500, int(acct), NULL))"
    )
    assert collect_rows(checks_df) == [(N_ROWS, True)]
    assert (
        lookup.attach(uneven, how="left_semi").count()
        == lookup.attach(uneven, how="left_anti").count()
        == N_ROWS / 2
    )


def test_derived_table_is_broadcast_only_if_measured_size_is_below_threshold(spark):
    ids_df = spark.range(2000)
    derived_df = ids_df.join(ids_df, "id").selectExpr("repeat('x', 400) || id AS acct")
    assert LookupTable(derived_df).is_small
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "500k"}):
        assert not LookupTable(derived_df).is_small


def test_running_totals_are_exact_and_balanced_for_skewed_values(
    spark, without_broadcasts
):
    rng = random.Random(1)
    groups = {
        "huge": [rng.random() ** 30 for _ in range(6000)] + [-1.0, 0.0],
        "tiny": [0.5],
    }
    rows, expected = [], []
    for group, values in groups.items():
        sorted_rows = [
            (group, value, rng.randint(0, 3))
            for value in sorted(set(values), reverse=True)
        ]
        cumulative_sums = list(accumulate(row[2] for row in sorted_rows))
        rows += sorted_rows
        expected += [
            (*row, running_sum, cumulative_sums[-1])
            for row, running_sum in zip(sorted_rows, cumulative_sums)
        ]
    totals_df = running_totals(
        make_df(spark, rows, "g string, value double, n bigint"), ["g"], "value", ["n"]
    )
    assert_same_rows(
        totals_df.select("g", "value", "n", "n_running", "n_total"), expected
    )
    assert largest_partition_share(totals_df) < 0.35


def test_shuffled_positions_are_contiguous_and_independent_of_input_partitioning(spark):
    accounts_df = spark.range(3000).selectExpr(
        "string(id) AS acct", "int(id < 10) AS label"
    )
    first, second = (
        collect_rows(
            add_shuffled_positions(accounts_df.repartition(n), ["label"], "acct", 1)
        )
        for n in (1, 7)
    )
    assert_same_rows(first, second)
    assert sorted(position for _, label, position in first if label == 0) == list(
        range(2990)
    )
    assert set(first) != set(
        collect_rows(add_shuffled_positions(accounts_df, ["label"], "acct", 2))
    )


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_applies_partial_limit_before_shuffling_by_group(spark, k):
    top_df = top_k_per_group(
        spark.range(9000).selectExpr("id", "id % 2 AS g"),
        ["g"],
        [F.desc("id")],
        k,
        "rank",
    )
    assert_same_rows(
        top_df,
        [(8999 - offset, 1 - offset % 2, offset // 2 + 1) for offset in range(2 * k)],
    )
    plan = get_physical_plan(top_df)
    assert "Partial" in plan or plan.count("Window ") == 2
