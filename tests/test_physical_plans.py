"""Physical plan checks that the most expensive steps avoid unnecessary scans and shuffles."""

import re

import pytest

from ledgersieve.config import RiskSettings
from ledgersieve.operators.profiles import account_features
from ledgersieve.queries import features, investigations
from ledgersieve.queries.common import converted_ledger
from ledgersieve.sources.files import list_names
from ledgersieve.sources.tables import Tables
from ledgersieve.sources.workspace import ScratchSpace, checkpoint
from tests.support import get_physical_plan, collect_rows


def get_shuffle_keys(df):
    """Return the first partitioning key of each hash shuffle in the plan, excluding those under cached relations."""
    keys, cache_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        if cache_depth is None or depth <= cache_depth:
            cache_depth = depth if "InMemoryRelation" in line else None
            keys += re.findall(r"Exchange hashpartitioning\((\w+)#", line)
    return sorted(keys)


def test_leakage_guard_and_risk_flags_do_not_shuffle_the_ledger(spark, odd_tables):
    assert set(get_shuffle_keys(features.transfer_risk_flags(spark, odd_tables))) == {
        "acct"
    }


def test_partner_profile_prunes_ledger_scan_to_three_columns(spark, odd_tables):
    plan = get_physical_plan(features.partner_profile(spark, odd_tables))
    assert re.findall(r"ReadSchema: struct<(from_acct.*)>", plan) == [
        "from_acct:string,to_acct:string,txn_date:int"
    ]


def test_account_features_scan_the_ledger_twice(spark, odd_tables):
    ledger_df = converted_ledger(Tables(spark, odd_tables))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with ScratchSpace() as scratch:
        collect_rows(
            account_features(
                ledger_df.mapInArrow(count_rows, ledger_df.schema),
                RiskSettings(),
                keep=scratch.cache,
            )[0]
        )
    assert rows_read.value == 2 * ledger_df.count()


def test_partial_aggregates_use_hash_aggregation_and_shuffle_by_account_once(
    spark, odd_tables
):
    plans = []

    def record_plan_and_cache(df):
        plans.append(
            (get_physical_plan(df.select("*")), get_shuffle_keys(df.select("*")))
        )
        return scratch.cache(df)

    with ScratchSpace() as scratch:
        features_df, _ = account_features(
            converted_ledger(Tables(spark, odd_tables)),
            RiskSettings(),
            keep=record_plan_and_cache,
        )
        assert get_shuffle_keys(features_df) == []
        assert not re.search(
            "Expand|Window|Python|Arrow",
            get_physical_plan(features_df) + "".join(plan for plan, _ in plans),
        )
    (partial_agg_plan, _), (_, partner_shuffle_keys) = plans
    assert (
        len(re.findall(r"hashpartitioning\(acct#\d+, \d+\)", partial_agg_plan)) == 1
        and len(partner_shuffle_keys) == 2
    )
    assert not re.search("ObjectHashAggregate|SortAggregate", partial_agg_plan)


def test_timing_pattern_queries_scan_the_ledger_once(spark, odd_tables):
    for query in (investigations.rapid_pass_through, investigations.structuring_bursts):
        assert get_physical_plan(query(spark, odd_tables)).count("FileScan") == 1
