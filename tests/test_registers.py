"""Tests that merges into stored tables are idempotent when replayed, reordered or interrupted."""

import statistics

import pytest

from ledgersieve.config import LedgerSettings
from ledgersieve.operators.ledger import normalise
from ledgersieve.plans.registers import (
    AccountStatistics,
    AlertRegister,
    DecisionRegister,
    backfill_profiles,
    retract_transfers,
)
from ledgersieve.plans.stages import GUARDED_LEDGER, prepare_stage
from ledgersieve.sources.store import StoredTable
from tests.support import (
    assert_same_rows,
    collect_by_key,
    make_df,
    stopping,
    make_transfer,
)


def test_alert_merge_is_idempotent(spark, warehouse):
    register = AlertRegister(warehouse)
    register.merge(
        make_df(spark, [("a", 5), ("b", None), ("c", 3), ("d", 3)], "alerts")
    )
    updates_df = make_df(
        spark,
        [("a", 2), ("b", 9), ("c", 8), ("d", None), ("e", None), (None, 1)],
        "alerts",
    )
    outcomes = {
        account: row["outcome"]
        for account, row in collect_by_key(register.merge(updates_df)).items()
    }
    assert outcomes == {
        "a": "updated",
        "b": "updated",
        "c": "unchanged",
        "d": "unchanged",
        "e": "inserted",
    }
    alert_days = {"a": 2, "b": 9, "c": 3, "d": 3, "e": None}
    assert_same_rows(
        register.merge(updates_df),
        [(account, day, day, "unchanged") for account, day in alert_days.items()],
    )


def test_file_is_merged_exactly_once_after_failure_and_replay(spark, warehouse):
    def open_statistics():
        return AccountStatistics(
            warehouse, make_df(spark, [], "alerts"), LedgerSettings()
        )

    # Large, nearly equal amounts would cause catastrophic cancellation in a naive sum-of-squares variance.
    amounts = [9e8 + 0.25, 9e8 + 0.5, 9e8 + 1.5]
    open_statistics().start(
        make_df(spark, [make_transfer("a", "b", amounts[0])], "transfers")
    )
    rows = [make_transfer("a", "b", amounts[1]), make_transfer("a", "c", amounts[2])]
    batch_df = make_df(spark, rows, "transfers").selectExpr("*", "7L AS file_id")
    with stopping(StoredTable, "upsert"):
        open_statistics().merge(batch_df)
    for _ in range(2):
        open_statistics().merge(batch_df)
    payer = collect_by_key(open_statistics().read(), "acct", "side")["a", "from"]
    assert (payer["txn_cnt"], payer["total_partners"]) == (3, 2)
    assert payer["amt_std"] == pytest.approx(statistics.stdev(amounts))


def test_older_or_replayed_run_does_not_overwrite_newer_decision(spark, warehouse):
    schema = "run_id bigint, acct string, label int"
    newer_rows = [(9, "a", 0)]
    older_rows = [(4, "a", 0), (4, "a", 1), (4, "b", 0), (4, None, 1)]
    register = DecisionRegister(warehouse)
    for batch in (newer_rows, older_rows + newer_rows, older_rows):
        register.merge(make_df(spark, batch, schema))
    assert_same_rows(
        register.table.read(), [("a", 2, 1, 4, 9, 0), ("b", 1, 0, None, 4, 0)]
    )


def test_retraction_rewrites_only_affected_partitions_and_is_idempotent(
    spark, warehouse
):
    rows = [make_transfer("a", "b", day=day) for day in (1, 70, 71, None)] + [
        make_transfer("c", "b", day=71)
    ]
    original_df = prepare_stage(
        warehouse,
        make_df(spark, rows, "transfers"),
        make_df(spark, [], "alerts"),
        LedgerSettings(),
    )
    alerts_df = make_df(spark, [("a", 71)], "alerts")
    table = warehouse.table(GUARDED_LEDGER)
    assert_same_rows(
        retract_transfers(warehouse, alerts_df),
        [("a", 4, 2, 200.0), ("b", 5, 2, 200.0)],
    )
    assert_same_rows(
        table.read().select("from_acct", "txn_date"), [("a", 1), ("a", 70), ("c", 71)]
    )
    assert len(set(original_df.inputFiles()) & set(table.read().inputFiles())) == 1
    assert retract_transfers(warehouse, alerts_df).isEmpty()
    assert table.version == 2


def test_backfilling_one_day_overwrites_only_that_snapshot(spark, warehouse):
    def backfill(rows, days):
        ledger_df = normalise(make_df(spark, rows, "transfers"), LedgerSettings())
        return backfill_profiles(
            warehouse, ledger_df, make_df(spark, [], "alerts"), days
        )

    backfill([make_transfer("a", None, 1.0)], [30, 60])
    snapshots_df = backfill([make_transfer("b", None, 2.0)], [60])
    assert_same_rows(
        snapshots_df.select("as_of_day", "acct", "from_amt_sum"),
        [(30, "a", 1.0), (60, "b", 2.0)],
    )
