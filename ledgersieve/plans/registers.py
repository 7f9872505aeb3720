"""Tables maintained incrementally by merging each delivery instead of recomputing the full history.

Every merge is atomic and idempotent, so it can safely be interrupted or retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.config import LedgerSettings
from ledgersieve.functions.aggregates import total
from ledgersieve.operators.activity import profiles_as_of
from ledgersieve.operators.ledger import (
    get_earliest_alert_days,
    attach_alert_dates,
    explode_distinct_endpoints,
    explode_known_endpoints,
    filter_complete_transfers,
    precedes_alerts,
    prepare_ledger,
)
from ledgersieve.operators.skew import LookupTable, bounded_task_settings
from ledgersieve.plans.stages import GUARDED_LEDGER, ledger_period
from ledgersieve.sources.store import StoredTable, Warehouse
from ledgersieve.sources.workspace import checkpoint


def _register_new_items(
    seen_table: StoredTable, items: DataFrame, target_table: StoredTable
) -> DataFrame:
    """Record and return the distinct items not yet processed by a committed merge into ``target_table``.

    Items are recorded under the target's next version, so they only count as seen once that version is committed.
    """
    items = items.distinct()
    version = target_table.version + 1
    if seen_table.exists():
        items = items.join(
            seen_table.read(partitions=range(version)), items.columns, "left_anti"
        )
    return seen_table.replace_partitions(items, by=F.lit(version), only=[version]).read(
        partitions=[version]
    )


def _union_with_stored(
    changes: DataFrame, target_table: StoredTable, key_columns: list[str]
) -> DataFrame:
    """Union ``changes`` with the stored rows that have a matching key."""
    if not target_table.exists():
        return changes
    changes = checkpoint(changes)
    return changes.unionByName(
        target_table.read().join(changes.select(*key_columns), key_columns, "left_semi")
    )


class AlertRegister:
    """One row per alerted account, with its earliest known alert day."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("alert_register")

    def merge(self, alerts: DataFrame) -> DataFrame:
        """Upsert alerts and return the full register with each account's previous alert day and merge outcome."""
        incoming = get_earliest_alert_days(alerts).withColumnRenamed(
            "alert_day", "event_date"
        )
        existing = self.table.read() if self.table.exists() else incoming.limit(0)
        previous = existing.selectExpr(
            "acct", "event_date AS previous_event_date", "true AS was_listed"
        )
        outcome_sql = (
            "CASE WHEN was_listed IS NULL THEN 'inserted'"
            " WHEN least(event_date, previous_event_date) <=> previous_event_date THEN 'unchanged' ELSE 'updated' END"
        )
        changes = incoming.join(previous, "acct", "left").filter(
            f"{outcome_sql} <> 'unchanged'"
        )
        merged = self.table.upsert(
            changes.select("acct", "event_date"), key=["acct"]
        ).read()
        comparison = merged.join(previous, "acct", "left")
        return comparison.selectExpr(
            "acct", "event_date", "previous_event_date", f"{outcome_sql} AS outcome"
        )


class AccountStatistics:
    """Amount statistics and partner counts per account and side, over all leakage-filtered transfers merged so far."""

    def __init__(self, warehouse: Warehouse, alerts: DataFrame, rules: LedgerSettings):
        self._moments = warehouse.table("account_moments")
        self._pairs = warehouse.table("known_pairs")
        self._files = warehouse.table("merged_files")
        self._alerts = alerts
        self._rules = rules

    def start(self, transfers: DataFrame) -> None:
        """Bootstrap the statistics from the historical ledger, unless they already exist."""
        if not self._moments.exists():
            self._add(transfers)

    def merge(self, transfers: DataFrame) -> None:
        """Merge the transfers of complete files, skipping any ``file_id`` that has already been merged."""
        new_files = _register_new_items(
            self._files, transfers.select("file_id"), self._moments
        )
        self._add(
            LookupTable(new_files, key="file_id").attach(transfers, how="left_semi")
        )

    def read(self) -> DataFrame:
        return self._moments.read().selectExpr(
            "acct",
            "side",
            "txn_cnt",
            "amt_sum",
            "coalesce(try_divide(amt_sum, txn_cnt), 0) AS amt_mean",
            "if(txn_cnt > 1, sqrt(spread / (txn_cnt - 1)), 0) AS amt_std",
            "total_partners",
        )

    def _add(self, transfers: DataFrame) -> None:
        """Aggregate ``transfers`` and upsert the combined moments.

        ``spread`` is the sum of squared deviations from the mean (M2), which merges without catastrophic cancellation.
        """
        key_columns = ["acct", "side"]
        ledger = prepare_ledger(transfers, self._alerts, self._rules)
        new_pairs = _register_new_items(
            self._pairs,
            filter_complete_transfers(ledger).select("from_acct", "to_acct"),
            self._moments,
        )
        amounts = explode_known_endpoints(ledger).selectExpr(
            *key_columns, "txn_amt_ntd", "false AS is_new_partner"
        )
        changes = (
            amounts.union(
                explode_known_endpoints(new_pairs).selectExpr(
                    *key_columns, "NULL", "true"
                )
            )
            .groupBy(*key_columns)
            .agg(
                F.count("txn_amt_ntd").alias("txn_cnt"),
                total("txn_amt_ntd").alias("amt_sum"),
                F.expr(
                    "coalesce(var_pop(txn_amt_ntd) * count(txn_amt_ntd), 0) AS spread"
                ),
                F.expr("count_if(is_new_partner) AS total_partners"),
            )
        )
        mean_delta = (
            "max(try_divide(amt_sum, txn_cnt)) - min(try_divide(amt_sum, txn_cnt))"
        )
        between_group_m2 = f"coalesce(try_divide(pow({mean_delta}, 2) * min(txn_cnt) * max(txn_cnt), sum(txn_cnt)), 0)"
        merged = (
            _union_with_stored(changes, self._moments, key_columns)
            .groupBy(*key_columns)
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("txn_cnt", "amt_sum", "total_partners")
                ),
                F.expr(f"sum(spread) + {between_group_m2} AS spread"),
            )
        )
        self._moments.upsert(merged, key_columns)


class DecisionRegister:
    """The latest label and flag history of every scored account. A greater ``run_id`` is a later run."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("decision_register")
        self._runs = warehouse.table("merged_runs")

    def merge(self, decisions: DataFrame) -> None:
        """Merge ``(run_id, acct, label)`` rows of complete runs, in any order, skipping runs already merged."""
        new_runs = _register_new_items(
            self._runs, decisions.select("run_id"), self.table
        )
        new_decisions = (
            LookupTable(new_runs, key="run_id")
            .attach(decisions.filter("acct IS NOT NULL"), how="left_semi")
            .groupBy("acct", "run_id")
            .agg(F.max("label").alias("label"))
            .selectExpr(
                "acct",
                "1L AS n_runs",
                "bigint(label) AS n_flagged",
                "if(label = 1, run_id, NULL) AS first_flagged_run",
                "run_id AS latest_run",
                "label AS latest_label",
            )
        )
        self.table.upsert(
            self._combine(
                _union_with_stored(self._combine(new_decisions), self.table, ["acct"])
            ),
            key=["acct"],
        )

    @staticmethod
    def _combine(histories: DataFrame) -> DataFrame:
        return histories.groupBy("acct").agg(
            F.sum("n_runs").alias("n_runs"),
            F.sum("n_flagged").alias("n_flagged"),
            F.min("first_flagged_run").alias("first_flagged_run"),
            F.max("latest_run").alias("latest_run"),
            F.max_by("latest_label", "latest_run").alias("latest_label"),
        )


def retract_transfers(warehouse: Warehouse, new_alerts: DataFrame) -> DataFrame:
    """Delete transfers invalidated by new alerts from the stored ledger, rewriting only the affected partitions.

    Retained rows are unchanged, so they keep the alert dates that were known when they were written.
    Returns the accounts whose features are now stale, with their previous row count and the rows and amount removed.
    """
    table = warehouse.table(GUARDED_LEDGER)

    def flag_removals(ledger: DataFrame) -> DataFrame:
        return attach_alert_dates(ledger, new_alerts).withColumn(
            "is_removed", ~precedes_alerts()
        )

    ledger = flag_removals(table.read())
    stale_accounts = (
        explode_distinct_endpoints(ledger)
        .groupBy("acct")
        .agg(
            F.expr("count(*) AS rows_before"),
            F.expr("count_if(is_removed) AS rows_removed"),
            total("txn_amt_ntd", where="is_removed").alias("amt_removed"),
        )
        .filter("rows_removed > 0")
    )
    # Safe to collect: there is about one period per month, regardless of transfer volume.
    periods = [
        row[0]
        for row in ledger.filter("is_removed")
        .select(ledger_period())
        .distinct()
        .collect()
    ]
    if periods:
        affected_df = table.read(partitions=periods)
        retained_df = (
            flag_removals(affected_df)
            .filter("NOT is_removed")
            .select(*affected_df.columns)
        )
        table.replace_partitions(retained_df, by=ledger_period(), only=periods)
    return stale_accounts


def backfill_profiles(
    warehouse: Warehouse, ledger: DataFrame, alerts: DataFrame, days: Sequence[int]
) -> DataFrame:
    """Write account profiles as of the given days, overwriting only those partitions, and return all snapshots."""
    profiles = profiles_as_of(ledger, alerts, days)
    table = warehouse.table("profile_snapshots")
    with bounded_task_settings(ledger):
        return table.replace_partitions(
            profiles, by=F.col("as_of_day"), only=days
        ).read()
