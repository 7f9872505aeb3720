"""Export case evidence for investigators: the full statement of each flagged account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.aggregates import total
from ledgersieve.functions.clock import to_offset_seconds
from ledgersieve.operators.accounts import flag_members_skew_safe
from ledgersieve.operators.ledger import explode_known_endpoints
from ledgersieve.operators.skew import HotKeys, LookupTable, estimate_bucket_count
from ledgersieve.sources.store import Warehouse
from ledgersieve.sources.workspace import ScratchSpace

_PASSTHROUGH_COLUMNS = ("txn_date", "txn_time", "txn_amt_ntd")


class CaseEvidence:
    """The ``case_evidence`` table, bucketed and sorted by account for fast single-account lookups."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("case_evidence")

    def export(
        self, flagged: DataFrame, ledger: DataFrame, alerts: DataFrame
    ) -> DataFrame:
        """Overwrite the table with the statements of the accounts in ``flagged``, each of which has a ``run_id``.

        Each account gets a row per sent or received transfer, or one null-padded row if it has no transfers.
        Running totals include all transfers with the same timestamp, and are null if the timestamp is missing.
        """
        cases = LookupTable(flagged.select("acct", "run_id"), reused=True)
        hot_keys = HotKeys(ledger)
        case_transfers = cases.attach(
            explode_known_endpoints(ledger).select(
                "acct", "side", "partner", *_PASSTHROUGH_COLUMNS
            ),
            how="inner",
            hot=hot_keys,
        )
        enriched = flag_members_skew_safe(
            case_transfers, alerts, "counterparty_alerted", on="partner", hubs=hot_keys
        )
        with ScratchSpace() as scratch:
            line_items = scratch.write(
                enriched.withColumn(
                    "instant", to_offset_seconds("txn_date", "txn_time")
                )
            )
            inactive_accounts = cases.table.join(
                line_items.select("acct").distinct(), "acct", "left_anti"
            )
            statements = (
                line_items.join(
                    scratch.write(_running_totals(line_items)), ["acct", "instant"]
                )
                .unionByName(
                    line_items.filter("instant IS NULL"), allowMissingColumns=True
                )
                .unionByName(inactive_accounts, allowMissingColumns=True)
                .withColumnRenamed("partner", "counterparty")
            )
            columns = (
                "acct",
                "run_id",
                "side",
                "counterparty",
                "counterparty_alerted",
                *_PASSTHROUGH_COLUMNS,
            )
            bucket = _bucket(
                F.col("acct"), n_buckets := estimate_bucket_count(line_items)
            )
            sorted_df = statements.hint("rebalance", "acct").sortWithinPartitions(
                bucket, "acct", "instant"
            )
            output_df = sorted_df.select(*columns, "sent_so_far", "received_so_far")
            self.table.replace_partitions(output_df, bucket, n_buckets=n_buckets)
        return self.table.read()

    def statement(self, account: str) -> DataFrame:
        """Return one account's rows, scanning only its bucket."""
        (bucket,) = (
            self.table.spark.range(1)
            .select(_bucket(F.lit(account), self.table.notes["n_buckets"]))
            .first()
        )
        return self.table.read([bucket]).filter(F.col("acct") == account)


def _running_totals(line_items: DataFrame) -> DataFrame:
    """Compute cumulative sent and received amounts per account.

    Pre-aggregating to one row per account and second bounds each window partition by the time range, even for
    hot accounts.
    """
    sums = total("txn_amt_ntd", "side = 'from'").alias("sent"), total(
        "txn_amt_ntd", "side = 'to'"
    ).alias("received")
    per_second = (
        line_items.filter("instant IS NOT NULL").groupBy("acct", "instant").agg(*sums)
    )
    running_sum_sql = (
        "sum({0}) OVER (PARTITION BY acct ORDER BY instant) AS {0}_so_far".format
    )
    return per_second.selectExpr(
        "acct", "instant", running_sum_sql("sent"), running_sum_sql("received")
    )


def _bucket(account: Column, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(account), F.lit(n_buckets))
