"""Detect money laundering patterns in the timing of transfers.

Window functions never run over an account's full transfer history. Rows are pre-aggregated per second and then
bucketed by time, so a window partition holds at most one row per second over a few days, even for a hub account.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.config import BASE_DATE, RiskSettings
from ledgersieve.functions.aggregates import total
from ledgersieve.functions.clock import SECONDS_PER_DAY, SECONDS_PER_HOUR, to_timestamp
from ledgersieve.operators.ledger import (
    explode_known_endpoints,
    filter_payments,
    filter_timed_transfers,
)

SLICE_SECONDS = 16 * SECONDS_PER_DAY


def structuring_bursts(
    ledger: DataFrame,
    amount_limit: float = RiskSettings.small_amount_limit,
    min_transfers: int = 5,
    base_date: datetime.date = BASE_DATE,
) -> DataFrame:
    """Find payers with at least ``min_transfers`` small transfers within 24 hours, and return their peak window.

    A 24-hour window covers the rest of its start day and the next day up to the same time of day. Each day
    is therefore aligned with the next by time of day, and two running sums yield every sliding window.
    """
    small_transfers = ledger.filter("from_acct IS NOT NULL AND txn_amt_ntd > 0").filter(
        F.col("txn_amt_ntd") < amount_limit
    )
    day_sql = f"floor(instant / {SECONDS_PER_DAY})"
    aligned_days = filter_timed_transfers(small_transfers).selectExpr(
        "from_acct AS acct",
        f"pmod(instant, {SECONDS_PER_DAY}) AS second",
        "txn_amt_ntd",
        f"stack(2, {day_sql}, true, {day_sql} - 1, false) AS (day, is_today)",
    )
    per_second = aligned_days.groupBy("acct", "day", "second").agg(
        F.expr("count_if(is_today) AS today_cnt"),
        F.expr("count_if(NOT is_today) AS next_cnt"),
        total("txn_amt_ntd", where="is_today").alias("today_amt"),
        total("txn_amt_ntd", where="NOT is_today").alias("next_amt"),
    )
    rest_of_day = (
        "OVER (PARTITION BY acct, day ORDER BY second DESC ROWS UNBOUNDED PRECEDING)"
    )
    earlier_in_day = "OVER (PARTITION BY acct, day ORDER BY second ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    windows = per_second.selectExpr(
        "acct",
        "today_cnt",
        f"day * {SECONDS_PER_DAY} + second AS opens",
        *(
            f"sum(today_{m}) {rest_of_day} + coalesce(sum(next_{m}) {earlier_in_day}, 0) AS {m}"
            for m in ("cnt", "amt")
        ),
    )
    peaks = (
        windows.filter(f"today_cnt > 0 AND cnt >= {min_transfers}")
        .groupBy("acct")
        .agg(F.expr("min(struct(-cnt, opens, cnt, amt)) AS peak"))
    )
    return peaks.select(
        "acct",
        to_timestamp(F.col("peak.opens"), base_date).alias("window_start"),
        F.expr("peak.cnt AS peak_cnt"),
        F.expr("peak.amt AS peak_amt"),
    )


def rapid_pass_through(
    ledger: DataFrame, max_gap_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Summarise each payer's payments made within ``max_gap_seconds`` of its latest incoming transfer.

    Rows are bucketed into time slices. A receipt near the end of a slice is replicated into the next, so rapid
    payments can be detected within a single slice. A longer gap that crosses slices can only be an account's
    minimum if it ends at a slice's first payment, so it is computed from one row per slice.
    """
    slice_seconds = max(SLICE_SECONDS, max_gap_seconds)
    slices_sql = f"sequence(floor(instant / {slice_seconds}), floor((instant + if(side = 'to', {max_gap_seconds}, 0)) / {slice_seconds}))"
    per_second = (
        explode_known_endpoints(filter_timed_transfers(filter_payments(ledger)))
        .withColumn("slice", F.expr(f"explode({slices_sql})"))
        .groupBy("acct", "slice", "instant")
        .agg(
            F.expr("count_if(side = 'from') AS n_paid"),
            total("txn_amt_ntd", where="side = 'from'").alias("amt_paid"),
            F.expr("max(if(side = 'to', instant, NULL)) AS receipt"),
        )
    )
    gap_sql = "if(n_paid > 0, instant - max(receipt) OVER (PARTITION BY acct, slice ORDER BY instant), NULL)"
    is_rapid = f"gap <= {max_gap_seconds}"
    per_slice = (
        per_second.withColumn("gap", F.expr(gap_sql))
        .groupBy("acct", "slice")
        .agg(
            F.sum("n_paid").alias("n_payments"),
            total("n_paid", where=is_rapid).alias("n_rapid"),
            total("amt_paid", where=is_rapid).alias("rapid_amt"),
            F.min("gap").alias("gap_within"),
            F.expr("min(if(n_paid > 0, instant, NULL)) AS first_payment"),
            F.max("receipt").alias("last_receipt"),
        )
    )
    preceding_slices = "PARTITION BY acct ORDER BY slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        per_slice.withColumn(
            "gap_across",
            F.expr(f"first_payment - max(last_receipt) OVER ({preceding_slices})"),
        )
        .filter("n_payments > 0")
        .groupBy("acct")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_payments", "n_rapid", "rapid_amt")
            ),
            F.expr("min(least(gap_within, gap_across)) AS min_gap_seconds"),
        )
    )


def session_fragments(ledger: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Pre-aggregate each payer's transfers into ``max_gap_seconds`` buckets, which cannot span two sessions."""
    timed_transfers = filter_timed_transfers(ledger.filter("from_acct IS NOT NULL"))
    by_slot = timed_transfers.groupBy(
        F.expr("from_acct AS acct"),
        F.expr(f"floor(instant / {max_gap_seconds}) AS slot"),
    )
    return by_slot.agg(
        F.min("instant").alias("first_instant"),
        F.max("instant").alias("last_instant"),
        F.expr("count(*) AS n_rows"),
        total("txn_amt_ntd").alias("amt_sum"),
    ).drop("slot")


def merge_sessions(fragments: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge fragments, or previously merged sessions, that overlap or are at most ``max_gap_seconds`` apart."""
    window_spec = "PARTITION BY acct ORDER BY first_instant"
    previous_end = f"max(last_instant) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        fragments.withColumn(
            "opens", F.expr(f"first_instant - {previous_end} > {max_gap_seconds}")
        )
        .withColumn("session", F.expr(f"count_if(opens) OVER ({window_spec})"))
        .groupBy("acct", "session")
        .agg(
            F.min("first_instant").alias("first_instant"),
            F.max("last_instant").alias("last_instant"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("amt_sum").alias("amt_sum"),
        )
        .drop("session")
    )
