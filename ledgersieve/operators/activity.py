"""Account activity metrics over time.

Transfers are aggregated by account and day before any window function runs, so even a hub account's window
partition has no more rows than there are days in the ledger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgersieve.functions.aggregates import total
from ledgersieve.operators.ledger import (
    get_earliest_alert_days,
    explode_distinct_endpoints,
    explode_known_endpoints,
    filter_complete_transfers,
)
from ledgersieve.operators.skew import LookupTable
from ledgersieve.schemas import SIDES


def activity_gaps(ledger: DataFrame) -> DataFrame:
    """Compute the min and max amounts and the gaps between active days, per account and side."""
    daily = explode_known_endpoints(ledger).groupBy("acct", "side", "txn_date")
    daily = daily.agg(
        F.min("txn_amt_ntd").alias("least"), F.max("txn_amt_ntd").alias("greatest")
    )
    gap = F.expr(
        "txn_date - lag(txn_date) OVER (PARTITION BY acct, side ORDER BY txn_date)"
    )
    agg_exprs = (
        "min(least) AS amt_min",
        "max(greatest) AS amt_max",
        "count(txn_date) AS active_days",
        "min(txn_date) AS first_day",
        "max(txn_date) AS last_day",
        "avg(gap) AS gap_mean",
        "max(gap) AS gap_max",
    )
    return (
        daily.withColumn("gap", gap)
        .groupBy("acct", "side")
        .agg(*map(F.expr, agg_exprs))
    )


def rolling_velocity(ledger: DataFrame, n_days: int = 7) -> DataFrame:
    """Compute transfer counts, amounts and distinct payers over the trailing ``n_days``, per account and active day.

    Distinct payers are counted without collecting sets. Each payer emits +1 on the day it pays, and -1 when that
    day leaves the window or it pays again. The running sum of these deltas is the distinct count.
    """
    dated_transfers = ledger.filter("txn_date IS NOT NULL")
    endpoints = explode_known_endpoints(dated_transfers).selectExpr(
        "acct", "bigint(txn_date) AS day", "side", "txn_amt_ntd", "0 AS payers"
    )
    payer_days = (
        filter_complete_transfers(dated_transfers)
        .selectExpr("to_acct", "from_acct", "bigint(txn_date) AS day")
        .distinct()
    )
    next_payment_day = "lead(day) OVER (PARTITION BY to_acct, from_acct ORDER BY day)"
    payer_deltas = payer_days.selectExpr(
        "to_acct", "day", f"least({next_payment_day}, day + {n_days}) AS until"
    ).selectExpr("to_acct AS acct", "stack(2, day, 1, until, -1) AS (day, payers)")
    daily = (
        endpoints.unionByName(payer_deltas, allowMissingColumns=True)
        .groupBy("acct", "day")
        .agg(
            F.expr("count_if(side = 'from') AS sent_cnt"),
            F.expr("count_if(side = 'to') AS received_cnt"),
            total("txn_amt_ntd", where="side = 'from'").alias("sent_amt"),
            total("txn_amt_ntd", where="side = 'to'").alias("received_amt"),
            F.sum("payers").alias("payers"),
        )
    )
    cumulative_window = Window.partitionBy("acct").orderBy("day")
    trailing_window = cumulative_window.rangeBetween(1 - n_days, 0)
    windowed = daily.select(
        "acct",
        "day",
        *(
            F.sum(name).over(trailing_window).alias(name)
            for name in ("sent_cnt", "received_cnt", "sent_amt", "received_amt")
        ),
        F.sum("payers").over(cumulative_window).alias("n_payers"),
        F.expr("sent_cnt + received_cnt > 0 AS is_active"),
    )
    active_days = windowed.filter("is_active").drop("is_active")
    return active_days.withColumn("day", F.expr("int(day)")).withColumnRenamed(
        "day", "txn_date"
    )


def post_alert_activity(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute pre- and post-alert transfer counts and post-alert amounts for each account with an alert day."""
    alert_days = LookupTable(
        get_earliest_alert_days(alerts).filter("alert_day IS NOT NULL")
    )
    endpoints = alert_days.attach(explode_distinct_endpoints(ledger), how="inner")
    is_post_alert = "txn_date >= alert_day"
    return (
        endpoints.unionByName(alert_days.table, allowMissingColumns=True)
        .groupBy("acct", "alert_day")
        .agg(
            F.expr("count_if(txn_date < alert_day) AS n_before"),
            F.expr(f"count_if({is_post_alert}) AS n_after"),
            F.expr("count(side) - count(txn_date) AS n_undated"),
            F.expr("max(txn_date) AS last_day"),
            total("txn_amt_ntd", where=f"{is_post_alert} AND from_acct = acct").alias(
                "sent_after"
            ),
            total("txn_amt_ntd", where=f"{is_post_alert} AND to_acct = acct").alias(
                "received_after"
            ),
        )
    )


def profiles_as_of(
    ledger: DataFrame, alerts: DataFrame, as_of_days: Sequence[int]
) -> DataFrame:
    """Compute each account's point-in-time totals, partner counts and label as of the end of each given day.

    The ledger is scanned once and aggregated by account pair and period between consecutive as-of days. Only
    those aggregates are replicated for the later days.
    """
    days = sorted({int(day) for day in as_of_days})
    period_expr = (
        "CASE "
        + " ".join(f"WHEN txn_date <= {day} THEN {day}" for day in days)
        + " END AS period"
    )
    pair_totals = (
        ledger.filter(F.col("txn_date") <= days[-1])
        .groupBy("from_acct", "to_acct", F.expr(period_expr))
        .agg(
            F.count("txn_amt_ntd").alias("txn_cnt"),
            F.sum("txn_amt_ntd").alias("amt_sum"),
        )
        .withColumn(
            "is_new",
            F.expr("period = min(period) OVER (PARTITION BY from_acct, to_acct)"),
        )
    )
    increments = explode_known_endpoints(pair_totals).withColumn(
        "total_partners", F.expr("bigint(is_new AND partner IS NOT NULL)")
    )
    profiles = (
        increments.withColumn("as_of_day", F.explode(F.lit(days)))
        .filter("period <= as_of_day")
        .groupBy("as_of_day", "acct")
        .agg(
            *(
                total(name, where=f"side = '{side}'").alias(f"{side}_{name}")
                for side in SIDES
                for name in ("txn_cnt", "amt_sum", "total_partners")
            )
        )
    )
    with_alert_days = profiles.join(get_earliest_alert_days(alerts), "acct", "left")
    return with_alert_days.selectExpr(
        *profiles.columns, "if(alert_day <= as_of_day, 1, 0) AS label"
    )
