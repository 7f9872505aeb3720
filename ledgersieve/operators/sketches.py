"""Approximate aggregates based on mergeable sketches, whose memory use does not grow with a hub's partner count."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgersieve.operators.ledger import (
    filter_non_self_transfers,
    explode_known_endpoints,
    filter_complete_transfers,
)
from ledgersieve.operators.skew import HotKeys, LookupTable
from ledgersieve.schemas import SIDES
from ledgersieve.sources.workspace import snapshot

# HyperLogLog sketches with 2^14 and 2^12 registers have standard errors of 0.8% and 1.6%.
FINE_SKETCH_BITS = 14
COARSE_SKETCH_BITS = 12
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _hll_sketch(account_column: str, bits: int = FINE_SKETCH_BITS) -> Column:
    # Hash the value first, because the sketch ignores empty strings.
    return F.expr(
        f"hll_sketch_agg(if({account_column} IS NULL, NULL, xxhash64({account_column})), {bits})"
    )


def _estimate_cardinality(sketch: Column | str) -> Column:
    # The self-union forces an estimate from the registers alone, making it independent of row order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_partner_counts(ledger: DataFrame) -> DataFrame:
    """Return the exact count of complete transfers and approximate distinct partner count per account and side."""
    by_side = explode_known_endpoints(filter_complete_transfers(ledger)).groupBy(
        "acct", "side"
    )
    return by_side.agg(
        F.expr("count(*) AS n_rows"),
        _estimate_cardinality(_hll_sketch("partner")).alias("approx_partners"),
    )


def approx_amount_quantiles(
    ledger: DataFrame,
    group_by: Sequence[Column | str],
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Return the count and approximate percentiles (``p<percentile>``) of non-null NTD amounts per group."""
    quantiles = F.percentile_approx(
        "txn_amt_ntd",
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    columns = (
        quantiles[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    )
    return (
        ledger.filter("txn_amt_ntd IS NOT NULL")
        .groupBy(*group_by)
        .agg(F.expr("count(*) AS n_rows"), *columns)
    )


def approx_hub_accounts(ledger: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find accounts with at least ``min_share`` of a side's rows, without counting every account.

    A frequent-items pass produces a bounded candidate list with no false negatives. A second pass counts
    the candidates and groups all other accounts under a null key.
    """
    frequent_items = ledger.freqItems(
        [f"{side}_acct" for side in SIDES], min_share / 2
    ).first()
    candidates = sorted(
        {
            account
            for accounts in frequent_items
            for account in accounts
            if account is not None
        }
    )
    candidates_df = ledger.sparkSession.createDataFrame(
        pa.table({"acct": pa.array(candidates, pa.string())})
    )
    counts = (
        explode_known_endpoints(ledger)
        .join(
            F.broadcast(candidates_df.withColumn("suspect", F.col("acct"))),
            "acct",
            "left",
        )
        .groupBy("side", "suspect")
        .agg(F.expr("count(*) AS approx_rows"))
        .selectExpr(
            "side",
            "suspect AS acct",
            "approx_rows",
            "sum(approx_rows) OVER (PARTITION BY side) AS side_rows",
        )
    )
    return counts.filter(
        F.isnotnull("acct")
        & (F.col("approx_rows") >= F.floor(F.col("side_rows") * min_share))
    )


def approx_two_hop_reach(ledger: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each seed's exact neighbour count and approximate number of accounts within two hops, including itself.

    Each account's neighbourhood is aggregated into one sketch, and each seed unions its neighbours' sketches.
    A hub's neighbours are therefore summarised once rather than expanded for every adjacent seed.
    """
    edges = snapshot(
        explode_known_endpoints(filter_non_self_transfers(ledger))
        .select("acct", "partner")
        .distinct()
    )
    hubs = HotKeys(edges, ["acct"])
    first_hops = snapshot(LookupTable(seeds).attach(edges, how="left_semi", hot=hubs))
    neighbour_lookup = LookupTable(first_hops.selectExpr("partner AS acct").distinct())
    second_hops = neighbour_lookup.attach(edges, how="left_semi", hot=hubs)
    neighbourhoods = (
        second_hops.selectExpr("acct", "explode(array(acct, partner)) AS member")
        .groupBy("acct")
        .agg(_hll_sketch("member", COARSE_SKETCH_BITS).alias("sketch"))
    )
    reach = (
        LookupTable(neighbourhoods)
        .attach(first_hops, on="partner", hot=hubs)
        .groupBy("acct")
        .agg(
            F.expr("count(*) AS n_neighbours"),
            _estimate_cardinality(F.hll_union_agg("sketch")).alias("approx_reach"),
        )
    )
    return seeds.join(reach, "acct", "left").fillna(
        {"n_neighbours": 0, "approx_reach": 1}
    )


def daily_activity_summaries(ledger: DataFrame) -> DataFrame:
    """Return each day's transfer count and an HLL ``sketch`` of its payers and payees."""
    endpoints = ledger.filter("txn_date IS NOT NULL").selectExpr(
        "txn_date", "explode(array(from_acct, to_acct)) AS acct"
    )
    return endpoints.groupBy("txn_date").agg(
        F.expr("count(*) div 2 AS n_rows"), _hll_sketch("acct").alias("sketch")
    )


def approx_active_accounts_between(
    summaries: DataFrame, first_day: int, last_day: int
) -> DataFrame:
    """Return one row with the estimated number of active accounts in a date range, using only the daily summaries."""
    days = summaries.filter(F.col("txn_date").between(first_day, last_day))
    return days.agg(
        _estimate_cardinality(F.hll_union_agg("sketch")).alias("active_accounts")
    )


def active_accounts(
    summaries: DataFrame, week_days: int = 7, span_days: int = 32
) -> DataFrame:
    """Estimate daily, trailing-week and cumulative active accounts for each day in ``summaries``.

    The cumulative union is partitioned into spans of ``span_days``, each seeded with the union of all
    earlier spans.
    """
    week_windows = summaries.selectExpr(
        f"explode(sequence(txn_date, txn_date + {week_days - 1})) AS txn_date", "sketch"
    )
    weekly = week_windows.groupBy("txn_date").agg(
        _estimate_cardinality(F.hll_union_agg("sketch")).alias("active_week")
    )
    last_day = summaries.agg(F.coalesce(F.max("txn_date"), F.lit(0))).first()[0]
    days = summaries.withColumn("span", F.expr(f"floor(txn_date / {span_days})"))
    prior_spans = (
        days.groupBy("span")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .selectExpr(
            f"explode(sequence(span + 1, {last_day // span_days + 1})) AS span",
            "sketch",
        )
    )
    cumulative_sketch = F.expr(
        "hll_union_agg(sketch) OVER (PARTITION BY span ORDER BY txn_date NULLS FIRST)"
    )
    cumulative = days.unionByName(prior_spans, allowMissingColumns=True).withColumn(
        "so_far", cumulative_sketch
    )
    return cumulative.join(weekly, "txn_date").select(
        "txn_date",
        "n_rows",
        _estimate_cardinality("sketch").alias("active_day"),
        "active_week",
        _estimate_cardinality("so_far").alias("active_ever"),
    )
