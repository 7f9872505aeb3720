"""Counterparty features. All operators work on distinct pairs, so a hub's partners are never collected into a list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.config import ONE_WAY_MODES
from ledgersieve.functions.aggregates import total
from ledgersieve.operators.accounts import flag_members_skew_safe
from ledgersieve.operators.ledger import (
    explode_known_endpoints,
    filter_complete_transfers,
    filter_payments,
)
from ledgersieve.operators.ordering import top_k_per_group
from ledgersieve.operators.skew import ACCOUNT_COLUMN_PREFIXES, HotKeys
from ledgersieve.schemas import SIDES
from ledgersieve.sources.workspace import snapshot


def with_pair_key(ledger: DataFrame) -> DataFrame:
    """Key complete transfers by unordered account pair. ``is_forward`` is true if ``acct_lo`` pays ``acct_hi``."""
    return filter_complete_transfers(ledger).selectExpr(
        "*",
        "least(from_acct, to_acct) AS acct_lo",
        "greatest(from_acct, to_acct) AS acct_hi",
        "from_acct <= to_acct AS is_forward",
    )


def account_pairs(ledger: DataFrame) -> DataFrame:
    """Aggregate transfers by account pair, with the count and amount in each direction."""
    pairs = (
        with_pair_key(ledger)
        .groupBy("acct_lo", "acct_hi")
        .agg(
            F.expr("count_if(is_forward) AS fwd_cnt"),
            total("txn_amt_ntd", where="is_forward").alias("fwd_amt"),
            F.expr("count_if(NOT is_forward) AS back_cnt"),
            total("txn_amt_ntd", where="NOT is_forward").alias("back_amt"),
        )
    )
    return pairs.withColumn(
        "is_mutual", F.expr("(fwd_cnt > 0 AND back_cnt > 0) OR acct_lo = acct_hi")
    )


def flag_one_way(ledger: DataFrame, mode: str = "non_self") -> DataFrame:
    """Return one row per account and distinct partner, with ``pays``, ``is_paid`` and ``is_one_way`` flags.

    ``mode`` is a ``RiskSettings.one_way_mode``. Both directions of a pair share a grouping key, which finds
    the reverse transfer without a self-join. Transfers with a null counterparty produce a row in which all
    three flags are false, so every account in the ledger appears in the output.
    """
    if mode not in ONE_WAY_MODES:
        raise ValueError(f"mode must be one of {ONE_WAY_MODES}")
    pairs = ledger.groupBy(
        F.least(*ACCOUNT_COLUMN_PREFIXES).alias("lo"),
        F.greatest(*ACCOUNT_COLUMN_PREFIXES).alias("hi"),
    ).agg(
        F.expr("bool_or((from_acct <= to_acct) IS TRUE) AS upwards"),
        F.expr("bool_or((from_acct >= to_acct) IS TRUE) AS downwards"),
    )
    return pairs.selectExpr(
        "stack(2, lo, hi, upwards, downwards, nullif(hi, lo), lo, downwards, upwards)"
        " AS (acct, partner, pays, is_paid)",
        f"{'lo <> hi' if mode == 'non_self' else 'upwards <> downwards'} AS is_one_way",
    ).filter("acct IS NOT NULL")


def partner_counts(ledger: DataFrame, mode: str = "non_self") -> DataFrame:
    """Compute each account's total partner count, one-way partner count and one-way ratio on both sides."""
    agg_exprs = []
    for side, direction_flag in zip(SIDES, ("pays", "is_paid")):
        total_sql = f"count_if({direction_flag})"
        one_way_sql = f"count_if({direction_flag} AND is_one_way)"
        agg_exprs += [
            f"{total_sql} AS {side}_total_partners",
            f"{one_way_sql} AS {side}_oneway_partners",
            f"{one_way_sql} / greatest({total_sql}, 1) AS {side}_oneway_ratio",
        ]
    return flag_one_way(ledger, mode).groupBy("acct").agg(*map(F.expr, agg_exprs))


def top_counterparties(ledger: DataFrame, alerts: DataFrame, k: int = 3) -> DataFrame:
    """Return each account's top ``k`` payees and payers by amount, with their share of that side's total.

    Amounts are rounded to five decimal places for ranking, so floating-point error cannot break a true tie.
    """
    pairs = filter_payments(ledger).groupBy("from_acct", "to_acct")
    pairs = snapshot(
        pairs.agg(F.expr("count(*) AS n_rows"), F.expr("sum(txn_amt_ntd) AS amt_sum"))
    )
    flows = explode_known_endpoints(pairs)
    sort_order = [F.round("amt_sum", 5).desc(), F.asc("partner")]
    top_partners = top_k_per_group(
        flows.drop("from_acct", "to_acct"),
        ["acct", "side"],
        sort_order,
        k,
        "partner_rank",
    )
    side_totals = flows.groupBy("acct", "side").agg(
        F.expr("sum(amt_sum) AS side_total")
    )
    shares = top_partners.join(side_totals.hint("merge"), ["acct", "side"])
    return flag_members_skew_safe(
        shares, alerts, "partner_alerted", on="partner", hubs=HotKeys(pairs)
    ).selectExpr(
        "acct",
        "side",
        "partner_rank",
        "partner",
        "n_rows",
        "amt_sum",
        "try_divide(amt_sum, side_total) AS amt_share",
        "partner_alerted",
    )
