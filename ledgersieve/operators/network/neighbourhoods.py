"""Patterns among an account's direct neighbours, computed without enumerating a hub's neighbour pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgersieve.functions.aggregates import total
from ledgersieve.operators.accounts import (
    distinct_accounts,
    flag_members_skew_safe,
    flag_members,
)
from ledgersieve.operators.ledger import (
    filter_non_self_transfers,
    explode_known_endpoints,
    filter_payments,
)
from ledgersieve.operators.partners import account_pairs
from ledgersieve.operators.skew import HotKeys, LookupTable
from ledgersieve.sources.workspace import snapshot


def find_three_cycles(ledger: DataFrame, alerts: DataFrame) -> DataFrame:
    """Find all directed payment cycles through three accounts, each rotated to start at its minimum account.

    Accounts are ranked by degree, and each adjacency list holds only higher-ranked neighbours. This bounds a list
    to sqrt(2 * number of edges) entries and leaves a hub's nearly empty. Each cycle is found exactly once, at the
    edge between its two lower-ranked accounts, by intersecting their adjacency lists.
    """
    edges = snapshot(
        filter_payments(ledger)
        .groupBy("from_acct", "to_acct")
        .agg(F.sum("txn_amt_ntd").alias("amt"))
    )
    hot_keys = HotKeys(edges)
    degrees = flag_members(
        explode_known_endpoints(edges).groupBy("acct").agg(F.expr("count(*) AS legs")),
        alerts,
        "alerted",
    )
    ranked_edges = LookupTable(degrees).attach_each(edges, hot=hot_keys)
    ranked_edges = ranked_edges.selectExpr(
        "*",
        "from_legs < to_legs OR from_legs = to_legs AND from_acct < to_acct AS upwards",
    )
    neighbour_map_sql = "map_from_entries(collect_list(if({}, ({side}_acct, (amt, {side}_alerted AS alerted)), NULL)))".format
    adjacency = ranked_edges.groupBy(
        F.expr("if(upwards, from_acct, to_acct) AS acct")
    ).agg(
        F.expr("bool_or(if(upwards, from_alerted, to_alerted)) AS alerted"),
        F.expr(neighbour_map_sql("upwards", side="to")).alias("payees"),
        F.expr(neighbour_map_sql("NOT upwards", side="from")).alias("payers"),
    )
    rotations_sql = "array(from_acct, to_acct, third), array(to_acct, third, from_acct), array(third, from_acct, to_acct)"
    return (
        LookupTable(adjacency)
        .attach_each(edges, how="inner", hot=hot_keys)
        .withColumn(
            "third",
            F.expr(
                "explode(array_intersect(map_keys(to_payees), map_keys(from_payers)))"
            ),
        )
        .selectExpr(
            f"least({rotations_sql}) AS ring",
            "least(amt, to_payees[third].amt, from_payers[third].amt) AS min_leg_amt",
            "int(from_alerted) + int(to_alerted) + int(to_payees[third].alerted) AS n_alerted",
        )
        .selectExpr(
            "ring[0] AS acct_a",
            "ring[1] AS acct_b",
            "ring[2] AS acct_c",
            "min_leg_amt",
            "n_alerted",
        )
    )


def alert_exposure(
    ledger: DataFrame, alerts: DataFrame, targets: DataFrame
) -> DataFrame:
    """Summarise each target's transfers with alerted partners and count partners linking it to other alerted accounts.

    Linking partners are identified from per-account counts of alerted partners, which avoids enumerating two-hop paths.
    """
    targets = distinct_accounts(targets)
    pairs = snapshot(account_pairs(filter_non_self_transfers(ledger)))
    hot_keys = HotKeys(pairs, ["acct_lo", "acct_hi"])
    partners = pairs.selectExpr(
        "stack(2, acct_lo, acct_hi, fwd_amt, back_amt, acct_hi, acct_lo, back_amt, fwd_amt)"
        " AS (acct, partner, amt_to, amt_from)"
    )
    partners = snapshot(
        flag_members_skew_safe(
            partners, alerts, "partner_alerted", on="partner", hubs=hot_keys
        )
    )
    exposure_lookup = LookupTable(
        partners.filter("partner_alerted")
        .groupBy("acct")
        .agg(F.expr("count(*) AS partner_exposure"))
    )
    target_partners = LookupTable(flag_members(targets, alerts, "is_alerted")).attach(
        partners, how="inner", hot=hot_keys
    )
    exposure = (
        exposure_lookup.attach(target_partners, on="partner", hot=hot_keys)
        .groupBy("acct")
        .agg(
            F.expr("count(*) AS n_partners"),
            F.expr("count_if(partner_alerted) AS alerted_partners"),
            F.expr(
                "count_if(NOT partner_alerted AND partner_exposure > int(is_alerted)) AS linking_partners"
            ),
            total("amt_to", where="partner_alerted").alias("amt_to_alerted"),
            total("amt_from", where="partner_alerted").alias("amt_from_alerted"),
        )
    )
    return targets.join(exposure, "acct", "left").fillna(0)
