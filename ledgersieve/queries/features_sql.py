"""DuckDB SQL for the feature queries."""

from ledgersieve.queries.common_sql import (
    ALERTED,
    GUARDED_LEDGER,
    GUARDED_SIDES,
    unpivot_sides_sql,
)

_RISK_SIGNALS = f"""
SELECT g.*,
       coalesce(cur.is_high_risk, false)::INT AS is_high_risk_curr,
       coalesce(cur.risk_score, 1) AS curr_country_risk,
       (txn_hour NOT BETWEEN 9 AND 18)::INT AS is_safe_hour,
       coalesce(cha.risk_score, 0.5) AS channel_risk_score,
       coalesce(from_acct_type <> to_acct_type, true)::INT AS is_cross_bank,
       coalesce(txn_amt_ntd < 1000, false)::INT AS is_small_txn
FROM ({GUARDED_LEDGER}) g
LEFT JOIN currency_risks cur ON cur.currency_type = g.currency_type
LEFT JOIN channel_risks cha ON cha.channel_type = g.channel_type
"""


def _profile_sql(**aggregations: str) -> str:
    """Build SQL that returns one row per account with each aggregation for both sides, filling nulls with 0."""
    agg_exprs = ", ".join(f"{expr} AS {name}" for name, expr in aggregations.items())
    side_aliases = (("from", "paid"), ("to", "got"))
    columns = ", ".join(
        f"coalesce({alias}.{name}, 0) AS {side}_{name}"
        for side, alias in side_aliases
        for name in aggregations
    )
    return f"""
    WITH sides AS (SELECT acct, side, {agg_exprs} FROM ({unpivot_sides_sql(_RISK_SIGNALS)}) GROUP BY acct, side)
    SELECT acct, {columns}
    FROM (FROM sides WHERE side = 'from') paid FULL JOIN (FROM sides WHERE side = 'to') got USING (acct)
    """


def _round_four_places_sql(expr: str) -> str:
    return f"round_even(({expr}) * 10000, 0) / 10000"


TRANSFER_RISK_FLAGS = f"""
SELECT from_acct, to_acct, txn_date, txn_amt_ntd, is_high_risk_curr, curr_country_risk, is_safe_hour,
       channel_risk_score, is_cross_bank, is_small_txn
FROM ({_RISK_SIGNALS})
"""

_FLOWS = _profile_sql(
    txn_cnt="count(txn_amt_ntd)",
    amt_sum="sum(txn_amt_ntd)",
    amt_mean="avg(txn_amt_ntd)",
    amt_std="stddev_samp(txn_amt_ntd)",
    hour_mean="sum(txn_hour)::DOUBLE / count(*)",
    ch_nuniq="count(DISTINCT channel_type)",
    curr_nuniq="count(DISTINCT currency_type)",
)

ACCOUNT_FLOW_PROFILE = f"""
SELECT *, from_amt_sum - to_amt_sum AS net_amt, coalesce(to_amt_sum / nullif(from_amt_sum + 0.001, 0), 0) AS io_ratio
FROM ({_FLOWS})
"""

_COUNTRY_RISK = "sum(curr_country_risk::DECIMAL(18, 8))::DOUBLE"

CURRENCY_RISK_PROFILE = _profile_sql(
    is_high_risk_curr_mean=_round_four_places_sql(
        "sum(is_high_risk_curr)::DOUBLE / count(*)"
    ),
    is_high_risk_curr_sum="sum(is_high_risk_curr)::BIGINT",
    is_high_risk_curr_nuniq="count(DISTINCT is_high_risk_curr)",
    curr_country_risk_mean=_round_four_places_sql(f"{_COUNTRY_RISK} / count(*)"),
    curr_country_risk_sum=_round_four_places_sql(_COUNTRY_RISK),
)

PARTNER_PROFILE = _profile_sql(
    total_partners="count(DISTINCT partner)",
    oneway_partners="count(DISTINCT nullif(partner, acct))",
    oneway_ratio="count(DISTINCT nullif(partner, acct)) / greatest(count(DISTINCT partner), 1)",
)

BEHAVIOUR_RISK_PROFILE = _profile_sql(
    is_safe_hour_ratio="avg(is_safe_hour::DOUBLE)",
    is_safe_hour_cnt="sum(is_safe_hour)::BIGINT",
    channel_risk_mean="avg(channel_risk_score)",
    channel_risk_sum="sum(channel_risk_score)",
    is_cross_bank_ratio="avg(is_cross_bank::DOUBLE)",
    is_cross_bank_cnt="sum(is_cross_bank)::BIGINT",
    small_ratio="avg(is_small_txn::DOUBLE)",
    small_cnt="sum(is_small_txn)::BIGINT",
)

ACCOUNT_FEATURES = f"""
SELECT *, (acct IN ({ALERTED}))::INT AS label
FROM ({ACCOUNT_FLOW_PROFILE}) JOIN ({CURRENCY_RISK_PROFILE}) USING (acct)
JOIN ({PARTNER_PROFILE}) USING (acct) JOIN ({BEHAVIOUR_RISK_PROFILE}) USING (acct)
"""

_CATEGORIES = "(category_value FOR category IN (is_self_txn, from_acct_type, to_acct_type, channel_type))"

ACCOUNT_CATEGORY_COUNTS = f"""
SELECT acct, side, category, category_value, count(*) AS n_rows
FROM ({GUARDED_SIDES}) UNPIVOT {_CATEGORIES} GROUP BY ALL
"""

UNRECIPROCATED_PARTNERS = f"""
WITH links AS (SELECT DISTINCT acct, side, partner FROM ({GUARDED_SIDES}) WHERE partner IS NOT NULL)
SELECT a.acct,
       count(*) FILTER (a.side = 'from') AS n_payees,
       count(*) FILTER (a.side = 'to') AS n_payers,
       count(*) FILTER (a.side = 'from' AND b.acct IS NULL) AS oneway_payees,
       count(*) FILTER (a.side = 'to' AND b.acct IS NULL) AS oneway_payers,
       oneway_payees / greatest(n_payees, 1) AS from_oneway_ratio,
       oneway_payers / greatest(n_payers, 1) AS to_oneway_ratio
FROM links a LEFT JOIN links b ON b.acct = a.acct AND b.partner = a.partner AND b.side <> a.side
GROUP BY a.acct
"""

ACCOUNT_PAIRS = f"""
SELECT least(from_acct, to_acct) AS acct_lo, greatest(from_acct, to_acct) AS acct_hi,
       count(*) FILTER (from_acct <= to_acct) AS fwd_cnt,
       coalesce(sum(txn_amt_ntd) FILTER (from_acct <= to_acct), 0) AS fwd_amt,
       count(*) FILTER (from_acct > to_acct) AS back_cnt,
       coalesce(sum(txn_amt_ntd) FILTER (from_acct > to_acct), 0) AS back_amt,
       (fwd_cnt > 0 AND back_cnt > 0) OR acct_lo = acct_hi AS is_mutual
FROM ({GUARDED_LEDGER}) WHERE from_acct IS NOT NULL AND to_acct IS NOT NULL
GROUP BY 1, 2
"""

_FEATURES_LONG = f"""
UNPIVOT (SELECT acct, label, COLUMNS(* EXCLUDE (acct, label))::DOUBLE FROM ({ACCOUNT_FEATURES}))
ON COLUMNS(* EXCLUDE (acct, label)) INTO NAME feature VALUE amount
"""

CATEGORY_VOCABULARY = f"""
SELECT category, category_value, (row_number() OVER (ORDER BY category, category_value) - 1)::INT AS position,
       count(*) AS n_transfers
FROM ({GUARDED_LEDGER}) UNPIVOT {_CATEGORIES} GROUP BY category, category_value
"""

_MATRIX_ENTRIES = f"""
WITH named AS MATERIALIZED ({_FEATURES_LONG}),
vocabulary AS (SELECT DISTINCT category, category_value FROM ({GUARDED_LEDGER}) UNPIVOT {_CATEGORIES}),
counted AS (
    SELECT acct, label, side || '_' || category || '_' || category_value AS feature, coalesce(n_rows, 0) AS amount
    FROM (FROM (SELECT DISTINCT acct, label FROM named), vocabulary, (VALUES ('from'), ('to')) sides(side))
    LEFT JOIN ({ACCOUNT_CATEGORY_COUNTS}) USING (acct, side, category, category_value)
)
FROM named UNION ALL FROM counted
"""

MODEL_MATRIX = f"SELECT acct, label, list(amount ORDER BY feature) AS features FROM ({_MATRIX_ENTRIES}) GROUP BY ALL"

FEATURE_OCCUPANCY = f"""
WITH cells AS MATERIALIZED ({_MATRIX_ENTRIES}),
names AS (
    SELECT feature FROM cells
    UNION SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (acct, label) FROM ({ACCOUNT_FEATURES}))
)
SELECT (row_number() OVER (ORDER BY feature) - 1)::INT AS position, feature, count(acct) AS n_accounts,
       count(*) FILTER (label = 1) AS n_alerted
FROM names LEFT JOIN (FROM cells WHERE abs(amount) > 1e-6) USING (feature) GROUP BY feature
"""

TARGET_SCORING_FRAME = f"""
WITH matrix AS MATERIALIZED ({MODEL_MATRIX})
SELECT t.acct, m.acct IS NOT NULL AS has_history,
       coalesce(m.features, repeat([0::DOUBLE], (SELECT coalesce(max(len(features)), 48) FROM matrix))) AS features
FROM targets t LEFT JOIN matrix m ON m.acct = t.acct
"""

FEATURE_SEPARATION = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY amount)
              + (count(*) OVER (PARTITION BY feature, amount) - 1) / 2 AS mid_rank
    FROM ({_FEATURES_LONG})
)
SELECT feature, avg(amount) FILTER (label = 1) AS mean_positive, avg(amount) FILTER (label = 0) AS mean_negative,
       (avg(mid_rank) FILTER (label = 1) - (sum(label) + 1) / 2) / nullif(sum(1 - label), 0) AS roc_auc
FROM ranked GROUP BY feature
"""
