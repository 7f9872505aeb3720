"""DuckDB SQL for the exact values that the approximate queries estimate."""

from ledgersieve.queries.common_sql import (
    CANDIDATES,
    GUARDED_LEDGER,
    GUARDED_SIDES,
    unpivot_sides_sql,
)

_ALL_SIDES = unpivot_sides_sql("FROM transfers")

EXACT_PARTNER_COUNTS = f"""
SELECT acct, side, count(*) AS n_rows, count(DISTINCT partner) AS partners
FROM ({GUARDED_SIDES}) WHERE partner IS NOT NULL GROUP BY acct, side
"""

SORTED_AMOUNTS = f"""
SELECT channel_type, touches_alert, list(txn_amt_ntd ORDER BY txn_amt_ntd) AS amounts
FROM ({GUARDED_LEDGER}) WHERE txn_amt_ntd IS NOT NULL GROUP BY ALL
"""

EXACT_ACCOUNT_ROWS = f"""
SELECT side, acct, count(*) AS n_rows, sum(count(*)) OVER (PARTITION BY side)::BIGINT AS side_rows
FROM ({_ALL_SIDES}) GROUP BY side, acct
"""

EXACT_TWO_HOP_REACH = f"""
WITH near AS MATERIALIZED (
    SELECT acct, partner FROM ({GUARDED_SIDES}) WHERE acct <> partner UNION SELECT acct, acct FROM ({CANDIDATES})
)
SELECT a.acct, count(DISTINCT a.partner) - 1 AS n_neighbours, count(DISTINCT b.partner) AS reach
FROM near a JOIN near b ON b.acct = a.partner WHERE a.acct IN ({CANDIDATES}) GROUP BY a.acct
"""

EXACT_ACTIVE_ACCOUNTS = f"""
SELECT d.txn_date, n_rows, count(DISTINCT acct) FILTER (a.txn_date = d.txn_date) AS active_day,
       count(DISTINCT acct) FILTER (a.txn_date > d.txn_date - 7) AS active_week, count(DISTINCT acct) AS active_ever
FROM (SELECT txn_date, count(*) AS n_rows FROM transfers WHERE txn_date IS NOT NULL GROUP BY 1) d
LEFT JOIN (SELECT DISTINCT acct, txn_date FROM ({_ALL_SIDES})) a ON a.txn_date <= d.txn_date
GROUP BY 1, 2
"""
