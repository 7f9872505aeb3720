"""DuckDB SQL for the stages of the screening job that do not involve model training."""

from ledgersieve.queries.common_sql import GUARDED_LEDGER, LABELLED_ACCOUNTS
from ledgersieve.queries.graph_sql import GRAPH_ACCOUNTS, GRAPH_TRANSFERS

PREPARED_LEDGER = f"""
SELECT from_acct, from_acct_type, to_acct, to_acct_type, is_self_txn, txn_amt, txn_date, txn_time, currency_type,
       channel_type, txn_amt_ntd, txn_hour, DATE '2025-01-01' + txn_date AS txn_date_converted,
       DATE '2025-01-01' + from_day AS from_event, DATE '2025-01-01' + to_day AS to_event
FROM ({GUARDED_LEDGER})
"""

RESUMED_RUN_SIZES = f"""
WITH accounts AS ({LABELLED_ACCOUNTS})
SELECT 'transfers' AS item, count(*) AS n_rows, true AS reused FROM transfers
UNION ALL SELECT 'alerts', count(*), true FROM alerts
UNION ALL SELECT 'targets', count(*), true FROM targets
UNION ALL SELECT 'guarded_ledger', count(*), true FROM ({GUARDED_LEDGER})
UNION ALL SELECT 'account_features', count(*), true FROM accounts
UNION ALL SELECT 'label_0', count(*), true FROM accounts WHERE label = 0
UNION ALL SELECT 'label_1', count(*), true FROM accounts WHERE label = 1
UNION ALL SELECT 'graph_nodes', count(*), false FROM ({GRAPH_ACCOUNTS})
UNION ALL SELECT 'graph_edges', count(*), false FROM ({GRAPH_TRANSFERS})
"""

BLIND_TARGETS = f"""
WITH withheld AS MATERIALIZED (FROM alerts SEMI JOIN targets USING (acct)),
remaining AS MATERIALIZED (FROM alerts ANTI JOIN targets USING (acct)),
seen AS (
    WITH alerts AS (FROM remaining)
    SELECT acct, count(*) AS n_guarded
    FROM (SELECT unnest(list_distinct([from_acct, to_acct])) AS acct FROM ({GUARDED_LEDGER})) GROUP BY acct
)
SELECT acct, coalesce(acct IN (SELECT acct FROM withheld), false)::INT AS was_alerted,
       coalesce(n_guarded, 0) AS n_guarded
FROM targets LEFT JOIN seen USING (acct)
"""
