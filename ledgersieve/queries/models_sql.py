"""DuckDB SQL for training class sizes, class weights and feature drift."""

from ledgersieve.queries.common_sql import LABELLED_ACCOUNTS
from ledgersieve.queries.deliveries_sql import DELIVERED_TRANSFERS
from ledgersieve.queries.features_sql import ACCOUNT_FEATURES

CLASS_BALANCE_WEIGHTS = f"""
WITH sizes AS (
    SELECT count(*) AS n, count(*) FILTER (label = 1) AS p, (n + 4) // 5 AS v,
           coalesce(floor(v * p / nullif(n, 0) + 0.5), 0)::BIGINT AS vp
    FROM ({LABELLED_ACCOUNTS})
)
SELECT 0 AS label, n - p AS n_accounts, n - p - (v - vp) AS n_train, v - vp AS n_validation, 1::DOUBLE AS weight
FROM sizes
UNION ALL SELECT 1, p, p - vp, vp, if(p > vp, sqrt((n - p - (v - vp)) / (p - vp + 0.00001::DOUBLE)), 1) FROM sizes
"""

# Recompute the account features with the delivered rows appended to ``transfers`` and all amounts already in NTD.
_CURRENT_FEATURES = f"""
WITH combined AS MATERIALIZED (
    SELECT t.* REPLACE (txn_amt * coalesce(ntd_rate, 1) AS txn_amt)
    FROM transfers t LEFT JOIN fx_rates r ON r.currency_type = t.currency_type
    UNION ALL BY NAME
    SELECT * EXCLUDE (file_id, txn_amt, txn_amt_ntd), txn_amt_ntd AS txn_amt FROM ({DELIVERED_TRANSFERS})
)
FROM (
    WITH transfers AS (FROM combined), fx_rates AS (SELECT '' AS currency_type, 1::DOUBLE AS ntd_rate)
    FROM ({ACCOUNT_FEATURES})
)
"""

FEATURE_DRIFT = f"""
WITH accounts AS (
    SELECT 'training' AS stage, COLUMNS(* EXCLUDE (acct, label))::DOUBLE FROM ({ACCOUNT_FEATURES})
    UNION ALL SELECT 'current', COLUMNS(* EXCLUDE (acct, label))::DOUBLE FROM ({_CURRENT_FEATURES})
    UNION ALL BY NAME SELECT 'listed' AS stage
),
cells AS MATERIALIZED (FROM accounts UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE stage)))),
deciles AS (
    SELECT feature, [ordered[ceil(k * len(ordered) / 10)::BIGINT] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT feature, list(amount ORDER BY amount) FILTER (stage = 'training') AS ordered FROM cells GROUP BY 1)
),
bins AS (
    SELECT feature, bin,
           count(*) FILTER (stage = 'training' AND own_bin = bin) AS n_training,
           count(*) FILTER (stage = 'current' AND own_bin = bin) AS n_current,
           greatest(n_training / greatest(count(*) FILTER (stage = 'training'), 1), 0.0001) AS p,
           greatest(n_current / greatest(count(*) FILTER (stage = 'current'), 1), 0.0001) AS q
    FROM (SELECT *, len([c FOR c IN cuts IF amount - c > 0.000001]) AS own_bin FROM cells JOIN deciles USING (feature)),
         range(10) numbers(bin)
    GROUP BY feature, bin
)
SELECT feature, list(n_training ORDER BY bin) AS training_counts, list(n_current ORDER BY bin) AS current_counts,
       if(sum(n_training) > 0, sum((q - p) * ln(q / p)), NULL) AS psi
FROM bins GROUP BY feature
"""
