"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from ledgersieve.queries.common_sql import (
    ALERT_DAYS,
    CONVERTED_LEDGER,
    GUARDED_LEDGER,
    GUARDED_SIDES,
    unpivot_sides_sql,
    timestamp_sql,
)
from ledgersieve.queries.deliveries_sql import DELIVERED_TRANSFERS

GUARDED_TRANSFERS = f"""
SELECT from_acct, to_acct, txn_date, currency_type, channel_type, txn_amt_ntd, txn_hour FROM ({GUARDED_LEDGER})
"""

CONTROL_TOTALS = f"""
SELECT txn_date, count(*) AS n_rows, count(DISTINCT file_id) AS n_files, coalesce(sum(txn_amt_ntd), 0) AS amt_sum
FROM ({DELIVERED_TRANSFERS}) GROUP BY txn_date
"""

POST_ALERT_HITS = f"""
SELECT acct, alert_day, count(*) AS n_hits, coalesce(sum(txn_amt_ntd), 0) AS hit_amt, max(txn_date) AS last_hit_day
FROM ({unpivot_sides_sql(CONVERTED_LEDGER)}) JOIN ({ALERT_DAYS}) USING (acct)
WHERE txn_date >= alert_day AND (side = 'from' OR from_acct IS DISTINCT FROM to_acct)
GROUP BY acct, alert_day
"""

ACCOUNT_PROFILES = f"""
SELECT acct, side, count(*) AS n_rows, count(txn_amt_ntd) AS txn_cnt, coalesce(sum(txn_amt_ntd), 0) AS amt_sum,
       coalesce(avg(txn_amt_ntd), 0) AS amt_mean, coalesce(stddev_samp(txn_amt_ntd), 0) AS amt_std,
       count(DISTINCT channel_type) AS ch_nuniq,
       count(*) FILTER (txn_hour NOT BETWEEN 9 AND 18) / count(*) AS off_hours_ratio,
       count(*) FILTER (txn_amt_ntd < 1000) / count(*) AS small_ratio
FROM ({GUARDED_SIDES}) GROUP BY acct, side
"""

HOURLY_RISK_VOLUME = f"""
SELECT {timestamp_sql("txn_date::BIGINT * 86400 + txn_hour * 3600")} AS hour_start, channel_type, count(*) AS n_rows,
       coalesce(sum(txn_amt_ntd), 0) AS amt_sum, count(*) FILTER (is_high_risk) AS n_high_risk,
       count(*) FILTER (coalesce(from_acct_type <> to_acct_type, true)) AS n_cross_bank
FROM ({CONVERTED_LEDGER}) LEFT JOIN currency_risks USING (currency_type) WHERE txn_date IS NOT NULL GROUP BY 1, 2
"""

PARTNER_PAIRS = """
WITH pairs AS (
    SELECT from_acct, to_acct, count(*) AS n_rows, min(txn_date) AS first_day, max(txn_date) AS last_day
    FROM transfers WHERE from_acct <> to_acct AND txn_date IS NOT NULL GROUP BY 1, 2
)
SELECT p.*, if(r.first_day IS NULL, NULL, greatest(p.first_day, r.first_day)) AS mutual_since
FROM pairs p LEFT JOIN pairs r ON r.from_acct = p.to_acct AND r.to_acct = p.from_acct
"""

PAYMENT_SESSIONS = f"""
WITH gaps AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY from_acct ORDER BY instant) AS gap
    FROM ({CONVERTED_LEDGER}) WHERE from_acct IS NOT NULL AND instant IS NOT NULL
)
SELECT from_acct AS acct, {timestamp_sql("min(instant)")} AS first_at, {timestamp_sql("max(instant)")} AS last_at,
       count(*) AS n_rows, coalesce(sum(txn_amt_ntd), 0) AS amt_sum
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY from_acct ORDER BY instant) AS sitting FROM gaps)
GROUP BY from_acct, sitting HAVING count(*) >= 3
"""
