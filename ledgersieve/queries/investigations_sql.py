"""DuckDB SQL for the data quality checks and investigation reports."""

from ledgersieve.queries.common_sql import (
    ALERT_DAYS,
    ALERTED,
    CONVERTED_LEDGER,
    GUARDED_LEDGER,
    GUARDED_SIDES,
    PAYMENTS,
    unpivot_sides_sql,
    timestamp_sql,
)
from ledgersieve.queries.graph_sql import GRAPH_ACCOUNTS

_ALL_SIDES = unpivot_sides_sql(CONVERTED_LEDGER)

LEDGER_QUALITY = f"""
WITH counts AS (
    SELECT count(*) - count(from_acct) AS null_payer,
           count(*) - count(to_acct) AS null_payee,
           count(*) - count(txn_amt) AS null_amount,
           count(*) - count(txn_date) AS null_date,
           count(*) - count(from_acct_type || to_acct_type) AS null_bank_code,
           count(*) FILTER (txn_amt <= 0) AS non_positive_amount,
           count(*) FILTER (NOT has_time) AS default_hour,
           count(*) - count(r.ntd_rate) AS default_rate,
           count(*) - count(c.risk_score) AS default_channel_risk,
           count(*) FILTER (from_acct = to_acct) AS self_transfer,
           count(*) FILTER (from_acct = to_acct AND is_self_txn = 'N') AS self_flag_conflict,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers)) AS repeated_row
    FROM ({CONVERTED_LEDGER}) LEFT JOIN fx_rates r USING (currency_type) LEFT JOIN channel_risks c USING (channel_type)
)
SELECT issue, n_rows, n_rows / (SELECT greatest(count(*), 1) FROM transfers) AS share
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME issue VALUE n_rows)
"""

LABEL_LEAKAGE = f"""
WITH seen AS (SELECT acct, count(*) AS n_seen FROM ({_ALL_SIDES}) GROUP BY acct),
kept AS (SELECT acct, count(*) AS n_kept FROM ({GUARDED_SIDES}) GROUP BY acct),
nodes AS ({GRAPH_ACCOUNTS}),
flags AS (
    SELECT acct IN ({ALERTED}) AS is_alerted, coalesce(acct IN (SELECT acct FROM targets), false) AS is_target,
           n_kept IS NOT NULL AS has_history, n_seen IS DISTINCT FROM n_kept AS lost_rows,
           acct IN (FROM nodes) AS in_graph
    FROM (SELECT acct FROM seen UNION FROM nodes) LEFT JOIN seen USING (acct) LEFT JOIN kept USING (acct)
)
SELECT *, count(*) AS n_accounts FROM flags GROUP BY ALL
"""

RISK_VOLUME_CUBE = f"""
SELECT grouping(channel_type, currency_type, txn_hour)::INT AS rolled_up, channel_type, currency_type, txn_hour,
       count(*) AS n_rows, coalesce(sum(txn_amt_ntd), 0) AS amt_sum, count(*) FILTER (touches_alert) AS n_alerted_rows,
       count(DISTINCT from_acct) AS n_payers
FROM ({GUARDED_LEDGER}) GROUP BY CUBE (channel_type, currency_type, txn_hour) HAVING count(*) > 0
"""

POST_ALERT_ACTIVITY = f"""
WITH moves AS (FROM ({_ALL_SIDES}) WHERE side = 'from' OR from_acct IS DISTINCT FROM to_acct)
SELECT acct, alert_day, count(*) FILTER (txn_date < alert_day) AS n_before,
       count(*) FILTER (txn_date >= alert_day) AS n_after, count(side) FILTER (txn_date IS NULL) AS n_undated,
       max(txn_date) AS last_day,
       coalesce(sum(txn_amt_ntd) FILTER (txn_date >= alert_day AND from_acct = acct), 0) AS sent_after,
       coalesce(sum(txn_amt_ntd) FILTER (txn_date >= alert_day AND to_acct = acct), 0) AS received_after
FROM ({ALERT_DAYS}) LEFT JOIN moves USING (acct) WHERE alert_day IS NOT NULL GROUP BY acct, alert_day
"""

ACTIVITY_GAPS = f"""
SELECT acct, side, amt_min, amt_max, len(days) AS active_days, days[1] AS first_day, days[-1] AS last_day,
       list_avg(gaps) AS gap_mean, list_max(gaps) AS gap_max
FROM (
    SELECT *, list_transform(range(1, len(days)), lambda i: days[i + 1] - days[i]) AS gaps
    FROM (
        SELECT acct, side, min(txn_amt_ntd) AS amt_min, max(txn_amt_ntd) AS amt_max,
               list_sort(list_distinct(list(txn_date))) AS days
        FROM ({GUARDED_SIDES}) GROUP BY acct, side
    )
)
"""

POINT_IN_TIME_PROFILES = f"""
SELECT as_of_day, acct,
       count(txn_amt_ntd) FILTER (side = 'from') AS from_txn_cnt,
       coalesce(sum(txn_amt_ntd) FILTER (side = 'from'), 0) AS from_amt_sum,
       count(DISTINCT partner) FILTER (side = 'from') AS from_total_partners,
       count(txn_amt_ntd) FILTER (side = 'to') AS to_txn_cnt,
       coalesce(sum(txn_amt_ntd) FILTER (side = 'to'), 0) AS to_amt_sum,
       count(DISTINCT partner) FILTER (side = 'to') AS to_total_partners,
       coalesce(min(alert_day) <= as_of_day, false)::INT AS label
FROM ({GUARDED_SIDES}) LEFT JOIN ({ALERT_DAYS}) USING (acct)
JOIN (VALUES (30), (60), (90), (120)) days(as_of_day) ON txn_date <= as_of_day
GROUP BY as_of_day, acct
"""

ROLLING_VELOCITY = f"""
WITH moves AS (FROM ({_ALL_SIDES}) WHERE txn_date IS NOT NULL)
SELECT d.acct, d.txn_date, count(*) FILTER (side = 'from') AS sent_cnt, count(*) FILTER (side = 'to') AS received_cnt,
       coalesce(sum(txn_amt_ntd) FILTER (side = 'from'), 0) AS sent_amt,
       coalesce(sum(txn_amt_ntd) FILTER (side = 'to'), 0) AS received_amt,
       count(DISTINCT partner) FILTER (side = 'to') AS n_payers
FROM (SELECT DISTINCT acct, txn_date FROM moves) d
JOIN moves m ON m.acct = d.acct AND m.txn_date BETWEEN d.txn_date - 6 AND d.txn_date
GROUP BY d.acct, d.txn_date
"""

STRUCTURING_BURSTS = f"""
WITH small AS (FROM ({CONVERTED_LEDGER}) WHERE txn_amt_ntd > 0 AND txn_amt_ntd < 1000)
SELECT o.from_acct AS acct, {timestamp_sql("o.instant")} AS window_start, count(*) AS peak_cnt,
       sum(txn_amt_ntd) AS peak_amt
FROM (SELECT DISTINCT from_acct, instant FROM small) o
JOIN small s ON s.from_acct = o.from_acct AND s.instant >= o.instant AND s.instant < o.instant + 86400
GROUP BY o.from_acct, o.instant HAVING count(*) >= 5
QUALIFY row_number() OVER (PARTITION BY o.from_acct ORDER BY count(*) DESC, o.instant) = 1
"""

RAPID_PASS_THROUGH = f"""
WITH timed AS (FROM ({PAYMENTS}) WHERE instant IS NOT NULL)
SELECT p.from_acct AS acct, count(*) AS n_payments, count(*) FILTER (p.instant - r.instant <= 3600) AS n_rapid,
       coalesce(sum(p.txn_amt_ntd) FILTER (p.instant - r.instant <= 3600), 0) AS rapid_amt,
       min(p.instant - r.instant) AS min_gap_seconds
FROM timed p ASOF LEFT JOIN timed r ON r.to_acct = p.from_acct AND p.instant >= r.instant
GROUP BY p.from_acct
"""

TOP_COUNTERPARTIES = f"""
SELECT acct, side,
       row_number() OVER (PARTITION BY acct, side ORDER BY round(amt_sum, 5) DESC, partner)::INT AS partner_rank,
       partner, n_rows, amt_sum, amt_sum / sum(amt_sum) OVER (PARTITION BY acct, side) AS amt_share,
       partner IN ({ALERTED}) AS partner_alerted
FROM (
    SELECT acct, side, partner, count(*) AS n_rows, sum(txn_amt_ntd) AS amt_sum
    FROM ({unpivot_sides_sql(PAYMENTS)}) GROUP BY ALL
)
QUALIFY partner_rank <= 3
"""
