"""DuckDB SQL for the ingestion and merge queries, computed directly from the archived CSV lines."""

from ledgersieve.queries.common_sql import (
    ALERT_DAYS,
    CONVERTED_LEDGER,
    GUARDED_SIDES,
    unpivot_sides_sql,
)

_VALIDATED_LINES = """
WITH split AS (
    SELECT file_id, line_no, arg_min(feed, line_no) OVER (PARTITION BY file_id) AS feed, line_text,
           list_transform(
               regexp_extract_all(without_mark || ',', '("([^"]|"")*"|[^,]*),', 1),
               lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
           ) AS fields
    FROM (SELECT *, if(line_no = 1, ltrim(line_text, chr(65279)), line_text) AS without_mark FROM csv_lines)
),
named AS (
    SELECT l.*, coalesce(h.fields, []) AS names,
           list_transform(l.fields, lambda f: if(f IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, f)) AS cells
    FROM split l LEFT JOIN split h ON h.file_id = l.file_id AND h.line_no = 1 AND h.line_text <> ''
)
SELECT file_id, feed, names, map(names, list_resize(cells, len(names))) AS cell,
       line_no <> 1 AND line_text <> '' AS is_data,
       if(feed = 'transfers', ['from_acct', 'to_acct', 'txn_amt', 'txn_date', 'txn_time'], ['acct']) AS required,
       list_has_all(names, required) AS accepted,
       accepted AND len(cells) <= len(names)
           AND coalesce(regexp_full_match(cell['txn_amt'], '-?[0-9]+([.][0-9]+)?'), true)
           AND coalesce(regexp_full_match(cell['txn_date'], '-?[0-9]{1,5}'), true)
           AND coalesce(regexp_full_match(cell['event_date'], '-?[0-9]{1,5}'), true) AS is_good
FROM named
"""


def _valid_lines_sql(feed: str) -> str:
    return f"SELECT * FROM ({_VALIDATED_LINES}) WHERE feed = '{feed}' AND is_data AND is_good"


def _guarded_ledger_sql(ledger_sql: str, alerts_sql: str) -> str:
    return f"""
    SELECT * FROM ({ledger_sql}) l
    ANTI JOIN ({alerts_sql}) a ON a.acct = l.from_acct AND a.event_date <= coalesce(l.txn_date, 2147483647)
    ANTI JOIN ({alerts_sql}) b ON b.acct = l.to_acct AND b.event_date <= coalesce(l.txn_date, 2147483647)
    """


FILE_REPORT = f"""
SELECT file_id, feed, accepted, len(names)::INT AS n_cols,
       count(*) FILTER (is_data AND is_good) AS n_rows, count(*) FILTER (is_data AND NOT is_good) AS n_bad
FROM ({_VALIDATED_LINES}) GROUP BY ALL
"""

DELIVERED_TRANSFERS = f"""
SELECT file_id,
       cell['from_acct'] AS from_acct,
       if('from_acct_type' IN names, cell['from_acct_type'], '00') AS from_acct_type,
       cell['to_acct'] AS to_acct,
       if('to_acct_type' IN names, cell['to_acct_type'], '00') AS to_acct_type,
       if('is_self_txn' IN names, cell['is_self_txn'], 'UNK') AS is_self_txn,
       try_cast(cell['txn_amt'] AS DOUBLE) AS txn_amt,
       try_cast(cell['txn_date'] AS INT) AS txn_date,
       cell['txn_time'] AS txn_time,
       cell['currency_type'] AS currency_type,
       if('channel_type' IN names, cell['channel_type'], 'UNK') AS channel_type,
       txn_amt * coalesce(ntd_rate, 1) AS txn_amt_ntd
FROM ({_valid_lines_sql("transfers")})
LEFT JOIN fx_rates r ON r.currency_type = cell[if('currency_type' IN names, 'currency_type', 'currency')]
"""

DELIVERED_ALERTS = f"""
SELECT file_id, cell['acct'] AS acct, try_cast(cell['event_date'] AS INT) AS event_date,
       DATE '2025-01-01' + event_date AS event_date_converted
FROM ({_valid_lines_sql("alerts")})
"""

DELIVERED_TARGETS = (
    f"SELECT file_id, cell['acct'] AS acct FROM ({_valid_lines_sql('targets')})"
)

DELIVERED_ACCOUNT_PROFILES = f"""
SELECT acct,
       count(txn_amt_ntd) FILTER (side = 'from') AS from_txn_cnt,
       coalesce(sum(txn_amt_ntd) FILTER (side = 'from'), 0) AS from_amt_sum,
       count(txn_amt_ntd) FILTER (side = 'to') AS to_txn_cnt,
       coalesce(sum(txn_amt_ntd) FILTER (side = 'to'), 0) AS to_amt_sum,
       from_amt_sum - to_amt_sum AS net_amt,
       coalesce(acct IN (SELECT acct FROM ({DELIVERED_ALERTS})), false)::INT AS label,
       coalesce(acct IN (SELECT acct FROM ({DELIVERED_TARGETS})), false) AS is_target
FROM ({unpivot_sides_sql(_guarded_ledger_sql(DELIVERED_TRANSFERS, DELIVERED_ALERTS))}) GROUP BY acct
"""

_ALL_TRANSFERS = " UNION ALL ".join(
    f"SELECT from_acct, to_acct, txn_date, txn_amt_ntd FROM ({source_sql})"
    for source_sql in (CONVERTED_LEDGER, DELIVERED_TRANSFERS)
)

MERGED_ACCOUNT_STATISTICS = f"""
SELECT acct, side, count(txn_amt_ntd) AS txn_cnt, coalesce(sum(txn_amt_ntd), 0) AS amt_sum,
       coalesce(avg(txn_amt_ntd), 0) AS amt_mean, coalesce(stddev_samp(txn_amt_ntd), 0) AS amt_std,
       count(DISTINCT partner) AS total_partners
FROM ({unpivot_sides_sql(_guarded_ledger_sql(_ALL_TRANSFERS, "FROM alerts"))}) GROUP BY acct, side
"""

MERGED_ALERT_REGISTER = f"""
SELECT acct, event_date, known.alert_day AS previous_event_date,
       CASE WHEN known.acct IS NULL THEN 'inserted'
            WHEN event_date IS DISTINCT FROM known.alert_day THEN 'updated' ELSE 'unchanged' END AS outcome
FROM (
    SELECT acct, min(event_date) AS event_date
    FROM (SELECT acct, event_date FROM alerts UNION ALL SELECT acct, event_date FROM ({DELIVERED_ALERTS}))
    WHERE acct IS NOT NULL GROUP BY acct
) LEFT JOIN ({ALERT_DAYS}) known USING (acct)
"""

RETRACTED_ACCOUNTS = f"""
WITH days AS (SELECT acct, min(event_date) AS alert_day FROM ({DELIVERED_ALERTS}) GROUP BY acct),
judged AS (
    SELECT s.acct, txn_amt_ntd, least(a.alert_day, b.alert_day) <= coalesce(txn_date, 2147483647) AS is_removed
    FROM ({GUARDED_SIDES}) s LEFT JOIN days a ON a.acct = from_acct LEFT JOIN days b ON b.acct = to_acct
    WHERE side = 'from' OR from_acct IS DISTINCT FROM to_acct
)
SELECT acct, count(*) AS rows_before, count(*) FILTER (is_removed) AS rows_removed,
       coalesce(sum(txn_amt_ntd) FILTER (is_removed), 0) AS amt_removed
FROM judged GROUP BY acct HAVING rows_removed > 0
"""
