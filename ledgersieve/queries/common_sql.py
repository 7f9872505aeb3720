"""DuckDB SQL for the intermediate results shared by many queries."""

ALERT_DAYS = "SELECT acct, min(event_date) AS alert_day FROM alerts WHERE acct IS NOT NULL GROUP BY acct"

ALERTED = "SELECT acct FROM alerts WHERE acct IS NOT NULL"

CANDIDATES = f"{ALERTED} UNION SELECT acct FROM targets WHERE acct IS NOT NULL"

CONVERTED_LEDGER = """
SELECT t.*,
       txn_amt * coalesce(ntd_rate, 1) AS txn_amt_ntd,
       coalesce(regexp_full_match(txn_time, '([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?'), false) AS has_time,
       CASE WHEN has_time THEN list_transform(string_split(txn_time, ':'), lambda part: part::INT) END AS clock,
       coalesce(clock[1], 12) AS txn_hour,
       txn_date::BIGINT * 86400 + clock[1] * 3600 + clock[2] * 60 + coalesce(clock[3], 0) AS instant
FROM transfers t LEFT JOIN fx_rates r ON r.currency_type = t.currency_type
"""

GUARDED_LEDGER = f"""
SELECT l.*, payer.alert_day AS from_day, payee.alert_day AS to_day,
       payer.acct IS NOT NULL OR payee.acct IS NOT NULL AS touches_alert
FROM ({CONVERTED_LEDGER}) l
LEFT JOIN ({ALERT_DAYS}) payer ON payer.acct = l.from_acct
LEFT JOIN ({ALERT_DAYS}) payee ON payee.acct = l.to_acct
WHERE (payer.alert_day IS NULL OR txn_date < payer.alert_day)
  AND (payee.alert_day IS NULL OR txn_date < payee.alert_day)
"""

PAYMENTS = (
    f"SELECT * FROM ({CONVERTED_LEDGER}) WHERE from_acct <> to_acct AND txn_amt > 0"
)


def unpivot_sides_sql(ledger_sql: str) -> str:
    """Return SQL that unpivots a ledger into one row per transfer and non-null endpoint."""
    return f"""
    SELECT l.*, side, if(side = 'from', from_acct, to_acct) AS acct, if(side = 'from', to_acct, from_acct) AS partner
    FROM ({ledger_sql}) l, (VALUES ('from'), ('to')) sides(side)
    WHERE if(side = 'from', from_acct, to_acct) IS NOT NULL
    """


def timestamp_sql(offset_seconds: str) -> str:
    """Return SQL that converts an offset in seconds from the base date to a timestamp."""
    return f"TIMESTAMP '2025-01-01' + to_seconds({offset_seconds})"


GUARDED_SIDES = unpivot_sides_sql(GUARDED_LEDGER)

LABELLED_ACCOUNTS = (
    f"SELECT DISTINCT acct, (acct IN ({ALERTED}))::INT AS label FROM ({GUARDED_SIDES})"
)
