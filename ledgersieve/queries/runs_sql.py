"""DuckDB SQL for the thresholds, decisions and metrics of logged screening runs."""

from ledgersieve.queries.common_sql import ALERTED, CONVERTED_LEDGER, unpivot_sides_sql

_SCORES = f"""
SELECT *, coalesce(acct IN ({ALERTED}), false)::INT AS label, least(greatest(score, 0.000001), 0.999999) AS clipped
FROM run_scores
"""

_VALIDATION = f"""
SELECT *, sum(label) OVER downwards::BIGINT AS tp, sum(1 - label) OVER downwards::BIGINT AS fp,
       sum(label) OVER (PARTITION BY run_id) AS positives, sum(1 - label) OVER (PARTITION BY run_id) AS negatives,
       sum(1 - label) OVER (PARTITION BY run_id, score) AS tied_negatives
FROM ({_SCORES}) WHERE cohort = 'validation'
WINDOW downwards AS (PARTITION BY run_id ORDER BY score DESC)
"""

PRECISION_RECALL_CURVE = f"""
SELECT *, 2 * "precision" * recall / ("precision" + recall + 1e-10) AS f1
FROM (
    SELECT DISTINCT run_id, score AS threshold, tp, fp, tp / (tp + fp) AS "precision",
           coalesce(tp / nullif(positives, 0), 1) AS recall
    FROM ({_VALIDATION})
)
"""

VALIDATION_METRICS = f"""
SELECT run_id, count(*) AS n_rows, sum(label)::BIGINT AS n_positive,
       avg((negatives - fp + tied_negatives / 2) / nullif(negatives, 0)) FILTER (label = 1) AS roc_auc,
       avg(tp / (tp + fp)) FILTER (label = 1) AS average_precision,
       avg(-ln(if(label = 1, clipped, 1 - clipped))) AS log_loss,
       (SELECT max(f1) FROM ({PRECISION_RECALL_CURVE}) c WHERE c.run_id = v.run_id) AS best_f1
FROM ({_VALIDATION}) v GROUP BY run_id
"""

SCORE_CALIBRATION = f"""
SELECT run_id, least(floor(score * 10), 9)::INT AS band,
       count(*) FILTER (cohort = 'validation') AS n_validation,
       count(*) FILTER (cohort = 'validation' AND label = 1) AS n_positive,
       avg(score) FILTER (cohort = 'validation') AS mean_score,
       n_positive / nullif(n_validation, 0) AS positive_rate,
       count(*) FILTER (cohort = 'target') AS n_target
FROM ({_SCORES}) WHERE cohort IN ('validation', 'target') GROUP BY 1, 2
"""

THRESHOLD_SWEEP = f"""
WITH grid AS (
    SELECT run_id, i::INT AS grid_index, 0.1::DOUBLE + i * (0.8::DOUBLE / 499) AS threshold
    FROM (SELECT DISTINCT run_id FROM run_scores), range(500) points(i)
),
counted AS (
    SELECT g.*, count(s.score) AS alert_cnt
    FROM grid g LEFT JOIN (FROM ({_SCORES}) WHERE cohort = 'target') s ON s.run_id = g.run_id AND clipped >= threshold
    GROUP BY ALL
)
SELECT g.*, coalesce(f1, 0) AS f1
FROM counted g ASOF LEFT JOIN ({PRECISION_RECALL_CURVE}) c ON g.run_id = c.run_id AND g.threshold >= c.threshold
"""

ALERT_THRESHOLDS = f"""
WITH winners AS (
    SELECT *, f1 - if(alert_cnt IN (165, 170), 0.015::DOUBLE, 0) AS adjusted_f1
    FROM ({THRESHOLD_SWEEP}) WHERE alert_cnt BETWEEN 165 AND 170 AND adjusted_f1 > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY adjusted_f1 DESC, threshold) = 1
)
SELECT run_id, coalesce(threshold, 0.3) AS threshold, coalesce(alert_cnt, at_fallback) AS alert_cnt, adjusted_f1,
       adjusted_f1 IS NULL AS used_fallback
FROM (SELECT run_id, count(*) FILTER (cohort = 'target' AND score >= 0.3) AS at_fallback FROM run_scores GROUP BY 1)
LEFT JOIN winners USING (run_id)
"""

BUDGET_CHANGES = f"""
WITH rules(version, fewest, most, fewest_preferred, most_preferred) AS (
    VALUES ('published', 165, 170, 166, 169), ('draft', 195, 205, 198, 202)
),
winners AS (
    SELECT *, f1 - if(alert_cnt BETWEEN fewest_preferred AND most_preferred, 0, 0.015::DOUBLE) AS adjusted_f1
    FROM ({THRESHOLD_SWEEP}), rules WHERE alert_cnt BETWEEN fewest AND most AND adjusted_f1 > 0
    QUALIFY row_number() OVER (PARTITION BY run_id, version ORDER BY adjusted_f1 DESC, threshold) = 1
),
chosen AS (
    SELECT run_id, max(threshold) FILTER (version = 'published') AS standard,
           max(threshold) FILTER (version = 'draft') AS wider
    FROM winners GROUP BY run_id
)
SELECT run_id, acct, count(*) FILTER (clipped >= coalesce(standard, 0.3)) AS published_flags,
       count(*) FILTER (clipped >= coalesce(wider, 0.3)) AS draft_flags
FROM ({_SCORES}) LEFT JOIN chosen USING (run_id)
WHERE cohort = 'target' GROUP BY run_id, acct HAVING published_flags <> draft_flags
"""

THRESHOLD_CONFUSION = f"""
SELECT run_id, threshold, hits AS tp, false_alarms AS fp, fn, tn,
       coalesce(2 * hits / nullif(2 * hits + false_alarms + fn, 0), 0) AS f1, best_f1
FROM (
    SELECT run_id, threshold,
           count(*) FILTER (label = 1 AND score >= threshold) AS hits,
           count(*) FILTER (label = 0 AND score >= threshold) AS false_alarms,
           count(*) FILTER (label = 1 AND score < threshold) AS fn,
           count(*) FILTER (label = 0 AND score < threshold) AS tn,
           coalesce(max(2 * tp / (tp + fp + positives)), 0) AS best_f1
    FROM ({ALERT_THRESHOLDS}) LEFT JOIN ({_VALIDATION}) USING (run_id) GROUP BY 1, 2
)
"""

DECISIONS = f"""
SELECT run_id, acct, (clipped >= threshold)::INT AS label
FROM ({_SCORES}) JOIN ({ALERT_THRESHOLDS}) USING (run_id) WHERE cohort = 'target'
"""

DECISION_REGISTER = f"""
SELECT acct, count(DISTINCT run_id) AS n_runs, count(DISTINCT run_id) FILTER (label = 1) AS n_flagged,
       min(run_id) FILTER (label = 1) AS first_flagged_run, max(run_id) AS latest_run,
       first(label ORDER BY run_id DESC, label DESC) AS latest_label
FROM ({DECISIONS}) WHERE acct IS NOT NULL GROUP BY acct
"""

REVIEW_QUEUE = f"""
WITH queue AS (
    SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY max(score) DESC, acct)::INT AS queue_rank,
           acct, max(score) AS score
    FROM run_scores WHERE cohort = 'target' AND acct IS NOT NULL AND acct NOT IN ({ALERTED})
    GROUP BY run_id, acct
),
ledger AS ({CONVERTED_LEDGER})
SELECT *, (SELECT coalesce(sum(txn_amt_ntd), 0) FROM ledger WHERE from_acct = acct) AS sent_amt,
       (SELECT coalesce(sum(txn_amt_ntd), 0) FROM ledger WHERE to_acct = acct) AS received_amt
FROM queue WHERE queue_rank <= 170
"""

CASE_EVIDENCE = f"""
SELECT acct, latest_run AS run_id, side, partner AS counterparty,
       if(side IS NULL, NULL, coalesce(partner IN ({ALERTED}), false)) AS counterparty_alerted,
       txn_date, txn_time, txn_amt_ntd,
       if(instant IS NULL, NULL, coalesce(sum(txn_amt_ntd) FILTER (side = 'from') OVER so_far, 0)) AS sent_so_far,
       if(instant IS NULL, NULL, coalesce(sum(txn_amt_ntd) FILTER (side = 'to') OVER so_far, 0)) AS received_so_far
FROM (FROM ({DECISION_REGISTER}) WHERE latest_label = 1) LEFT JOIN ({unpivot_sides_sql(CONVERTED_LEDGER)}) USING (acct)
WINDOW so_far AS (PARTITION BY acct ORDER BY instant NULLS LAST)
"""
