"""DuckDB SQL for the deterministic network analyses."""

from collections.abc import Callable

from ledgersieve.queries.common_sql import (
    ALERTED,
    GUARDED_LEDGER,
    GUARDED_SIDES,
    PAYMENTS,
    unpivot_sides_sql,
    timestamp_sql,
)

_GUARDED_NETWORK_CTES = f"""
nodes AS MATERIALIZED (SELECT DISTINCT acct FROM ({GUARDED_SIDES})),
edges AS MATERIALIZED (SELECT from_acct, to_acct FROM ({GUARDED_LEDGER}) WHERE from_acct <> to_acct)
"""

_FULL_NETWORK_CTES = f"""
sides AS MATERIALIZED (SELECT DISTINCT acct, partner FROM ({unpivot_sides_sql("FROM transfers")})),
nodes AS MATERIALIZED (SELECT DISTINCT acct FROM sides)
"""


def _unroll_ctes(n_steps: int, build_step: Callable[[int], str]) -> str:
    return ", ".join(build_step(i) for i in range(1, n_steps + 1))


def _pagerank_step(i: int) -> str:
    return f"""
    r{i} AS MATERIALIZED (
        SELECT n.acct, (0.15 + 0.85 * unspent) / (SELECT count(*) FROM nodes) + 0.85 * coalesce(received, 0) AS pagerank
        FROM nodes n
        LEFT JOIN (
            SELECT to_acct, sum(pagerank / n_out) AS received FROM shares JOIN r{i - 1} ON acct = from_acct GROUP BY 1
        ) ON to_acct = n.acct,
        (SELECT coalesce(sum(pagerank), 0) AS unspent FROM r{i - 1} WHERE acct NOT IN (SELECT from_acct FROM edges))
    )"""


PAGERANK = f"""
WITH {_GUARDED_NETWORK_CTES},
shares AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY from_acct) AS n_out FROM edges),
r0 AS (SELECT acct, 1 / (SELECT count(*) FROM nodes) AS pagerank FROM nodes), {_unroll_ctes(20, _pagerank_step)}
FROM r20
"""


def _centrality_step(i: int) -> str:
    normalized_score = "sum(score) / sum(sum(score)) OVER () AS score"
    return f"""
    c{i} AS MATERIALIZED (SELECT to_acct AS acct, {normalized_score} FROM pairs JOIN d{i - 1} ON acct = from_acct GROUP BY 1),
    d{i} AS MATERIALIZED (SELECT from_acct AS acct, {normalized_score} FROM pairs JOIN c{i} ON acct = to_acct GROUP BY 1)"""


COLLECTOR_DISTRIBUTOR_SCORES = f"""
WITH {_GUARDED_NETWORK_CTES}, pairs AS MATERIALIZED (SELECT DISTINCT * FROM edges),
d0 AS (SELECT acct, 1::DOUBLE AS score FROM nodes), {_unroll_ctes(10, _centrality_step)}
SELECT acct, coalesce(c10.score, 0) AS collector_score, coalesce(d10.score, 0) AS distributor_score
FROM nodes LEFT JOIN c10 USING (acct) LEFT JOIN d10 USING (acct)
"""


def _risk_step(i: int) -> str:
    return f"""
    r{i} AS MATERIALIZED (
        SELECT n.acct, n.is_alerted, if(n.is_alerted, 1, coalesce(0.85 * avg(p.risk), 0)) AS risk
        FROM r0 n LEFT JOIN links l ON l.acct = n.acct LEFT JOIN r{i - 1} p ON p.acct = l.partner GROUP BY 1, 2
    )"""


PROPAGATED_RISK = f"""
WITH {_GUARDED_NETWORK_CTES}, links AS MATERIALIZED ({unpivot_sides_sql("FROM edges")}),
marked AS (SELECT acct, acct IN ({ALERTED}) AS is_alerted FROM nodes),
r0 AS MATERIALIZED (SELECT *, is_alerted::DOUBLE AS risk FROM marked),
{_unroll_ctes(10, _risk_step)}
FROM r10
"""

CONNECTED_GROUPS = f"""
WITH RECURSIVE {_FULL_NETWORK_CTES},
labels(acct, group_id) USING KEY (acct) AS (
    SELECT acct, acct FROM nodes
    UNION ALL
    SELECT partner, offered
    FROM (SELECT partner, min(group_id) AS offered FROM labels JOIN sides USING (acct) GROUP BY partner)
    JOIN recurring.labels known ON known.acct = partner
    WHERE offered < known.group_id
)
SELECT acct, group_id, group_size, n_alerted
FROM labels JOIN (
    SELECT group_id, count(*) AS group_size, count(*) FILTER (acct IN ({ALERTED})) AS n_alerted FROM labels GROUP BY 1
) USING (group_id)
"""

HOPS_TO_NEAREST_ALERT = f"""
WITH RECURSIVE {_FULL_NETWORK_CTES},
reached(acct, hops, nearest_alert) USING KEY (acct) AS (
    SELECT acct, 0, acct FROM nodes WHERE acct IN ({ALERTED})
    UNION ALL
    SELECT partner, min(hops) + 1, min(nearest_alert)
    FROM reached JOIN sides USING (acct) WHERE partner NOT IN (SELECT acct FROM recurring.reached) GROUP BY 1
)
FROM nodes LEFT JOIN reached USING (acct)
"""


def _chain_step(i: int) -> str:
    return f"""
    h{i + 1} AS MATERIALIZED (
        SELECT to_acct, instant, {i + 1} AS hops FROM timed t
        WHERE EXISTS (FROM h{i} p WHERE p.to_acct = t.from_acct AND p.instant < t.instant)
    )"""


TRACED_FUNDS = f"""
WITH timed AS MATERIALIZED (FROM ({PAYMENTS}) WHERE instant IS NOT NULL),
h1 AS MATERIALIZED (SELECT to_acct, instant, 1 AS hops FROM timed WHERE from_acct IN ({ALERTED})),
{_unroll_ctes(3, _chain_step)}
SELECT to_acct AS acct, min(hops) AS min_hops, {timestamp_sql("min(instant)")} AS first_reached
FROM (FROM h1 UNION ALL FROM h2 UNION ALL FROM h3 UNION ALL FROM h4) WHERE to_acct NOT IN ({ALERTED}) GROUP BY 1
"""

THREE_CYCLES = f"""
WITH legs AS MATERIALIZED (
    SELECT from_acct, to_acct, sum(txn_amt_ntd) AS amt, (from_acct IN ({ALERTED}))::INT AS alerted
    FROM ({PAYMENTS}) GROUP BY 1, 2
)
SELECT a.from_acct AS acct_a, b.from_acct AS acct_b, c.from_acct AS acct_c, least(a.amt, b.amt, c.amt) AS min_leg_amt,
       a.alerted + b.alerted + c.alerted AS n_alerted
FROM legs a JOIN legs b ON b.from_acct = a.to_acct JOIN legs c ON c.from_acct = b.to_acct AND c.to_acct = a.from_acct
WHERE a.from_acct < a.to_acct AND c.to_acct < c.from_acct
"""

TARGET_ALERT_EXPOSURE = f"""
WITH moves AS MATERIALIZED (
    SELECT *, partner IN ({ALERTED}) AS with_alerted FROM ({GUARDED_SIDES}) WHERE acct <> partner
),
exposed AS (SELECT DISTINCT acct, partner FROM moves WHERE with_alerted),
judged AS (
    SELECT m.*, EXISTS (FROM exposed e WHERE e.acct = m.partner AND e.partner <> m.acct) AS is_link
    FROM moves m WHERE acct IN (SELECT acct FROM targets)
)
SELECT acct, count(DISTINCT partner) AS n_partners, count(DISTINCT partner) FILTER (with_alerted) AS alerted_partners,
       count(DISTINCT partner) FILTER (is_link AND NOT with_alerted) AS linking_partners,
       coalesce(sum(txn_amt_ntd) FILTER (with_alerted AND side = 'from'), 0) AS amt_to_alerted,
       coalesce(sum(txn_amt_ntd) FILTER (with_alerted AND side = 'to'), 0) AS amt_from_alerted
FROM (SELECT DISTINCT acct FROM targets WHERE acct IS NOT NULL) LEFT JOIN judged USING (acct) GROUP BY acct
"""
