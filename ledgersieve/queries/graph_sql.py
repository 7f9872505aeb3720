"""DuckDB SQL for the candidate graph and for inference with the stored encoder."""

from ledgersieve.queries.common_sql import CANDIDATES, GUARDED_LEDGER, GUARDED_SIDES

CANDIDATE_NEIGHBOURS = f"""
SELECT acct, acct IN ({CANDIDATES}) AS is_candidate,
       count(DISTINCT partner) FILTER (side = 'from') AS candidate_payees,
       count(DISTINCT partner) FILTER (side = 'to') AS candidate_payers
FROM ({GUARDED_SIDES}) WHERE partner IN ({CANDIDATES})
GROUP BY acct
"""

GRAPH_ACCOUNTS = f"{CANDIDATES} UNION SELECT acct FROM ({CANDIDATE_NEIGHBOURS})"

GRAPH_TRANSFERS = f"""
WITH members AS MATERIALIZED ({GRAPH_ACCOUNTS})
SELECT * FROM ({GUARDED_LEDGER}) WHERE from_acct IN (FROM members) AND to_acct IN (FROM members)
"""

NODE_DEGREES = f"""
WITH edges AS MATERIALIZED ({GRAPH_TRANSFERS})
SELECT acct, acct IN ({CANDIDATES}) AS is_candidate,
       (SELECT count(*) FROM edges WHERE from_acct = n.acct) AS out_deg,
       (SELECT count(*) FROM edges WHERE to_acct = n.acct) AS in_deg
FROM ({GRAPH_ACCOUNTS}) n
"""

EDGE_ATTRIBUTES = f"""
SELECT from_acct, to_acct, txn_amt_ntd,
       list_transform(channels, lambda c: (c IS NOT DISTINCT FROM channel_type)::DOUBLE) AS channel_onehot
FROM ({GRAPH_TRANSFERS}), (SELECT list_sort(list_distinct(list(channel_type))) AS channels FROM ({GUARDED_LEDGER}))
"""

CHANNEL_MIX = f"""
SELECT (row_number() OVER (ORDER BY channel_type) - 1)::INT AS channel_position, channel_type, n_transfers,
       coalesce(n_edges, 0) AS n_edges, coalesce(amt_sum, 0) AS amt_sum
FROM (SELECT channel_type, count(*) AS n_transfers FROM ({GUARDED_LEDGER}) WHERE channel_type IS NOT NULL GROUP BY 1)
LEFT JOIN (SELECT channel_type, count(*) AS n_edges, sum(txn_amt_ntd) AS amt_sum FROM ({GRAPH_TRANSFERS}) GROUP BY 1)
USING (channel_type)
"""

_GRAPH = f"""
edges AS MATERIALIZED (SELECT from_acct, to_acct FROM ({GRAPH_TRANSFERS})),
x0 AS MATERIALIZED (SELECT acct, [out_deg, in_deg]::DOUBLE[] AS x FROM ({NODE_DEGREES})),
norms AS MATERIALIZED (
    SELECT acct, 1 + (SELECT count(*) FROM edges WHERE to_acct = acct AND from_acct <> to_acct) AS d FROM x0
),
links AS MATERIALIZED (
    SELECT from_acct, to_acct, sum(1 / sqrt(u.d * v.d)) AS weight
    FROM (FROM edges WHERE from_acct <> to_acct UNION ALL SELECT acct, acct FROM x0)
    JOIN norms u ON u.acct = from_acct JOIN norms v ON v.acct = to_acct
    GROUP BY ALL
)
"""


def _projection_sql(layer_no: int) -> str:
    """Build SQL for the layer's parameters and its output ``u`` before batch normalisation, per node and dimension."""
    return f"""
    SELECT acct, p.* EXCLUDE (weights), list_dot_product(s, weights) + bias AS u
    FROM (
        SELECT acct, list(mixed ORDER BY position) AS s
        FROM (
            SELECT to_acct AS acct, position, sum(weight * component) AS mixed
            FROM links JOIN (
                SELECT acct, unnest(x) AS component, generate_subscripts(x, 1) AS position FROM x{layer_no - 1}
            ) ON acct = from_acct
            GROUP BY 1, 2
        ) GROUP BY acct
    ), encoder_params p
    WHERE layer_no = {layer_no}
    """


def _layer_cte(layer_no: int) -> str:
    output_expr = "gamma * (u - running_mean) / sqrt(running_var + 0.00001) + beta"
    output_expr = f"greatest({output_expr}, 0)" if layer_no < 3 else output_expr
    layer_sql = f"SELECT acct, list({output_expr} ORDER BY dim) AS x FROM ({_projection_sql(layer_no)}) GROUP BY acct"
    return f"x{layer_no} AS MATERIALIZED ({layer_sql})"


_ENCODER_CTES = f"WITH {_GRAPH}, {_layer_cte(1)}, {_layer_cte(2)}, {_layer_cte(3)}"

GRAPH_CONVOLUTION = f"WITH {_GRAPH} SELECT acct, list(u ORDER BY dim) AS h FROM ({_projection_sql(1)}) GROUP BY acct"

NORMALISED_NODE_FEATURES = f"""
WITH {_GRAPH}
SELECT acct, list(h ORDER BY dim) AS h
FROM (
    SELECT acct, dim, gamma * (u - avg(u) OVER nodes) / sqrt(var_pop(u) OVER nodes + 0.00001) + beta AS h
    FROM ({_projection_sql(1)}) WINDOW nodes AS (PARTITION BY dim)
) GROUP BY acct
"""

NODE_EMBEDDINGS = f"{_ENCODER_CTES} SELECT acct, x AS embedding FROM x3"

ACCOUNT_EMBEDDINGS = f"""
{_ENCODER_CTES}
SELECT acct, x IS NOT NULL AS in_graph, coalesce(x, repeat([0::DOUBLE], 64)) AS embedding
FROM (SELECT acct FROM ({GUARDED_SIDES}) UNION SELECT acct FROM targets WHERE acct IS NOT NULL)
LEFT JOIN x3 USING (acct)
"""

EDGE_SMOOTHNESS_LOSS = f"""
{_ENCODER_CTES}
SELECT count(*) AS n_edges, coalesce(avg(list_distance(u.x, v.x) ** 2) / 64, 0) AS loss
FROM edges JOIN x3 u ON u.acct = from_acct JOIN x3 v ON v.acct = to_acct
"""
