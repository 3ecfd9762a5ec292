"""DuckDB SQL equivalents of the ``reconciliation`` jobs."""

from tiercast.plans.inputs_sql import (
    FORECASTS,
    LEAF_ID,
    NODES,
    RMSE_K,
    STORE_ID,
    WMAPE,
    build_actuals_join_sql,
)
from tiercast.plans.structure_sql import RECENT_ROWS

METHOD_LIST = "base, bottom_up, top_down, middle_out, mint_ols, mint_wls_struct"
CLIPPED_METHODS = ", ".join(
    f"greatest({name}, 0) AS {name}" for name in METHOD_LIST.split(", ")
)


def reconciled(leaf_relation: str) -> str:
    """Build the CTE chain ending in ``reconciled`` from ``leaf_relation``, ``store_rows`` and ``total_rows``.

    Minimum trace (MinT) is solved from its first-order conditions, which give every leaf of a store the same
    adjustment. With n leaves, gap g to the store's base forecast and total-level adjustment e, a store's leaf sum is
    adjusted by n(g - e)/(n + 1) under equal weights and by (g - ne/N)/2 under structural weights.
    """
    return f"""
    l AS (SELECT round_date, ds, store, dept, coalesce(yhat, 0) AS base, yhat IS NOT NULL AS is_own FROM {leaf_relation}),
    s AS (
        SELECT round_date, ds, store, n, leaf_sum, coalesce(yhat, leaf_sum) AS base, yhat IS NOT NULL AS is_own,
               base - leaf_sum AS gap
        FROM (SELECT round_date, ds, store, count(*) AS n, sum(base) AS leaf_sum FROM l GROUP BY ALL)
        LEFT JOIN store_rows USING (round_date, ds, store)
    ),
    t AS (
        SELECT round_date, ds, n, n_stores, leaf_sum, store_sum, coalesce(yhat, leaf_sum) AS base,
               yhat IS NOT NULL AS is_own,
               (leaf_sum + weighted_gap - base) / (1 + weight) AS ols_move,
               ((leaf_sum + store_sum) / 2 - base) / 1.5 AS wls_move
        FROM (SELECT round_date, ds, sum(n)::BIGINT AS n, count(*) AS n_stores, sum(leaf_sum) AS leaf_sum,
                     sum(base) AS store_sum, sum(gap * n / (n + 1)) AS weighted_gap, sum(n / (n + 1)) AS weight
              FROM s GROUP BY ALL)
        LEFT JOIN total_rows USING (round_date, ds)
    ),
    moved AS (
        SELECT s.*, coalesce(t.base * s.base / nullif(store_sum, 0), t.base / n_stores) AS top_down,
               s.n * (gap - t.ols_move) / (s.n + 1) AS ols_move, (gap - s.n * t.wls_move / t.n) / 2 AS wls_move
        FROM s JOIN t USING (round_date, ds)
    ),
    reconciled AS (
        SELECT round_date, 'Total' AS unique_id, ds, 'total' AS node_level, base, leaf_sum, n AS n_leaves, is_own,
               n_stores AS n_children, store_sum AS children_sum, leaf_sum AS bottom_up, base AS top_down,
               store_sum AS middle_out, base + ols_move AS mint_ols, base + wls_move AS mint_wls_struct
        FROM t
        UNION ALL
        SELECT round_date, {STORE_ID}, ds, 'store', base, leaf_sum, n, is_own, n, leaf_sum, leaf_sum, top_down,
               base, leaf_sum + ols_move, leaf_sum + wls_move
        FROM moved
        UNION ALL
        SELECT round_date, {LEAF_ID}, ds, 'leaf', l.base, l.base, 1, l.is_own, NULL, NULL, l.base,
               top_down * coalesce(l.base / nullif(leaf_sum, 0), 1 / n),
               moved.base * coalesce(l.base / nullif(leaf_sum, 0), 1 / n), l.base + ols_move / n, l.base + wls_move / n
        FROM l JOIN moved USING (round_date, ds, store)
    )"""


def build_method_scores_sql(node_relation: str) -> str:
    """Build a query that computes each method's error metrics, per level and pooled."""
    return f"""
    SELECT method, coalesce(node_level, 'all') AS node_level, count(*) AS n, {RMSE_K} AS rmse_k, {WMAPE} AS wmape,
           1 - {WMAPE} AS accuracy
    FROM {node_relation} UNPIVOT (yhat FOR method IN ({METHOD_LIST})) long
    WHERE y IS NOT NULL GROUP BY GROUPING SETS ((method, long.node_level), (method))"""


_NODE_COLUMNS = "round_date, unique_id, ds, node_level"
_UNFILTERED = f"WITH {FORECASTS}, {reconciled('leaf_rows')}"

_PUBLISHED = f"""{NODES}, {FORECASTS}, {RECENT_ROWS},
eligible AS (
    SELECT * FROM leaf_rows LEFT JOIN recent USING (round_date, store, dept)
    WHERE round_date <> DATE '2012-08-03' OR n_recent >= 8
),
{reconciled("eligible")},
published AS ({build_actuals_join_sql(f"(SELECT {_NODE_COLUMNS}, {CLIPPED_METHODS} FROM reconciled)")})"""

_SCORE_COLUMNS = ", ".join(
    f"max({metric}) FILTER (node_level = '{level}') AS {metric}{suffix}"
    for level, suffix in (
        ("all", ""),
        ("total", "_total"),
        ("store", "_store"),
        ("leaf", "_leaf"),
    )
    for metric in ("rmse_k", "wmape", "accuracy")
)

RECONCILE_ALL_SQL = f"WITH {_PUBLISHED} SELECT * FROM published"

RECONCILIATION_SCORECARD_SQL = f"""
WITH {_PUBLISHED},
backtest AS (SELECT * FROM published WHERE round_date = DATE '2012-08-03'),
scores AS (SELECT method, {_SCORE_COLUMNS} FROM ({build_method_scores_sql("backtest")}) GROUP BY method)
SELECT method, row_number() OVER (ORDER BY rmse_k, method)::INT AS rmse_rank, scores.* EXCLUDE (method)
FROM (SELECT unnest(string_split('{METHOD_LIST}', ', ')) AS method) LEFT JOIN scores USING (method)
"""

MIXED_BASE_FORECAST_SQL = f"{_UNFILTERED} SELECT {_NODE_COLUMNS}, base, leaf_sum, n_leaves, is_own FROM reconciled"

COHERENCE_GAPS_SQL = f"""{_UNFILTERED}
SELECT round_date, unique_id, ds, n_children, base, children_sum, base - children_sum AS gap,
       gap / nullif(abs(base), 0) AS rel_gap
FROM reconciled WHERE node_level <> 'leaf'
"""

ATTACH_ANCESTORS_SQL = f"""
WITH {FORECASTS}
SELECT round_date, l.unique_id, ds, {STORE_ID} AS parent_id, l.yhat, s.yhat AS store_yhat, t.yhat AS total_yhat
FROM leaf_rows l LEFT JOIN store_rows s USING (round_date, ds, store) LEFT JOIN total_rows t USING (round_date, ds)
"""

RECONCILE_BOTTOM_UP_SQL = (
    f"{_UNFILTERED} SELECT {_NODE_COLUMNS}, bottom_up AS yhat FROM reconciled"
)

RECONCILE_TOP_DOWN_SQL = (
    f"{_UNFILTERED} SELECT {_NODE_COLUMNS}, base, top_down AS yhat FROM reconciled"
)

RECONCILE_MIDDLE_OUT_SQL = (
    f"{_UNFILTERED} SELECT {_NODE_COLUMNS}, base, middle_out AS yhat FROM reconciled"
)

RECONCILE_MINT_OLS_SQL = (
    f"{_UNFILTERED} SELECT {_NODE_COLUMNS}, base, mint_ols AS yhat FROM reconciled"
)

RECONCILE_MINT_WLS_STRUCT_SQL = f"{_UNFILTERED} SELECT {_NODE_COLUMNS}, base, mint_wls_struct AS yhat, n_leaves FROM reconciled"

RECONCILE_NON_NEGATIVE_SQL = f"""{_UNFILTERED},
lifted AS (
    SELECT round_date, ds, greatest(mint_wls_struct, 0) AS yhat,
           unnest(['Total', 'Total/' || split_part(leaf.unique_id, '/', 2), leaf.unique_id]) AS unique_id
    FROM reconciled leaf WHERE node_level = 'leaf'
)
SELECT {_NODE_COLUMNS}, mint_wls_struct AS unclipped, sum(yhat) AS yhat
FROM reconciled JOIN lifted USING (round_date, ds, unique_id) GROUP BY ALL
"""

STACK_LEVELS_SQL = f"""
WITH {FORECASTS}
SELECT {_NODE_COLUMNS}, yhat FROM (FROM leaf_rows UNION ALL BY NAME FROM store_rows UNION ALL BY NAME FROM total_rows)
"""

PUBLISH_BEST_FORECAST_SQL = f"""
WITH by_method AS (
    UNPIVOT ({RECONCILE_ALL_SQL}) ON bottom_up, top_down, middle_out, mint_ols, mint_wls_struct
    INTO NAME method VALUE yhat
),
scored AS (FROM by_method WHERE round_date = DATE '2012-08-03' AND y IS NOT NULL),
errors AS (SELECT method, sqrt(avg((y - yhat) ^ 2)) AS rmse FROM scored GROUP BY method),
own AS (
    SELECT method, unique_id, sum(abs(y - yhat)) / nullif(sum(abs(y)), 0) AS backtest_wmape FROM scored GROUP BY ALL
)
SELECT round_date, unique_id, ds, node_level, method, yhat, backtest_wmape
FROM by_method LEFT JOIN own USING (method, unique_id)
WHERE round_date = DATE '2012-09-28'
    AND method = (SELECT min(method) FROM errors WHERE rmse <= (SELECT min(rmse) FROM errors) * (1 + 1e-9))
"""
