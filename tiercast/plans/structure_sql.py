"""DuckDB SQL equivalents of the ``structure`` jobs."""

from tiercast.plans.inputs_sql import (
    BACKTEST_ORIGIN,
    FUTURE_ORIGIN,
    HORIZONS,
    LEAF_ID,
    NODES,
    SALES,
    STORE_ID,
)

RECENT_ROWS = """
origins AS (SELECT DISTINCT round_date FROM leaf_forecasts),
recent AS (
    SELECT round_date, store, dept, count(*) AS n_recent
    FROM sales JOIN origins ON ds BETWEEN round_date - 55 AND round_date GROUP BY ALL
)"""

HIERARCHY_ROLLUP_SQL = (
    f"WITH {NODES} SELECT unique_id, ds, node_level, parent_id, y, n_rows FROM nodes"
)

SERIES_IDS_SQL = f"""
WITH {NODES}
SELECT DISTINCT unique_id, parent_id, node_level, store || '_' || dept AS series_key, store, dept FROM nodes
"""

SUMMING_MATRIX_SQL = f"""
WITH {SALES},
edges AS (
    SELECT unnest(['Total', {STORE_ID}, {LEAF_ID}]) AS unique_id, {LEAF_ID} AS leaf_id,
           unnest(['total', 'store', 'leaf']) AS node_level, store, dept
    FROM (SELECT DISTINCT store, dept FROM sales)
)
SELECT *, count(*) OVER (PARTITION BY unique_id) AS n_leaves FROM edges
"""

TOP_VOLUME_SERIES_SQL = f"""
WITH {NODES},
volumes AS (SELECT node_level, unique_id, store, dept, sum(y) AS volume FROM nodes WHERE store IS NOT NULL GROUP BY ALL)
SELECT node_level,
       row_number() OVER (PARTITION BY node_level ORDER BY round(volume, 2) DESC, store, dept)::INT AS volume_rank,
       unique_id, volume
FROM volumes QUALIFY volume_rank = 1
"""

SERIES_OBSERVATION_COUNTS_SQL = f"""
WITH {SALES}
SELECT store || '_' || dept AS series_key, count(*) AS n_rows, count(DISTINCT ds) AS n_weeks, min(ds) AS first_ds,
       max(ds) AS last_ds, (max(ds) - min(ds)) // 7 + 1 - count(DISTINCT ds) AS missing_weeks
FROM sales GROUP BY store, dept
"""

RATIO_SPLIT_DATE_SQL = f"""
WITH {NODES},
spans AS (
    SELECT unique_id, min(ds) AS first_ds, max(ds) AS last_ds,
           min(ds) + ((max(ds) - min(ds)) * 9 // 10)::INT AS split_date
    FROM nodes GROUP BY unique_id
)
SELECT spans.*, count(*) FILTER (ds <= split_date) AS n_train, count(*) FILTER (ds > split_date) AS n_valid
FROM spans JOIN nodes USING (unique_id) GROUP BY ALL
"""

FUTURE_CALENDAR_SQL = f"""
WITH {NODES}, {HORIZONS},
histories AS (
    SELECT round_date, unique_id, count(*) AS n_history, max(ds) AS last_ds
    FROM nodes JOIN (VALUES ({BACKTEST_ORIGIN}), ({FUTURE_ORIGIN})) origins(round_date) ON ds <= round_date GROUP BY ALL
)
SELECT round_date, unique_id, horizon, round_date + 7 * horizon AS ds, n_history, last_ds FROM histories, horizons
"""

INELIGIBLE_SERIES_SQL = f"""
WITH {SALES}, {RECENT_ROWS}
SELECT round_date, store, dept, n_recent AS recent_rows, 'few_rows' AS reason FROM recent WHERE n_recent < 8
UNION
SELECT round_date, store, dept, 0, 'not_seen' FROM leaf_forecasts ANTI JOIN recent USING (round_date, store, dept)
"""

FILTER_SERIES_SQL = f"""
WITH {NODES}, {RECENT_ROWS}
SELECT round_date, unique_id, ds, store || '_' || dept AS series_key, y
FROM nodes JOIN origins ON ds BETWEEN round_date - 55 AND round_date LEFT JOIN recent USING (round_date, store, dept)
WHERE node_level <> 'leaf' OR n_recent >= 8
"""

EXACT_ACTIVE_SERIES_SQL = f"""
WITH {SALES}
SELECT week AS ds, count(*) AS n_rows, count(DISTINCT (store, dept)) AS active_leaves,
       count(DISTINCT store) AS active_stores
FROM sales JOIN (SELECT DISTINCT ds AS week FROM sales) ON sales.ds BETWEEN week - 55 AND week GROUP BY week
"""
