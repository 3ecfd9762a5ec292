"""DuckDB SQL equivalents of the ``leaf_models`` jobs that do not require a fitted model."""

from tiercast.plans.inputs_sql import BACKTEST_ORIGIN, HORIZONS, NODES, STORE_ID

_DRAWS = """
steps AS (
    SELECT store, dept, round_date, sample_no, generate_subscripts(draws, 1)::INT AS horizon, unnest(draws)::DOUBLE AS x
    FROM (SELECT DISTINCT * FROM forecast_paths)
)"""

_SUMMARY = """round_date, horizon, round_date + 7 * horizon AS ds, count(*) AS n_samples, greatest(avg(x), 0) AS yhat,
       greatest(quantile_cont(x, 0.2), 0) AS p_20, greatest(quantile_cont(x, 0.8), 0) AS p_80"""

FALLBACK_FORECAST_SQL = f"""
WITH {NODES}, {HORIZONS},
histories AS (
    SELECT store, dept, count(*) AS n_rows, min(ds) AS first_ds, max(ds) AS last_ds, avg(y) AS mean_y,
           avg(y) FILTER (t > n - 3) AS mean_of_3, arg_max(y, ds) AS last_y
    FROM training WHERE node_level = 'leaf' GROUP BY store, dept
),
ruled AS (
    SELECT *, CASE WHEN n_rows IS NULL THEN 'no_history'
                   WHEN {BACKTEST_ORIGIN} - last_ds >= 63 THEN 'stale'
                   WHEN n_rows < horizon THEN 'under_horizon'
                   WHEN n_rows < 5 THEN 'short'
                   WHEN (last_ds - first_ds) // 7 + 1 > n_rows + 4 THEN 'gappy'
                   ELSE 'model' END AS rule_name
    FROM (SELECT DISTINCT store, dept FROM sales) LEFT JOIN histories USING (store, dept), horizons
)
SELECT store, dept, horizon, {BACKTEST_ORIGIN} + 7 * horizon AS ds, coalesce(n_rows, 0) AS n, rule_name,
       CASE rule_name WHEN 'under_horizon' THEN mean_y WHEN 'short' THEN mean_of_3 WHEN 'gappy' THEN last_y
                      WHEN 'model' THEN NULL ELSE 0 END AS yhat
FROM ruled
"""

SAMPLE_QUANTILES_SQL = f"WITH {_DRAWS} SELECT store, dept, {_SUMMARY} FROM steps WHERE x IS NOT NULL GROUP BY ALL"

HIERARCHY_PATH_QUANTILES_SQL = f"""
WITH {_DRAWS},
scenarios AS (
    SELECT unique_id, round_date, horizon, sample_no, sum(x) AS x
    FROM (SELECT *, unnest(['Total', {STORE_ID}]) AS unique_id FROM steps WHERE x IS NOT NULL) GROUP BY ALL
)
SELECT unique_id, {_SUMMARY} FROM scenarios GROUP BY ALL
"""
