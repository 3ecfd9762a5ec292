"""DuckDB reference queries for the ``evaluation`` jobs."""

from tiercast.plans.inputs_sql import (
    BACKTEST_ORIGIN,
    DENSE_PANEL,
    FORECASTS,
    HORIZONS,
    LEAF_ID,
    NODES,
    RMSE_K,
    SALES,
    STORE_ID,
    WMAPE,
    build_actuals_join_sql,
)
from tiercast.plans.model_inputs_sql import EXPANDING_FOLDS
from tiercast.plans.reconciliation_sql import (
    CLIPPED_METHODS,
    build_method_scores_sql,
    reconciled,
)

_ALL_LEVELS = "(FROM leaf_rows UNION ALL BY NAME FROM store_rows UNION ALL BY NAME FROM total_rows)"
_SCORED = f"""WITH {NODES}, {FORECASTS},
scored AS (SELECT *, ((ds - round_date) // 7)::INT AS horizon FROM ({build_actuals_join_sql(_ALL_LEVELS)}))"""

_RESULTS = """
results AS (
    SELECT file_name, store, horizon, unnest(['EN', 'RF', 'XGB', 'LGBM']) AS learner, round_date, ds, weekly_sales AS y,
           unnest([prediction_en, prediction_rf, prediction_xgb, prediction_lgbm]) AS yhat,
           unnest([tuning_time_en, tuning_time_rf, tuning_time_xgb, tuning_time_lgbm]) AS tuning_time
    FROM (SELECT DISTINCT * FROM run_results WHERE contains(file_name, 'CV'))
),
board AS (
    SELECT file_name, learner, count(*) AS n_rows,
           1 - coalesce(sum(abs(y - yhat)), 0) / nullif(sum(abs(y)), 0) AS weighted_accuracy,
           avg(1 - abs(y - yhat) / nullif(y, 0)) AS mean_accuracy, coalesce(sum(tuning_time), 0) AS tuning_time,
           coalesce(weighted_accuracy > 0.9 AND mean_accuracy > 0.9, false) AS qualifies
    FROM results WHERE y IS NOT NULL GROUP BY file_name, learner
)"""

ATTACH_ACTUALS_SQL = f"""{_SCORED}
SELECT round_date, unique_id, ds, node_level, yhat, y, 1 - abs(y - yhat) / nullif(y, 0) AS row_accuracy FROM scored
"""

NODE_ERROR_METRICS_SQL = f"""{_SCORED}
SELECT round_date, unique_id, node_level, count(*) AS n, {WMAPE} AS wmape, {RMSE_K} AS rmse_k, 1 - {WMAPE} AS accuracy
FROM scored WHERE y + yhat IS NOT NULL GROUP BY ALL
"""

ACCURACY_BY_HORIZON_SQL = f"""{_SCORED}
SELECT node_level, horizon, count(*) AS n, {WMAPE} AS wmape, {RMSE_K} AS rmse_k,
       sum(yhat - y) / nullif(sum(abs(y)), 0) AS bias
FROM scored WHERE y + yhat IS NOT NULL GROUP BY ALL
"""

INTERVAL_COVERAGE_SQL = f"""{_SCORED}
SELECT round_date, horizon, count(*) AS n, count(*) FILTER (y < p_20) AS n_below,
       count(*) FILTER (y BETWEEN p_20 AND p_80) AS n_inside, n - n_below - n_inside AS n_above,
       n_inside / n AS coverage, avg(p_80 - p_20) AS mean_width
FROM scored WHERE y + p_20 + p_80 IS NOT NULL GROUP BY round_date, horizon
"""

AGGREGATE_LEAF_FORECASTS_SQL = f"""{_SCORED}
SELECT store, round_date, ds, count(*) AS n_leaves, coalesce(sum(yhat), 0) AS yhat, coalesce(sum(p_20), 0) AS p_20_sum,
       coalesce(sum(p_80), 0) AS p_80_sum, sum(y) AS y
FROM scored WHERE node_level = 'leaf' GROUP BY ALL
"""

ROLLING_ORIGIN_BACKTEST_SQL = f"""
WITH {NODES}, {HORIZONS}, {EXPANDING_FOLDS},
naive AS (
    SELECT folds.node_level, horizon, folds.y, unnest(['mean', 'last_3', 'last']) AS forecaster,
           unnest([avg(past.y), avg(past.y) FILTER (t > n_train - 3), arg_max(past.y, t)]) AS yhat
    FROM folds JOIN training past ON past.unique_id = folds.unique_id AND t <= n_train
    GROUP BY folds.unique_id, folds.node_level, horizon, fold, folds.y
)
SELECT forecaster, node_level, horizon, count(*) AS n_folds, {WMAPE} AS wmape, {RMSE_K} AS rmse_k
FROM naive GROUP BY ALL
"""

BASELINE_RECONCILIATION_SCORECARD_SQL = f"""
WITH {SALES}, {DENSE_PANEL},
known AS (SELECT *, dense_rank() OVER (ORDER BY ds DESC) AS age FROM dense WHERE ds <= {BACKTEST_ORIGIN}),
held_out AS (SELECT DISTINCT {BACKTEST_ORIGIN} AS round_date, ds FROM sales
             WHERE ds - {BACKTEST_ORIGIN} BETWEEN 1 AND 56),
leaf_rows AS (SELECT * FROM held_out, (SELECT store, dept, avg(y) AS yhat FROM known WHERE age <= 8 GROUP BY ALL)),
store_rows AS (SELECT * FROM held_out,
                             (SELECT store, sum(y) / max(age) AS yhat FROM known WHERE age <= 4 GROUP BY ALL)),
total_rows AS (SELECT held_out.*, sum(y) AS yhat FROM held_out JOIN dense ON dense.ds = held_out.ds - 364 GROUP BY ALL),
{reconciled("leaf_rows")},
actuals AS (
    SELECT unique_id, ds, sum(y) AS y
    FROM (SELECT unnest(['Total', {STORE_ID}, {LEAF_ID}]) AS unique_id, ds, y FROM dense) GROUP BY ALL
),
scored AS (SELECT node_level, y, {CLIPPED_METHODS} FROM reconciled JOIN actuals USING (unique_id, ds))
{build_method_scores_sql("scored")}
"""

RESULT_FILE_SCAN_SQL = f"WITH {_RESULTS} SELECT * FROM results"

MODEL_LEADERBOARD_SQL = f"WITH {_RESULTS} SELECT * FROM board"

SELECT_BEST_MODEL_SQL = f"""
WITH {_RESULTS}
SELECT store, horizon, file_name, learner, round_date, ds, y, yhat
FROM results
SEMI JOIN (FROM board WHERE qualifies ORDER BY tuning_time, file_name, learner LIMIT 1) USING (file_name, learner)
WHERE y IS NOT NULL
"""
