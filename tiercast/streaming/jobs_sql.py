"""DuckDB SQL queries that reproduce the final results of the streaming jobs."""

from tiercast.plans.inputs_sql import (
    FORECASTS,
    NODES,
    RMSE_K,
    SALES,
    STORE_WEEKS,
    UPDATES,
    WMAPE,
)

STREAM_ENRICH_SALES_SQL = f"""
WITH {UPDATES}, {STORE_WEEKS}
SELECT update_id, ds, store || '_' || dept AS series_key, store, dept, y, store_weeks.* EXCLUDE (store, ds)
FROM updates LEFT JOIN store_weeks USING (store, ds)
"""

STREAM_UPSERT_SALES_SQL = (
    f"WITH {UPDATES} SELECT store, dept, ds, update_id, y, n_updates FROM winners"
)

STREAM_HIERARCHY_ROLLUP_SQL = f"WITH {NODES} SELECT unique_id, ds, node_level, y, n_rows FROM nodes WHERE dept IS NULL"

STREAM_FORECAST_ACCURACY_SQL = f"""
WITH {NODES}, {FORECASTS}
SELECT round_date, store_rows.store, count(*) AS n_weeks, {WMAPE} AS wmape, {RMSE_K} AS rmse_k
FROM store_rows JOIN nodes USING (unique_id, ds) WHERE yhat IS NOT NULL GROUP BY ALL
"""

STREAM_SERIES_ELIGIBILITY_SQL = f"""
WITH {SALES}
SELECT store, dept, as_of, max(ds) AS last_ds, count(*) FILTER (as_of - ds < 56) AS recent_rows,
       recent_rows >= 8 AS eligible, as_of - last_ds >= 63 AS stale
FROM (SELECT *, max(ds) OVER () AS as_of FROM sales) GROUP BY store, dept, as_of
"""
