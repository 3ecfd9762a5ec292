"""DuckDB SQL equivalents of the ``preparation`` jobs."""

from tiercast.plans.inputs_sql import (
    BACKTEST_ORIGIN,
    COVARIATE_ROWS,
    DENSE_PANEL,
    ENCODED_STORES,
    SALES,
    STORE_WEEKS,
    SUM_OF_Y,
)

_PANEL = """
panel AS (
    SELECT ds, store || '_' || dept AS series_key, store, dept, y, store_weeks.* EXCLUDE (store, ds)
    FROM sales LEFT JOIN store_weeks USING (store, ds)
)"""
_SPLIT_NAME = f"""CASE WHEN ds <= {BACKTEST_ORIGIN} THEN 'train'
    WHEN ds < DATE '2030-01-01' THEN 'valid' END AS split_name"""

PREPARE_PANEL_SQL = f"WITH {SALES}, {STORE_WEEKS}, {_PANEL} SELECT * FROM panel"

ENCODE_ATTRIBUTES_SQL = f"WITH {ENCODED_STORES} SELECT * FROM encoded_stores"

FILL_MISSING_SQL = f"WITH {COVARIATE_ROWS} SELECT * FROM covariates"

JOIN_STORE_ATTRIBUTES_SQL = f"WITH {STORE_WEEKS} SELECT * FROM store_weeks"

CLIP_NON_NEGATIVE_SQL = f"WITH {SALES} SELECT * FROM sales"

DENSIFY_PANEL_SQL = f"WITH {SALES}, {DENSE_PANEL} SELECT *, {_SPLIT_NAME} FROM dense"

AGGREGATE_TO_STORE_SQL = f"""
WITH {SALES}, {STORE_WEEKS}, {_PANEL}
SELECT store, ds, {SUM_OF_Y} AS y, avg(COLUMNS(* EXCLUDE (ds, series_key, store, dept, y)))
FROM panel GROUP BY store, ds
"""

AGGREGATE_TO_TOTAL_SQL = (
    f"WITH {SALES} SELECT ds, {SUM_OF_Y} AS y FROM sales GROUP BY ds"
)

TRAIN_VALID_SPLIT_SQL = f"WITH {SALES} SELECT store, ds, {SUM_OF_Y} AS y, {_SPLIT_NAME} FROM sales GROUP BY store, ds"
