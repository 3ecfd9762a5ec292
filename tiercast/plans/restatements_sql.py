"""DuckDB SQL equivalents of the ``restatements`` jobs."""

from tiercast.plans.inputs_sql import SALES, STORE_ID, SUM_OF_Y, UPDATES

_MERGED = f"""{SALES}, {UPDATES},
merged AS (
    SELECT store, dept, ds, y_before, CASE WHEN update_id IS NULL THEN y_before ELSE coalesce(winners.y, 0) END AS y,
           CASE WHEN update_id IS NULL THEN 'kept' WHEN y_before IS NULL THEN 'inserted'
                ELSE 'updated' END AS change_kind,
           update_id
    FROM (SELECT store, dept, ds, {SUM_OF_Y} AS y_before FROM sales GROUP BY ALL)
    FULL JOIN winners USING (store, dept, ds)
)"""

MERGE_SALES_UPDATES_SQL = f"WITH {_MERGED} SELECT * EXCLUDE (y_before) FROM merged"

REFRESH_HIERARCHY_TOTALS_SQL = f"""
WITH {_MERGED}
SELECT coalesce({STORE_ID}, 'Total') AS unique_id, ds, if(store IS NULL, 'total', 'store') AS node_level,
       sum(y_before) AS y_before, sum(y) AS y_after, count(update_id) AS n_updated
FROM merged GROUP BY GROUPING SETS ((store, ds), (ds)) HAVING count(update_id) > 0
"""
