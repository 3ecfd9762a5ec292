"""DuckDB common table expressions for the views in ``inputs``, shared by the other ``*_sql`` modules."""

from tiercast.sources.schemas import COVARIATES, MARKDOWNS

BACKTEST_ORIGIN = "DATE '2012-08-31'"
FUTURE_ORIGIN = "DATE '2012-10-26'"
COVARIATE_LIST = ", ".join(COVARIATES)

VALID_DAY = """CASE WHEN regexp_full_match(week_end, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND week_end NOT LIKE '%/0000'
    THEN try_strptime(week_end, '%d/%m/%Y')::DATE END"""
STORE_ID = "'Total/' || store"
LEAF_ID = "'Total/' || store || '/' || store || '_' || dept"
SUM_OF_Y = "coalesce(sum(y::DECIMAL(30, 8)), 0)::DOUBLE"

HORIZONS = "horizons AS (SELECT range::INT AS horizon FROM range(1, 9))"

SALES = f"""
sales AS (
    SELECT store, dept, {VALID_DAY} AS ds, CASE WHEN weekly_sales < 0 THEN 0 ELSE weekly_sales END AS y
    FROM dept_sales WHERE ds IS NOT NULL
)"""

UPDATES = f"""
updates AS (
    SELECT DISTINCT update_id, received_at, store, dept, {VALID_DAY} AS ds,
           CASE WHEN weekly_sales < 0 THEN 0 ELSE weekly_sales END AS y
    FROM sales_updates WHERE ds IS NOT NULL
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY store, dept, ds) AS n_updates FROM updates
    QUALIFY row_number() OVER (PARTITION BY store, dept, ds ORDER BY received_at DESC, update_id DESC) = 1
)"""

NODES = f"""{SALES},
nodes AS (
    SELECT 'Total' AS unique_id, 'total' AS node_level, NULL::VARCHAR AS parent_id, NULL::BIGINT AS store,
           NULL::BIGINT AS dept, ds, {SUM_OF_Y} AS y, count(*) AS n_rows
    FROM sales GROUP BY ds
    UNION ALL
    SELECT {STORE_ID}, 'store', 'Total', store, NULL, ds, {SUM_OF_Y}, count(*) FROM sales GROUP BY store, ds
    UNION ALL
    SELECT {LEAF_ID}, 'leaf', {STORE_ID}, store, dept, ds, {SUM_OF_Y}, count(*) FROM sales GROUP BY store, dept, ds
),
series AS (
    SELECT *, row_number() OVER (PARTITION BY unique_id ORDER BY ds) AS t, count(*) OVER (PARTITION BY unique_id) AS n
    FROM nodes
),
training AS (
    SELECT * REPLACE (count(*) OVER (PARTITION BY unique_id) AS n) FROM series WHERE ds <= {BACKTEST_ORIGIN}
)"""

COVARIATE_ROWS = f"""
covariates AS (
    SELECT DISTINCT store, {VALID_DAY} AS ds, temperature, fuel_price,
           {", ".join(f"coalesce({name}, 0) AS {name}" for name in MARKDOWNS)},
           cpi, unemployment, coalesce(is_holiday, false)::INT::DOUBLE AS is_holiday
    FROM store_features WHERE ds IS NOT NULL
)"""

ENCODED_STORES = """
encoded_stores AS (
    SELECT store, store_size::DOUBLE AS store_size,
           (CASE store_type WHEN 'A' THEN 3 WHEN 'B' THEN 2 ELSE 1 END)::DOUBLE AS size_type
    FROM stores
)"""

STORE_WEEKS = f"""{COVARIATE_ROWS}, {ENCODED_STORES},
store_weeks AS (SELECT * FROM covariates LEFT JOIN encoded_stores USING (store))"""

DENSE_PANEL = """
dense AS (
    SELECT store, dept, ds, coalesce(mean_y, 0) AS y, mean_y IS NULL AS is_filled
    FROM (SELECT store, dept, unnest((SELECT list(DISTINCT ds) FROM sales)) AS ds
          FROM (SELECT DISTINCT store, dept FROM sales))
    LEFT JOIN (SELECT store, dept, ds, avg(y) AS mean_y FROM sales GROUP BY ALL) USING (store, dept, ds)
)"""

FORECASTS = f"""
leaf_rows AS (
    SELECT DISTINCT round_date, ds, store, dept, {LEAF_ID} AS unique_id, 'leaf' AS node_level,
           prediction AS yhat, p_20, p_80
    FROM leaf_forecasts
),
store_rows AS (
    SELECT DISTINCT round_date, ds, store, {STORE_ID} AS unique_id, 'store' AS node_level, prediction AS yhat
    FROM store_forecasts
),
total_rows AS (
    SELECT round_date, ds, 'Total' AS unique_id, 'total' AS node_level, sum(prediction) AS yhat
    FROM total_forecasts GROUP BY round_date, ds
)"""


def build_actuals_join_sql(forecast_relation: str) -> str:
    """Build a query over ``NODES`` that joins the actual ``y`` to rows with ``unique_id``, ``node_level`` and ``ds``."""
    return f"""
    SELECT f.*, CASE WHEN f.node_level <> 'leaf' THEN nodes.y
                     WHEN f.ds IN (SELECT ds FROM sales) THEN coalesce(leaves.y, 0) END AS y
    FROM {forecast_relation} f
    LEFT JOIN nodes USING (unique_id, ds)
    LEFT JOIN (SELECT {LEAF_ID} AS unique_id, ds, avg(y) AS y FROM sales GROUP BY ALL) leaves USING (unique_id, ds)"""


def build_decomposition_sql(series_relation: str) -> str:
    """Build a query that adds ``trend``, ``season`` and ``residual`` to the ``series`` or ``training`` CTE."""
    return f"""
    WITH trended AS (
        SELECT *, CASE WHEN n >= 104 THEN
            (sum(y) OVER (w ROWS BETWEEN 25 PRECEDING AND 25 FOLLOWING)
             + (lag(y, 26) OVER w + lead(y, 26) OVER w) / 2) / 52 END AS trend
        FROM {series_relation} WINDOW w AS (PARTITION BY unique_id ORDER BY t)
    ),
    phases AS (
        SELECT unique_id, t % 52 AS phase, avg(y - trend) - avg(avg(y - trend)) OVER (PARTITION BY unique_id) AS season
        FROM trended GROUP BY unique_id, phase
    )
    SELECT trended.*, season, y - trend - season AS residual
    FROM trended JOIN phases ON phases.unique_id = trended.unique_id AND phase = t % 52"""


PAIR_COUNT = "count(a + b)"
PEARSON = """CASE WHEN max(a + 0 * b) - min(a + 0 * b) > 1e-6 AND max(b + 0 * a) - min(b + 0 * a) > 1e-6
    THEN corr(a, b) END"""
WMAPE = "sum(abs(y - yhat)) / nullif(sum(abs(y)), 0)"
RMSE_K = "sqrt(avg((y - yhat) ^ 2)) / 1000"
