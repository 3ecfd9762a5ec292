"""DuckDB SQL equivalents of the ``model_inputs`` jobs."""

from tiercast.plans.inputs_sql import (
    BACKTEST_ORIGIN,
    COVARIATE_LIST,
    COVARIATE_ROWS,
    HORIZONS,
    NODES,
    PEARSON,
    STORE_WEEKS,
    build_decomposition_sql,
)
from tiercast.sources.schemas import COVARIATES

_STORE_TRAINING = "(SELECT * FROM training WHERE node_level = 'store')"

_SELECTED_FEATURES = f"""{NODES}, {COVARIATE_ROWS}, {HORIZONS},
weeks AS (SELECT * FROM ({build_decomposition_sql(_STORE_TRAINING)}) LEFT JOIN covariates USING (store, ds)),
cells AS (SELECT store, t, source, b FROM weeks
          UNPIVOT (b FOR source IN (y, {COVARIATE_LIST}, trend, season, residual))),
targets AS (
    SELECT store, horizon, t, y AS a, unnest(range(horizon, horizon + 8)) AS k
    FROM weeks, horizons WHERE t > horizon + 7
),
selected AS (
    SELECT targets.store, horizon, source || '_lag' || k AS feature, {PEARSON} AS r, source, k
    FROM targets JOIN cells ON cells.store = targets.store AND cells.t = targets.t - k
    GROUP BY targets.store, horizon, source, k HAVING abs(r) > 0.3 AND abs(r) < 0.9
)"""

EXPANDING_FOLDS = """
folds AS (
    SELECT train.unique_id, train.node_level, horizon, ((train.t - (5 * train.n + 5) // 6) // horizon)::INT AS fold,
           train.t::INT AS n_train, train.ds AS train_end, test.ds AS test_ds, test.y
    FROM (SELECT * FROM training, horizons WHERE 6 * t >= 5 * n AND (t - (5 * n + 5) // 6) % horizon = 0) train
    JOIN training test ON test.unique_id = train.unique_id AND test.t = train.t + horizon
)"""

DROP_CONSTANT_FEATURES_SQL = f"""
WITH {NODES}, {STORE_WEEKS}
SELECT store, feature, count(DISTINCT x) AS n_distinct, count(DISTINCT x) <> 1 AS kept
FROM (SELECT * FROM {_STORE_TRAINING} LEFT JOIN store_weeks USING (store, ds))
UNPIVOT INCLUDE NULLS (x FOR feature IN ({COVARIATE_LIST}, store_size, size_type))
GROUP BY store, feature
"""

STANDARD_SCALE_SQL = f"""
WITH {NODES}, {COVARIATE_ROWS},
cells AS (
    SELECT store, ds, feature, ds <= {BACKTEST_ORIGIN} AS is_train, x
    FROM (SELECT * FROM nodes LEFT JOIN covariates USING (store, ds) WHERE node_level = 'store')
    UNPIVOT INCLUDE NULLS (x FOR feature IN (y, {COVARIATE_LIST}))
),
scalers AS (
    SELECT store, feature, avg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM cells WHERE is_train GROUP BY store, feature
)
SELECT store, ds, feature, is_train, center, spread, (x - center) / spread AS scaled, x + 0 * center AS restored
FROM cells LEFT JOIN scalers USING (store, feature)
"""

HORIZON_LAG_FEATURES_SQL = f"""
WITH {NODES}, {COVARIATE_ROWS}, {HORIZONS},
weeks AS (SELECT * FROM {_STORE_TRAINING} LEFT JOIN covariates USING (store, ds)),
targets AS (
    SELECT store, horizon, ds, y, t, unnest(range(horizon, horizon + 8)) AS k FROM weeks, horizons WHERE t > horizon + 7
)
SELECT targets.store, horizon, targets.ds, targets.y,
       {", ".join(f"list(weeks.{name} ORDER BY k) AS {name}_lags" for name in ("y", *COVARIATES))}
FROM targets JOIN weeks ON weeks.store = targets.store AND weeks.t = targets.t - k GROUP BY ALL
"""

SELECT_LAG_FEATURES_SQL = (
    f"WITH {_SELECTED_FEATURES} SELECT store, horizon, feature, r FROM selected"
)

DESIGN_MATRIX_SQL = f"""
WITH {_SELECTED_FEATURES},
design AS (
    SELECT store, horizon, ds, 'train' AS row_role, y, t FROM weeks, horizons WHERE t > horizon + 7
    UNION ALL
    SELECT store, horizon, {BACKTEST_ORIGIN} + 7 * horizon, 'predict', NULL, n + horizon
    FROM weeks, horizons WHERE t = 1
)
SELECT design.* EXCLUDE (t),
       list_append(list(feature ORDER BY feature) FILTER (feature IS NOT NULL), 'constant') AS feature_names,
       list_append(list(b ORDER BY feature) FILTER (feature IS NOT NULL), 1) AS feature_values
FROM design
LEFT JOIN selected USING (store, horizon)
LEFT JOIN cells ON cells.store = design.store AND cells.source = selected.source AND cells.t = design.t - k
GROUP BY ALL
"""

TIME_SERIES_CV_SQL = f"""
WITH {NODES}, {HORIZONS},
usable AS (
    SELECT store, horizon, list(ds ORDER BY ds) AS dates, count(*) AS m
    FROM {_STORE_TRAINING}, horizons WHERE t > horizon + 7 GROUP BY store, horizon
),
positions AS (
    SELECT *, 'gap' AS cv_mode, m - 5 + f AS first_test, m - 5 + f AS last_test, m - 5 + f - horizon AS last_train
    FROM usable, range(5) folds(f) WHERE m - 5 - horizon >= 0
    UNION ALL
    SELECT *, 'block', m - (5 - f) * horizon, m - (4 - f) * horizon - 1, m - (5 - f) * horizon - 1
    FROM usable, range(5) folds(f) WHERE m - 5 * horizon > 0
)
SELECT store, horizon, cv_mode, f::INT AS fold, dates[1] AS train_start, dates[last_train + 1] AS train_end,
       dates[first_test + 1] AS test_start, dates[last_test + 1] AS test_end, (last_train + 1)::INT AS n_train
FROM positions
"""

EXPANDING_WINDOW_CV_SQL = f"WITH {NODES}, {HORIZONS}, {EXPANDING_FOLDS} SELECT * EXCLUDE (node_level, y) FROM folds"
