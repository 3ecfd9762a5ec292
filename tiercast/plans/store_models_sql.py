"""DuckDB SQL equivalents of the ``store_models`` jobs that do not need a fitted model."""

HYPERPARAMETER_STORE_SQL = """
SELECT learner, store, horizon, save_id, params, count(*) OVER same_key AS n_saves
FROM (SELECT DISTINCT * FROM tuned_params WHERE params IS NOT NULL)
WINDOW same_key AS (PARTITION BY learner, store, horizon)
QUALIFY row_number() OVER (same_key ORDER BY saved_at DESC, save_id DESC) = 1
"""
