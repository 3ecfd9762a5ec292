"""DuckDB reference queries for the ``exploration`` jobs."""

from tiercast.plans.inputs_sql import (
    COVARIATE_LIST,
    COVARIATE_ROWS,
    NODES,
    PAIR_COUNT,
    PEARSON,
    build_decomposition_sql,
)

_DATE_ORDERED_WINDOW = "WINDOW w AS (PARTITION BY unique_id ORDER BY ds)"
_LEAD_LIST = ", ".join(f"lead_{k}" for k in range(1, 9))

_CHANGES = f"""
changes AS (
    SELECT unique_id, t, ds, y, y - lag(y) OVER w AS diff, (y - lag(y) OVER w) / nullif(lag(y) OVER w, 0) AS pct
    FROM series {_DATE_ORDERED_WINDOW}
)"""

_LEADS = f"""
leads AS (
    SELECT unique_id, store, ds, y, {", ".join(f"lead(y, {k}) OVER w AS lead_{k}" for k in range(1, 9))}
    FROM nodes WHERE store IS NOT NULL {_DATE_ORDERED_WINDOW}
)"""

_OUTLIERS = """
outliers AS (
    SELECT unique_id, ds, y, (y - avg(y) OVER whole) / stddev_pop(y) OVER whole AS z
    FROM nodes WINDOW whole AS (PARTITION BY unique_id)
    QUALIFY max(y) OVER whole > min(y) OVER whole AND abs(z) > 2
)"""

_MATRIX = f"""{NODES}, {COVARIATE_ROWS}, {_LEADS},
cells AS (
    SELECT * FROM (SELECT * FROM leads LEFT JOIN covariates USING (store, ds))
    UNPIVOT INCLUDE NULLS (x FOR name IN (y, {_LEAD_LIST}, {COVARIATE_LIST}))
),
matrix AS (
    SELECT unique_id, col_a, col_b, {PAIR_COUNT} AS n_pairs, {PEARSON} AS r
    FROM (SELECT unique_id, ds, name AS col_a, x AS a FROM cells)
    JOIN (SELECT unique_id, ds, name AS col_b, x AS b FROM cells) USING (unique_id, ds)
    GROUP BY unique_id, col_a, col_b
)"""


def _build_histogram_sql(relation: str, keys: str) -> str:
    return f"""
    ranges AS (
        SELECT {keys}, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
        FROM {relation} GROUP BY {keys}
    ),
    counts AS (
        SELECT {keys}, least(floor(20 * (x - low) / (high - low)) + 1, 20)::INT AS bin_no, count(*) AS n
        FROM {relation} JOIN ranges USING ({keys}) GROUP BY ALL
    )
    SELECT {keys}, bin_no, low + (bin_no - 1) * (high - low) / 20 AS bin_low,
           low + bin_no * (high - low) / 20 AS bin_high,
           coalesce(n, 0) AS n
    FROM (SELECT *, unnest(range(1, 21))::INT AS bin_no FROM ranges) LEFT JOIN counts USING ({keys}, bin_no)"""


EXPLORE_PANEL_SQL = (
    f"WITH {NODES}, {_OUTLIERS} SELECT ds, y, z FROM outliers WHERE unique_id = 'Total'"
)

DIFF_PCT_CHANGE_SQL = f"WITH {NODES}, {_CHANGES} SELECT * EXCLUDE (t) FROM changes"

ROLLING_MEAN_STD_SQL = f"""
WITH {NODES}
SELECT unique_id, ds, y, if(t >= 10, avg(y) OVER ten, NULL) AS rolling_mean,
       if(t >= 10, stddev_samp(y) OVER ten, NULL) AS rolling_std
FROM series WINDOW ten AS (PARTITION BY unique_id ORDER BY ds ROWS 9 PRECEDING)
"""

SEASONAL_DECOMPOSE_SQL = f"WITH {NODES} SELECT unique_id, ds, y, trend, season, residual FROM ({build_decomposition_sql('series')})"

LEAD_TARGETS_SQL = f"WITH {NODES}, {_LEADS} SELECT * EXCLUDE (store) FROM leads"

ZSCORE_OUTLIERS_SQL = f"WITH {NODES}, {_OUTLIERS} SELECT * FROM outliers"

SALES_HISTOGRAM_SQL = f"WITH {NODES}, {_build_histogram_sql('(SELECT unique_id, y AS x FROM nodes)', 'unique_id')}"

COVARIATE_HISTOGRAM_SQL = f"""
WITH {NODES}, {COVARIATE_ROWS},
cells AS (
    SELECT store, feature, x
    FROM (SELECT * FROM nodes LEFT JOIN covariates USING (store, ds) WHERE node_level = 'store')
    UNPIVOT (x FOR feature IN (y, {COVARIATE_LIST}))
),
{_build_histogram_sql("cells", "store, feature")}
"""

ACF_SQL = f"""
WITH {NODES},
centred AS (
    SELECT unique_id, t, n, if(max(y) OVER whole > min(y) OVER whole, y - avg(y) OVER whole, NULL) AS d
    FROM series WINDOW whole AS (PARTITION BY unique_id)
),
products AS (
    SELECT a.unique_id, a.n, lag_k, sum(a.d * b.d) AS product
    FROM (SELECT *, unnest(range(31))::INT AS lag_k FROM centred) a
    JOIN centred b ON a.unique_id = b.unique_id AND b.t = a.t - lag_k GROUP BY ALL
),
ratios AS (SELECT *, product / first_value(product) OVER (PARTITION BY unique_id ORDER BY lag_k) AS acf FROM products)
SELECT unique_id, lag_k, acf,
       if(lag_k = 0, 0 * acf, 1.96 * sqrt((1 + 2 * sum(if(lag_k = 0, 0 * acf, acf ^ 2)) OVER earlier) / n)) AS band
FROM ratios WINDOW earlier AS (PARTITION BY unique_id ORDER BY lag_k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

LEAD_CORRELATION_PROFILE_SQL = f"""
WITH {NODES}
SELECT now.unique_id, lead_k, {PAIR_COUNT} AS n_pairs, {PEARSON} AS r
FROM (SELECT unique_id, t, y AS a, unnest(range(1, 9))::INT AS lead_k FROM series) now
LEFT JOIN (SELECT unique_id, t, y AS b FROM series) later
  ON later.unique_id = now.unique_id AND later.t = now.t + lead_k
GROUP BY now.unique_id, lead_k
"""

CHANGE_LAG_CORRELATION_SQL = f"""
WITH {NODES}, {_CHANGES}
SELECT now.unique_id, change_kind, lag_k, {PAIR_COUNT} AS n_pairs, {PEARSON} AS r
FROM (SELECT unique_id, t, y AS a, unnest(range(9))::INT AS lag_k FROM series) now
JOIN (SELECT * FROM changes UNPIVOT (b FOR change_kind IN (diff, pct))) earlier
  ON earlier.unique_id = now.unique_id AND earlier.t = now.t - lag_k
GROUP BY now.unique_id, change_kind, lag_k HAVING abs(r) > 0.3
"""

CORRELATION_MATRIX_SQL = f"WITH {_MATRIX} SELECT * FROM matrix WHERE col_a < col_b"

PERSISTENT_CORRELATES_SQL = f"""
WITH {_MATRIX}
SELECT unique_id, col_a AS feature, max(r) FILTER (col_b = 'y') AS r_target, min(abs(r)) AS min_abs_r
FROM matrix WHERE (col_b = 'y' OR col_b LIKE 'lead%') AND abs(r) > 0.3
GROUP BY unique_id, col_a HAVING count(*) = 9
"""
