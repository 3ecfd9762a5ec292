"""DuckDB reference queries for the ``ingest`` jobs."""

from tiercast.plans.inputs_sql import VALID_DAY
from tiercast.sources.schemas import MEASUREMENTS

_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_NUMBER_COLUMNS = ", ".join(
    f"try_cast(numbers[{position}] AS DOUBLE) AS {column}"
    for position, column in enumerate(["weekly_sales", *MEASUREMENTS], 1)
)

CSV_SOURCE_SQL = rf"""
WITH split AS (
    SELECT line_id, split_part(file_name, '_', 1) AS kind,
           [nullif(nullif(trim(field, ' '), ''), 'NA') FOR field IN string_split(line_text, ',')] AS f
    FROM inbox_lines WHERE regexp_full_match(file_name, '(?s)(sales|features|stores)_.*\.csv') AND line_no <> 1
),
texts AS (
    SELECT line_id, kind, len(f) = (CASE kind WHEN 'sales' THEN 5 WHEN 'features' THEN 12 ELSE 3 END) AS complete,
           CASE kind WHEN 'sales' THEN f[1:2] ELSE f[1:1] END AS ids,
           CASE kind WHEN 'sales' THEN f[3] WHEN 'features' THEN f[2] END AS week_end,
           CASE kind WHEN 'sales' THEN f[4:4] WHEN 'features' THEN [NULL] || f[3:11] ELSE [] END AS numbers,
           CASE WHEN kind <> 'stores' THEN lower(f[-1]) END AS flag,
           CASE kind WHEN 'stores' THEN f[2] END AS store_type,
           CASE kind WHEN 'stores' THEN f[3] END AS size
    FROM split
),
good AS (
    SELECT line_id, try_cast(ids[1] AS BIGINT) AS store, try_cast(ids[2] AS BIGINT) AS dept, {VALID_DAY} AS ds,
           {_NUMBER_COLUMNS},
           flag = 'true' AS is_holiday, store_type, try_cast(size AS INT) AS store_size
    FROM texts
    WHERE complete
      AND len([x FOR x IN ids IF regexp_full_match(x, '[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL]) = len(ids)
      AND len([x FOR x IN numbers IF NOT regexp_full_match(x, '{_NUMBER}')]) = 0
      AND (kind = 'stores' OR ds IS NOT NULL)
      AND coalesce(flag, 'true') IN ('true', 'false')
      AND (size IS NULL OR regexp_full_match(size, '[0-9]+') AND store_size IS NOT NULL)
)
SELECT line_id, kind, good.line_id IS NOT NULL AS ok, good.* EXCLUDE (line_id) FROM split LEFT JOIN good USING (line_id)
"""

_INTEGER_COLUMNS = {
    "dept_sales": ["store", "dept"],
    "store_features": ["store"],
    "stores": ["store", "store_size"],
}
_FLOAT_COLUMNS = {"dept_sales": ["weekly_sales"], "store_features": MEASUREMENTS}
_EXTREMES = " UNION ALL ".join(
    f"SELECT '{table}', '{column}', min({column})::DOUBLE, max({column})::DOUBLE, typeof(min({column})) FROM {table}"
    for table, columns in [*_INTEGER_COLUMNS.items(), *_FLOAT_COLUMNS.items()]
    for column in columns
)

NUMERIC_DOWNCAST_SQL = f"""
SELECT table_name, column_name, low AS min_value, high AS max_value,
       CASE WHEN stored = 'DOUBLE' AND greatest(-low, high) < 3.4028234663852886e38 THEN 'float'
            WHEN stored = 'DOUBLE' THEN 'double'
            WHEN low > -128 AND high < 127 THEN 'tinyint'
            WHEN low > -32768 AND high < 32767 THEN 'smallint'
            WHEN low > -2147483648 AND high < 2147483647 OR low IS NULL AND stored = 'INTEGER' THEN 'int'
            ELSE 'bigint' END AS narrow_type
FROM ({_EXTREMES}) extremes(table_name, column_name, low, high, stored)
"""

INPUT_AUDIT_SQL = f"""
WITH s AS (SELECT *, {VALID_DAY} AS ds FROM dept_sales),
f AS (SELECT *, {VALID_DAY} AS ds FROM store_features),
checks(table_name, check_name, n_rows) AS (
    SELECT 'dept_sales', 'invalid_date', count(*) FROM s WHERE ds IS NULL
    UNION ALL SELECT 'dept_sales', 'unknown_store', count(*) FROM s ANTI JOIN stores USING (store)
    UNION ALL SELECT 'dept_sales', 'extra_copy', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM s)) FROM s
    UNION ALL SELECT 'dept_sales', 'null_sales', count(*) FROM s WHERE weekly_sales IS NULL
    UNION ALL SELECT 'dept_sales', 'negative_sales', count(*) FROM s WHERE weekly_sales < 0
    UNION ALL SELECT 'dept_sales', 'repeated_key', count(*) - count(DISTINCT (store, dept, ds))
              FROM s WHERE ds IS NOT NULL
    UNION ALL SELECT 'dept_sales', 'no_features', count(*) FROM s ANTI JOIN f USING (store, ds) WHERE ds IS NOT NULL
    UNION ALL SELECT 'dept_sales', 'holiday_conflict', count(*)
              FROM s SEMI JOIN f ON s.store = f.store AND s.ds = f.ds AND s.is_holiday <> f.is_holiday
    UNION ALL SELECT 'store_features', 'invalid_date', count(*) FROM f WHERE ds IS NULL
    UNION ALL SELECT 'store_features', 'unknown_store', count(*) FROM f ANTI JOIN stores USING (store)
    UNION ALL SELECT 'store_features', 'extra_copy', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM f)) FROM f
    UNION ALL SELECT 'stores', 'unknown_type', count(*)
              FROM stores WHERE coalesce(store_type, '') NOT IN ('A', 'B', 'C')
    UNION ALL SELECT 'stores', 'no_sales', count(*) FROM stores ANTI JOIN s USING (store)
),
sizes(table_name, table_rows) AS (
    SELECT 'dept_sales', count(*) FROM s
    UNION ALL SELECT 'store_features', count(*) FROM f
    UNION ALL SELECT 'stores', count(*) FROM stores
)
SELECT * FROM checks JOIN sizes USING (table_name)
"""

PARSE_DATES_SQL = f"SELECT week_end, {VALID_DAY} AS ds, count(*) AS n_rows FROM dept_sales GROUP BY week_end"
