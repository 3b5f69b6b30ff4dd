"""Load and refresh results stated independently in DuckDB SQL over the source tables."""

from promolake.operators.duckdb_sql import DAY_SPLIT_CTE

TRACKED_UPDATES_CTE = """
marks AS (SELECT table_name, CAST(mark AS TIMESTAMP) AS mark FROM load_marks),
updates AS (
  SELECT 'promotion' AS table_name, last_update_date FROM promotion
  UNION ALL SELECT 'sales_fact_1997', last_update_date FROM sales_fact_1997
  UNION ALL SELECT 'sales_fact_1998', last_update_date FROM sales_fact_1998
),
tracked AS (SELECT * FROM (VALUES ('promotion'), ('sales_fact_1997'), ('sales_fact_1998')) v(table_name))"""

# One incremental load from the saved marks: rows strictly after the mark, all rows without one.
INCREMENTAL_LOAD_SQL = f"""WITH {TRACKED_UPDATES_CTE}
SELECT k.table_name, m.mark AS previous_mark,
       count(u.table_name) FILTER (WHERE m.mark IS NULL OR u.last_update_date > m.mark) AS rows_loaded,
       coalesce(max(u.last_update_date) FILTER (WHERE m.mark IS NULL OR u.last_update_date > m.mark), m.mark)
         AS new_mark
FROM tracked k LEFT JOIN marks m ON k.table_name = m.table_name
LEFT JOIN updates u ON k.table_name = u.table_name
GROUP BY k.table_name, m.mark"""

CATCH_UP_INCREMENTAL_LOADS_SQL = INCREMENTAL_LOAD_SQL

DETECT_CHANGES_SQL = f"""WITH {TRACKED_UPDATES_CTE}
SELECT CAST(count(*) AS BIGINT) AS new_rows, count(*) > 0 AS has_new_data
FROM tracked k LEFT JOIN marks m ON k.table_name = m.table_name
JOIN updates u ON k.table_name = u.table_name
WHERE m.mark IS NULL OR u.last_update_date > m.mark"""

SNAPSHOT_LOAD_SQL = """
SELECT 'sales_fact_1997' AS table_name, count(*) AS rows_loaded, max(last_update_date) AS mark FROM sales_fact_1997
UNION ALL SELECT 'sales_fact_1998', count(*), max(last_update_date) FROM sales_fact_1998
UNION ALL SELECT 'promotion', count(*), max(last_update_date) FROM promotion
UNION ALL SELECT 'store', count(*), CAST(NULL AS TIMESTAMP) FROM store
UNION ALL SELECT 'time_by_day', count(*), CAST(NULL AS TIMESTAMP) FROM time_by_day"""

ROWS_CHANGED_SINCE_MARK_SQL = """
WITH m AS (SELECT CAST(max(mark) AS TIMESTAMP) AS mark FROM load_marks WHERE table_name = 'sales_fact_1997')
SELECT product_id, time_id, customer_id, promotion_id, store_id, store_sales, store_cost, unit_sales,
       last_update_date
FROM sales_fact_1997, m
WHERE m.mark IS NULL OR last_update_date > m.mark"""

# The published aggregate: the curated rows in warehouse types, money rounded half away from zero.
PUBLISHED_AGGREGATE_SQL = f"""WITH {DAY_SPLIT_CTE}
SELECT promotion_id, region_id, CAST(the_year AS VARCHAR) AS the_year, the_month,
       CAST(round(cost, 0) AS DECIMAL(38,0)) AS cost,
       CAST(round(weekday_sales, 0) AS DECIMAL(38,0)) AS weekday_sales,
       CAST(round(weekend_sales, 0) AS DECIMAL(38,0)) AS weekend_sales
FROM aggregate"""

FULL_REFRESH_SQL = PUBLISHED_AGGREGATE_SQL
