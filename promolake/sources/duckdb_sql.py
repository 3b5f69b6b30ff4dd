"""Round-trip and mark results stated independently in DuckDB SQL over the source tables."""

from promolake.plans.duckdb_sql import PUBLISHED_AGGREGATE_SQL

READ_SOURCE_TABLE_SQL = """
SELECT store_id, product_id, customer_id, time_id, promotion_id, unit_sales, store_cost, store_sales,
       last_update_date
FROM sales_fact_1998"""

WRITE_RAW_SNAPSHOT_SQL = "SELECT * FROM promotion"

SAVE_HIGH_WATER_MARK_SQL = """
SELECT 'promotion' AS table_name, max(last_update_date) AS mark FROM promotion
UNION ALL SELECT 'sales_fact_1997', max(last_update_date) FROM sales_fact_1997
UNION ALL SELECT 'sales_fact_1998', max(last_update_date) FROM sales_fact_1998"""

READ_HIGH_WATER_MARK_SQL = "SELECT table_name, CAST(mark AS TIMESTAMP) AS mark FROM load_marks"

BULK_LOAD_CURATED_CSV_SQL = PUBLISHED_AGGREGATE_SQL

PUBLISH_AGGREGATE_SALES_SQL = PUBLISHED_AGGREGATE_SQL
