"""Column names, types and fixed values shared across the library."""

from __future__ import annotations

# Day names that make a sale a weekend sale; compared exactly (case and blanks count).
WEEKEND_DAYS = ("Saturday", "Sunday")

# Source tables whose rows carry last_update_date and are loaded incrementally.
TRACKED_TABLES = ("promotion", "sales_fact_1997", "sales_fact_1998")

# Every source table copied into the raw zone by a snapshot load.
SOURCE_TABLES = ("sales_fact_1997", "sales_fact_1998", "promotion", "store", "time_by_day")

# The yearly fact tables, in load order.
FACT_TABLES = ("sales_fact_1997", "sales_fact_1998")

UPDATE_COLUMN = "last_update_date"

# Fact columns in their canonical order and types once both yearly tables are combined.
FACT_SCHEMA = (
    ("product_id", "bigint"),
    ("time_id", "bigint"),
    ("customer_id", "bigint"),
    ("promotion_id", "bigint"),
    ("store_id", "bigint"),
    ("store_sales", "decimal(10,4)"),
    ("store_cost", "decimal(10,4)"),
    ("unit_sales", "decimal(10,4)"),
    ("last_update_date", "timestamp_ntz"),
)
FACT_COLUMNS = tuple(name for name, _ in FACT_SCHEMA)

# Declared schema of the 1998 fact table as the source database stores it.
SALES_1998_SOURCE_DDL = (
    "store_id BIGINT, product_id BIGINT, customer_id BIGINT, time_id BIGINT, "
    "promotion_id BIGINT, unit_sales DECIMAL(10,4), store_cost DECIMAL(10,4), "
    "store_sales STRING, last_update_date TIMESTAMP_NTZ"
)

# Columns of the cleansed zone: one row per promoted sale with its promotion's current version.
CLEANSED_COLUMNS = (
    "promotion_id", "product_id", "time_id", "customer_id", "store_id",
    "store_sales", "store_cost", "unit_sales", "cost", "promotion_name",
)

# Group keys of the weekday/weekend aggregate, in the curated files' column order.
AGGREGATE_KEYS = ("promotion_id", "region_id", "the_year", "the_month", "cost")

# Positional schema of the curated comma-separated files (no header).
CURATED_DDL = (
    "promotion_id BIGINT, region_id BIGINT, the_year INT, the_month STRING, "
    "cost DECIMAL(10,4), weekday_sales DECIMAL(20,4), weekend_sales DECIMAL(20,4)"
)

CURATED_COLUMNS = (
    "promotion_id", "region_id", "the_year", "the_month", "cost", "weekday_sales", "weekend_sales",
)

# Typed warehouse table the curated files are published into.
WAREHOUSE_AGGREGATE_DDL = (
    "promotion_id BIGINT, region_id BIGINT, the_year STRING, the_month STRING, "
    "cost DECIMAL(38,0), weekday_sales DECIMAL(38,0), weekend_sales DECIMAL(38,0)"
)

# Text layout of saved high-water marks.
MARK_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
