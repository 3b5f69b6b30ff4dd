"""Runnable jobs: each takes a Spark session and the folder holding the source
tables as Parquet files (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that must write (zones, marks, warehouse tables) write into a fresh
folder under the shared working directory (``spark.checkpoint.dir``) and
return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.operators import analytics, campaigns, customers, forecast, quality, reports, segments
from promolake.operators.cleanse import (
    cleanse_promotion_sales,
    matched_sales,
    star_join_columns,
    within_period,
)
from promolake.operators.daysplit import weekday_weekend_sales, weekday_weekend_sales_matched
from promolake.operators.facts import (
    filter_promoted,
    sales_amount_texts,
    split_malformed_sales,
    union_fact_years,
)
from promolake.operators.promotions import (
    merge_promotion_versions,
    promotion_sales_by_version,
    promotion_version_history,
)
from promolake.plans import ingest, refresh
from promolake.schema import (
    FACT_COLUMNS,
    FACT_TABLES,
    SALES_1998_SOURCE_DDL,
    TRACKED_TABLES,
    WAREHOUSE_AGGREGATE_DDL,
)
from promolake.settings import new_run_folder
from promolake.sources import files, marks, warehouse
from promolake.sources.rawzone import RawZone
from promolake.sources.tables import FileSources, read_declared


def _sources(spark: SparkSession, source_dir: str) -> FileSources:
    return FileSources(spark, source_dir)


def _facts(src: FileSources) -> list[DataFrame]:
    return [src.table(t) for t in FACT_TABLES]


def cleansed_sales(src: FileSources, promotion_columns=("cost", "promotion_name")) -> DataFrame:
    """Promoted sales with their promotion's current version (not written anywhere)."""
    return cleanse_promotion_sales(src.table("promotion"), *_facts(src), promotion_columns=promotion_columns)


def matched_star(src: FileSources) -> DataFrame:
    """Cleansed sales joined with their calendar day and store region."""
    return matched_sales(src.table("promotion"), src.table("time_by_day"), src.table("store"), *_facts(src))


def curated_aggregate(src: FileSources, merge_null_keys: bool = False) -> DataFrame:
    """The weekday/weekend aggregate over the source tables (not written anywhere)."""
    return weekday_weekend_sales(matched_star(src), merge_null_keys=merge_null_keys)


def _saved_marks(src: FileSources) -> dict[str, str | None]:
    return marks.saved_marks_as_text(src.table("load_marks"))


# --- the cleansed zone and the star join -------------------------------------------------

def union_fact_years_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both yearly fact tables as one, by column name, with amounts read as decimals."""
    return union_fact_years(*_facts(_sources(spark, source_dir)))


def filter_promoted_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of both years made under a promotion (promotion_id above 0)."""
    return filter_promoted(union_fact_years(*_facts(_sources(spark, source_dir))))


def cleanse_promotion_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleansed zone, written as Parquet (replacing it) and read back.

    One row per promoted sale with its promotion's current version.
    """
    path = new_run_folder(spark, "cleansed")
    files.write_cleansed(cleansed_sales(_sources(spark, source_dir)), path)
    return spark.read.parquet(path)


def star_join_calendar_store_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleansed sales with their calendar day and store region."""
    return star_join_columns(matched_star(_sources(spark, source_dir)))


# --- the weekday/weekend aggregate ---------------------------------------------------------

def weekday_weekend_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The curated aggregate, written as headerless CSV and read back by position."""
    path = new_run_folder(spark, "curated")
    files.write_curated_csv(curated_aggregate(_sources(spark, source_dir)), path)
    return files.read_curated_csv(spark, path)


def weekday_weekend_sales_merged_nulls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The aggregate with NULL keys grouped together: exactly one row per group."""
    return curated_aggregate(_sources(spark, source_dir), merge_null_keys=True)


def weekday_weekend_sales_matched_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups with both weekday and weekend sales, cost not a key."""
    return weekday_weekend_sales_matched(matched_star(_sources(spark, source_dir)))


def weekday_weekend_sales_for_period_job(spark: SparkSession, source_dir: str,
                                         first_day: str = "1998-01-01", last_day: str = "1998-03-31") -> DataFrame:
    """The aggregate restated for one period of calendar days only (the first quarter of 1998)."""
    src = _sources(spark, source_dir)
    calendar = within_period(src.table("time_by_day"), first_day, last_day)
    # Days are numbered in order, so the period's first and last number bound the fact scans.
    first, last = calendar.agg(F.min("time_id"), F.max("time_id")).first()
    facts = [fact.where(F.col("time_id").between(first, last)) for fact in _facts(src)]
    return weekday_weekend_sales(matched_sales(src.table("promotion"), calendar, src.table("store"), *facts))


# --- reports -------------------------------------------------------------------------------

def _replace_and_read(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    root = new_run_folder(spark, label)
    database = f"promolake_{label}_{root.rsplit('/', 1)[-1]}"
    warehouse.ensure_database(spark, database, f"{root}/warehouse")
    name = f"`{database}`.`{label}`"
    warehouse.replace_table(df, name)
    return spark.table(name)


def total_sales_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the total sales report table and return it ordered by region."""
    report = reports.total_sales_report(curated_aggregate(_sources(spark, source_dir)))
    return _replace_and_read(spark, report, "total_sales").orderBy("region_id")


def best_promotions_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the best promotions report table and return it."""
    report = reports.best_promotions_report(curated_aggregate(_sources(spark, source_dir)))
    return _replace_and_read(spark, report, "best_promotions")


def region_month_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekday and weekend sales per region, year and month."""
    return reports.region_month_sales(curated_aggregate(_sources(spark, source_dir)))


def best_promotion_overall_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's best promotion across all months, ties kept."""
    return reports.best_promotion_overall(curated_aggregate(_sources(spark, source_dir)))


def best_promotion_per_region_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region and month's best promotions, ties kept."""
    return reports.best_promotion_per_region_month(curated_aggregate(_sources(spark, source_dir), merge_null_keys=True))


def best_promotion_per_region_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region and year's best promotions, ties kept."""
    return reports.best_promotion_per_region_year(curated_aggregate(_sources(spark, source_dir), merge_null_keys=True))


def weekend_share_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend share of promoted sales per region and year."""
    return reports.weekend_share_by_region(curated_aggregate(_sources(spark, source_dir)))


# --- promotion analytics -------------------------------------------------------------------

def promotion_sales_daily_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoted sales per promotion and day."""
    src = _sources(spark, source_dir)
    return analytics.promotion_sales_daily(cleansed_sales(src), src.table("time_by_day"))


def promotion_version_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each changed promotion evolved."""
    return promotion_version_history(_sources(spark, source_dir).table("promotion"))


def customer_promotion_reach_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct customers and sale rows per promotion."""
    return analytics.customer_promotion_reach(cleansed_sales(_sources(spark, source_dir)))


def promotion_sales_by_media_type_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoted sales per media type and year."""
    src = _sources(spark, source_dir)
    cleansed = cleansed_sales(src, promotion_columns=("cost", "media_type"))
    return analytics.promotion_sales_by_media_type(cleansed, src.table("time_by_day"))


def promotion_cost_sales_regression_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares fit of promoted sales against promotion cost."""
    return analytics.promotion_cost_sales_regression(cleansed_sales(_sources(spark, source_dir)))


def approx_distinct_customers_by_promotion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based distinct customers per promotion."""
    return analytics.approx_distinct_customers_by_promotion(cleansed_sales(_sources(spark, source_dir)))


def approx_sales_percentiles_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate sale-amount percentiles per region."""
    return analytics.approx_sales_percentiles_by_region(matched_star(_sources(spark, source_dir)))


def approx_top_products_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's ten most frequently sold products."""
    return analytics.top_products_by_region(matched_star(_sources(spark, source_dir)))


# --- data quality ----------------------------------------------------------------------------

def cast_sales_amount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct amount texts of the 1998 table with their exact values and row counts."""
    return sales_amount_texts(_sources(spark, source_dir).table("sales_fact_1998"))


def quarantine_malformed_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Set aside 1998 sales whose amount text can't be read; load the rest with amounts read.

    Both parts are written under a fresh folder; the quarantined rows are returned.
    """
    root = new_run_folder(spark, "quarantine")
    quarantined, kept = split_malformed_sales(_sources(spark, source_dir).table("sales_fact_1998"))
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantined")
    kept.write.mode("overwrite").parquet(f"{root}/loaded")
    return spark.read.parquet(f"{root}/quarantined")


def unmatched_sales_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per fact table, sales kept by the aggregate and sales dropped, by reason."""
    src = _sources(spark, source_dir)
    return quality.unmatched_sales_audit(
        {t: src.table(t) for t in FACT_TABLES}, src.table("promotion"), src.table("time_by_day"), src.table("store")
    )


def source_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and NULLs per column of every source table and the saved marks."""
    src = _sources(spark, source_dir)
    names = ("sales_fact_1997", "sales_fact_1998", "promotion", "store", "time_by_day", "load_marks")
    return quality.source_quality_report({t: src.table(t) for t in names})


def duplicate_sales_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows stored more than once, with their number of copies."""
    src = _sources(spark, source_dir)
    return quality.duplicate_sales_rows({t: src.table(t) for t in FACT_TABLES}, list(FACT_COLUMNS))


def late_arriving_sales_job(spark: SparkSession, source_dir: str, days: int = 30) -> DataFrame:
    """Per table and sale month, rows written more than 30 days after the sale day."""
    src = _sources(spark, source_dir)
    return quality.late_arriving_sales({t: src.table(t) for t in FACT_TABLES}, src.table("time_by_day"), days)


# --- sources and sinks -------------------------------------------------------------------

def read_source_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 1998 fact table read with its declared schema."""
    return read_declared(spark, _sources(spark, source_dir).path("sales_fact_1998"), SALES_1998_SOURCE_DDL)


def write_raw_snapshot_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write promotion to its raw-zone folder twice, each time replacing it; read it back."""
    path = f"{new_run_folder(spark, 'raw-snapshot')}/promotion"
    promotion = _sources(spark, source_dir).table("promotion")
    files.write_raw(promotion, path, mode="overwrite")
    files.write_raw(promotion, path, mode="overwrite")
    return files.read_raw(spark, path)


def write_cleansed_zone_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cleansed zone twice (replacing), and read it back: one copy."""
    path = new_run_folder(spark, "cleansed")
    cleansed = cleansed_sales(_sources(spark, source_dir))
    files.write_cleansed(cleansed, path)
    files.write_cleansed(cleansed, path)
    return spark.read.parquet(path)


def write_curated_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the aggregate as headerless CSV, read back by position with its types."""
    path = new_run_folder(spark, "curated")
    files.write_curated_csv(curated_aggregate(_sources(spark, source_dir)), path)
    return files.read_curated_csv(spark, path)


def write_with_file_limit_job(spark: SparkSession, source_dir: str, max_files: int = 2) -> DataFrame:
    """The cleansed zone written as at most two files (``max_files``) and read back."""
    path = new_run_folder(spark, "file-limit")
    sales = cleansed_sales(_sources(spark, source_dir))
    files.write_cleansed(files.limit_files(sales, max_files, "promotion_id", "store_id", "time_id", "product_id"), path)
    return spark.read.parquet(path)


def save_high_water_mark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save each tracked table's newest update time as its mark and read the marks back."""
    src = _sources(spark, source_dir)
    root = new_run_folder(spark, "marks")
    marks.save_marks(marks.latest_marks({t: src.table(t) for t in TRACKED_TABLES}), root)
    return marks.read_marks(spark, root)


def read_high_water_mark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The saved marks parsed into timestamps."""
    return marks.parse_saved_marks(_sources(spark, source_dir).table("load_marks"))


def bulk_load_curated_csv_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed aggregate table after loading every curated file into it twice.

    The second load replaces the first, so the table holds each row once.
    """
    root = new_run_folder(spark, "bulk-load")
    files.write_curated_csv(curated_aggregate(_sources(spark, source_dir)), f"{root}/curated")
    database = f"promolake_{root.rsplit('/', 1)[-1]}"
    warehouse.ensure_database(spark, database, f"{root}/warehouse")
    table = f"`{database}`.`aggregate_sales`"
    warehouse.replace_with_empty(spark, table, WAREHOUSE_AGGREGATE_DDL)
    warehouse.bulk_load_curated(spark, f"{root}/curated", table)
    return warehouse.bulk_load_curated(spark, f"{root}/curated", table)


def publish_aggregate_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the curated aggregate and publish it as the typed warehouse table."""
    root = new_run_folder(spark, "publish")
    files.write_curated_csv(curated_aggregate(_sources(spark, source_dir)), f"{root}/curated")
    database = f"promolake_{root.rsplit('/', 1)[-1]}"
    return warehouse.publish_aggregate(spark, f"{root}/curated", database, location=f"{root}/warehouse")


def rows_changed_since_mark_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 1997 fact rows written after that table's saved mark."""
    src = _sources(spark, source_dir)
    mark = _saved_marks(src).get("sales_fact_1997")
    return ingest.rows_changed_since(src.table("sales_fact_1997"), mark).select(*FACT_COLUMNS)


# --- loads and refreshes -------------------------------------------------------------------

def snapshot_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial full load into a new raw zone."""
    zone = RawZone(spark, new_run_folder(spark, "raw"), fresh=True)
    return ingest.snapshot_load(spark, _sources(spark, source_dir), zone)


def incremental_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental load from the saved marks into a new raw zone."""
    src = _sources(spark, source_dir)
    zone = RawZone(spark, new_run_folder(spark, "raw"), fresh=True)
    return ingest.incremental_load(spark, src, zone, _saved_marks(src))


def detect_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether any tracked table has rows newer than its saved mark."""
    src = _sources(spark, source_dir)
    return ingest.detect_changes(src, _saved_marks(src))


def catch_up_incremental_loads_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay hourly loads from the saved marks into a new raw zone."""
    src = _sources(spark, source_dir)
    zone = RawZone(spark, new_run_folder(spark, "raw"), fresh=True)
    return ingest.catch_up_incremental_loads(spark, src, zone, _saved_marks(src))


def full_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly rebuild into fresh zones; returns the published aggregate."""
    root = new_run_folder(spark, "refresh")
    zones = refresh.Zones.under(root, f"promolake_{root.rsplit('/', 1)[-1]}")
    return refresh.full_refresh(spark, _sources(spark, source_dir), zones, fresh=True)


def merge_promotion_updates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current-promotions table after merging every promotion version into it."""
    promotion = _sources(spark, source_dir).table("promotion")
    path = new_run_folder(spark, "current-promotions")
    empty = spark.createDataFrame([], promotion.schema)
    merge_promotion_versions(empty, promotion).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- further views of the same data -----------------------------------------------------

def promotion_return_on_cost_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoted sales per promotion against its current cost."""
    return analytics.promotion_return_on_cost(cleansed_sales(_sources(spark, source_dir)))


def promotion_lift_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoted versus unpromoted sales per region and month."""
    src = _sources(spark, source_dir)
    return analytics.promotion_lift_by_region(
        union_fact_years(*_facts(src)), filter_promoted(src.table("promotion")),
        src.table("time_by_day"), src.table("store"),
    )


def sales_outside_promotion_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per promotion, promoted sales made outside its planned run."""
    src = _sources(spark, source_dir)
    cleansed = cleansed_sales(src, promotion_columns=("cost", "start_date", "end_date"))
    return quality.sales_outside_promotion_run(cleansed, src.table("time_by_day"))


def store_type_promotion_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoted sales per store format and year."""
    src = _sources(spark, source_dir)
    return analytics.store_type_promotion_sales(cleansed_sales(src), src.table("time_by_day"), src.table("store"))


def promotion_sales_weekly_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoted sales per promotion and calendar week."""
    src = _sources(spark, source_dir)
    return analytics.promotion_sales_weekly(cleansed_sales(src), src.table("time_by_day"))


def promotion_sales_month_over_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change of each promotion's sales per region."""
    return analytics.promotion_sales_month_over_month(matched_star(_sources(spark, source_dir)))


def repeat_customers_by_promotion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who bought more than once under each promotion."""
    return analytics.repeat_customers_by_promotion(cleansed_sales(_sources(spark, source_dir)))


def promotion_share_of_region_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each promotion's share of its region's monthly promoted sales."""
    return analytics.promotion_share_of_region_sales(matched_star(_sources(spark, source_dir)))


def promotion_sales_by_version_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promoted sales credited to the promotion version in force on their day."""
    src = _sources(spark, source_dir)
    return promotion_sales_by_version(src.table("promotion"), union_fact_years(*_facts(src)), src.table("time_by_day"))


def customers_won_by_promotion_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """New customers each promotion brought in, and how many came back."""
    src = _sources(spark, source_dir)
    return customers.customers_won_by_promotion(
        union_fact_years(*_facts(src)), src.table("promotion"), src.table("time_by_day")
    )


def products_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in one basket, and how much more often than chance."""
    return customers.products_bought_together(union_fact_years(*_facts(_sources(spark, source_dir))))


def store_sales_gaps_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's unbroken runs of days without sales."""
    src = _sources(spark, source_dir)
    return quality.store_sales_gaps(src.table("store"), src.table("time_by_day"), *_facts(src))


def forecast_region_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each region's promoted sales forecast for the calendar's last four weeks."""
    src = _sources(spark, source_dir)
    return forecast.forecast_region_sales(matched_star(src), src.table("time_by_day"))


def promotion_aftereffects_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each promotion's customers spent before, during and after it."""
    src = _sources(spark, source_dir)
    cleansed = cleansed_sales(src, promotion_columns=("cost", "start_date", "end_date"))
    return campaigns.promotion_aftereffects(cleansed, union_fact_years(*_facts(src)), src.table("time_by_day"))


def widest_joint_reach_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty promotions that together reach as many different customers as possible."""
    path = new_run_folder(spark, "customers-by-promotions")
    campaigns.customers_by_promotions(cleansed_sales(_sources(spark, source_dir))).write.parquet(path)
    return campaigns.widest_joint_reach(spark.read.parquet(path))


def segment_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers in five segments by how recently, how often and for how much they bought."""
    src = _sources(spark, source_dir)
    path = new_run_folder(spark, "customer-measures")
    segments.customer_measures(union_fact_years(*_facts(src)), src.table("time_by_day")).write.parquet(path)
    return segments.segment_customers(spark.read.parquet(path))


def predict_promotion_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What promotions planned for the second half of 1998 will sell, predicted from their plans."""
    src = _sources(spark, source_dir)
    return forecast.predict_promotion_sales(src.table("promotion"), cleansed_sales(src), src.table("time_by_day"), "1998-07-01")
