"""Invariants that hold between jobs, checked on the regular and odd tables."""

import pytest
from pyspark.sql import functions as F

from promolake import jobs
from promolake.schema import FACT_COLUMNS
from promolake.sources.tables import FileSources
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_region_month_sums_equal_the_aggregate(spark, folder):
    agg = jobs.curated_aggregate(FileSources(spark, data_dir(folder)))
    region = jobs.region_month_sales_job(spark, data_dir(folder))
    totals = lambda df: df.agg(F.sum("weekday_sales"), F.sum("weekend_sales")).first()
    assert tuple(totals(agg)) == tuple(totals(region))


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_aggregate_has_one_row_per_group(spark, folder):
    merged = jobs.weekday_weekend_sales_merged_nulls_job(spark, data_dir(folder))
    keys = ["promotion_id", "region_id", "the_year", "the_month", "cost"]
    assert merged.count() == merged.select(*keys).distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_day_split_adds_up_to_the_sales_on_named_days(spark, folder):
    src = FileSources(spark, data_dir(folder))
    matched = jobs.matched_star(src).where(F.col("the_day").isNotNull())
    agg = jobs.curated_aggregate(src)
    split = agg.agg(F.sum(F.col("weekday_sales") + F.col("weekend_sales"))).first()[0]
    assert split == matched.agg(F.sum("store_sales")).first()[0]


@pytest.mark.parametrize("folder", FOLDERS)
def test_reach_never_exceeds_rows(spark, folder):
    reach = jobs.customer_promotion_reach_job(spark, data_dir(folder))
    assert reach.where(F.col("customers") > F.col("sale_rows")).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicates_account_for_the_distinct_rows(spark, folder):
    src = FileSources(spark, data_dir(folder))
    dups = jobs.duplicate_sales_rows_job(spark, data_dir(folder))
    for table in ("sales_fact_1997", "sales_fact_1998"):
        df = src.table(table).select(*FACT_COLUMNS)
        extra = dups.where(F.col("table_name") == table).agg(F.sum(F.col("copies") - 1)).first()[0] or 0
        assert df.count() - extra == df.distinct().count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_audit_accounts_for_every_fact_row(spark, folder):
    src = FileSources(spark, data_dir(folder))
    audit = {r["table_name"]: r["n"] for r in jobs.unmatched_sales_audit_job(spark, data_dir(folder))
             .groupBy("table_name").agg(F.sum("rows").alias("n")).collect()}
    for table in ("sales_fact_1997", "sales_fact_1998"):
        assert audit[table] == src.table(table).count()
    kept = jobs.unmatched_sales_audit_job(spark, data_dir(folder)).where("reason = 'kept'") \
        .agg(F.sum("rows")).first()[0]
    assert kept == jobs.matched_star(src).where(F.col("the_day").isNotNull()).count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_union_keeps_every_row(spark, folder):
    src = FileSources(spark, data_dir(folder))
    union = jobs.union_fact_years_job(spark, data_dir(folder))
    assert union.count() == src.table("sales_fact_1997").count() + src.table("sales_fact_1998").count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_weekend_share_is_a_share(spark, folder):
    share = jobs.weekend_share_by_region_job(spark, data_dir(folder))
    non_negative = share.where((F.col("weekday_sales") >= 0) & (F.col("weekend_sales") >= 0))
    assert non_negative.where((F.col("weekend_share") < 0) | (F.col("weekend_share") > 1)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_period_rows_are_flagship_rows(spark, folder):
    period = jobs.weekday_weekend_sales_for_period_job(spark, data_dir(folder))
    flagship = jobs.curated_aggregate(FileSources(spark, data_dir(folder)))
    in_period = flagship.where((F.col("the_year") == 1998) & F.col("the_month").isin("January", "February", "March"))
    assert period.exceptAll(in_period).count() == 0 and in_period.exceptAll(period).count() == 0
