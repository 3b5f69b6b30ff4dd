"""Session views give SQL the same results as the jobs."""

from promolake import jobs
from promolake.sources.tables import FileSources
from promolake.views import register_views
from tests.compare import normalized
from tests.conftest import data_dir


def test_sql_over_the_views_matches_the_jobs(spark):
    names = register_views(spark, FileSources(spark, data_dir("sf0.001")), prefix="t_")
    assert "t_weekday_weekend_sales" in names
    by_region = spark.sql(
        "SELECT region_id, the_year, the_month, CAST(sum(weekday_sales) AS DECIMAL(38,4)) AS weekday_sales, "
        "CAST(sum(weekend_sales) AS DECIMAL(38,4)) AS weekend_sales "
        "FROM t_weekday_weekend_sales GROUP BY region_id, the_year, the_month"
    )
    expected = jobs.region_month_sales_job(spark, data_dir("sf0.001"))
    assert normalized(by_region.collect()) == normalized(expected.collect())
    assert spark.table("t_cleansed_sales").count() == jobs.cleanse_promotion_sales_job(
        spark, data_dir("sf0.001")).count()
