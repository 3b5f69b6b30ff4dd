"""The forecast beats repeating the last week, and learns nothing from the days it forecasts."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from promolake import jobs
from promolake.operators.forecast import forecast_region_sales, predict_promotion_sales
from promolake.sources.tables import FileSources
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_error_against_the_simple_guess(spark, folder):
    src = FileSources(spark, data_dir(folder))
    found = jobs.forecast_region_sales_job(spark, data_dir(folder)).collect()
    star = jobs.matched_star(src).where("region_id is not null").groupBy("region_id", "the_date").agg(F.sum("store_sales").alias("s"))
    sales = {(r.region_id, r.the_date): float(r.s or 0) for r in star.collect()}
    ahead = sorted({r.the_date for r in found})
    calendar = sorted({r.the_date for r in src.table("time_by_day").collect()})
    assert ahead == calendar[-28:]
    assert {r.region_id for r in found} == {region for region, day in sales if day < ahead[0]}
    week = {day.weekday(): day for day in calendar[-35:-28]}
    error = guess = 0.0
    for r in found:
        actual = sales.get((r.region_id, r.the_date), 0.0)
        assert float(r.actual_sales) == pytest.approx(actual)
        error += (r.forecast_sales - actual) ** 2
        guess += (sales.get((r.region_id, week[r.the_date.weekday()]), 0.0) - actual) ** 2
    assert error <= 0.8 * guess


def test_sales_on_forecast_days_change_nothing(spark):
    src = FileSources(spark, data_dir("sf0.001"))
    star, calendar = jobs.matched_star(src), src.table("time_by_day")
    late = F.col("the_date") > F.lit("1998-12-03").cast("date")
    changed = star.withColumn("store_sales", F.when(late, F.lit(9999).cast("decimal(10,4)")).otherwise(F.col("store_sales")))
    before, after = (
        {(r.region_id, r.the_date): r.forecast_sales for r in forecast_region_sales(s, calendar).collect()} for s in (star, changed)
    )
    assert before.keys() == after.keys() and all(after[k] == pytest.approx(before[k]) for k in before)


def test_short_and_empty_calendars(spark):
    src = FileSources(spark, data_dir("sf0.001"))
    star, calendar = jobs.matched_star(src), src.table("time_by_day")
    short = forecast_region_sales(star, calendar.where("the_date > '1998-11-20'"))
    assert all(r.forecast_sales is not None for r in short.collect())
    assert forecast_region_sales(star, calendar.limit(0)).count() == 0


FIRST_DAY = "1998-07-01"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_plans_predict_sales_better_than_the_mean(spark, folder):
    src = FileSources(spark, data_dir(folder))
    found = jobs.predict_promotion_sales_job(spark, data_dir(folder)).collect()
    start, end = dt.datetime(1998, 7, 1), dt.datetime(1998, 12, 31)
    cleansed = jobs.cleansed_sales(src)
    totals = {r[0]: r[1] or 0 for r in cleansed.groupBy("promotion_id").agg(F.sum("store_sales")).collect()}
    early = cleansed.join(src.table("time_by_day").where(f"the_date < '{FIRST_DAY}'"), "time_id")
    known = {r[0]: r[1] or 0 for r in early.groupBy("promotion_id").agg(F.sum("store_sales")).collect()}
    plans = jobs.merge_promotion_versions(src.table("promotion").limit(0), src.table("promotion")).where("promotion_id > 0").collect()
    coming = {p.promotion_id for p in plans if p.start_date and p.end_date and p.start_date >= start and p.end_date <= end}
    assert {r.promotion_id for r in found} == coming and len(found) == len(coming)
    assert all(r.actual_sales == totals.get(r.promotion_id, 0) and r.predicted_sales >= 0 for r in found)
    past = [math.log1p(max(0, known.get(p.promotion_id, 0))) for p in plans if p.end_date and p.end_date < start]
    guess = sum(past) / len(past)
    actual = [math.log1p(max(0, r.actual_sales)) for r in found]
    error = sum((math.log1p(r.predicted_sales) - a) ** 2 for r, a in zip(found, actual, strict=True))
    assert error <= 0.9 * sum((guess - a) ** 2 for a in actual)


def test_later_sales_change_no_prediction(spark):
    src = FileSources(spark, data_dir("sf0.001"))
    promotion, cleansed, calendar = src.table("promotion"), jobs.cleansed_sales(src), src.table("time_by_day")
    early = cleansed.join(calendar.where(f"the_date < '{FIRST_DAY}'").select("time_id"), "time_id", "left_semi")
    whole, part, none = (
        {r.promotion_id: r.predicted_sales for r in predict_promotion_sales(promotion, sales, calendar, FIRST_DAY).collect()}
        for sales in (cleansed, early, cleansed.limit(0))
    )
    assert whole.keys() == part.keys() == none.keys() and whole
    assert all(part[k] == pytest.approx(whole[k]) for k in whole)
    assert not any(none.values())
