"""Forecasts: daily sales per region, and what planned promotions will sell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.operators.facts import filter_promoted
from promolake.operators.promotions import current_promotions

#: A year in whole weeks, so that a day is compared with the same weekday.
YEAR = 364


def forecast_region_sales(star: DataFrame, calendar: DataFrame, days: int = 28, recent: int = 56) -> DataFrame:
    """Forecast each region's promoted sales for the last ``days`` dates of the calendar.

    The forecast multiplies three things, all learned from earlier dates alone:

    * the region's mean daily sales over the ``recent`` days before,
    * how much of a week's sales the whole chain makes on that weekday, over the same days,
    * how the chain's sales in the week around that date a year ago compare with those of the
      ``recent`` days before the forecast a year ago (1 if the calendar does not reach back).

    Regions are small and noisy, so only the level is their own. Returns (region_id, the_date,
    forecast_sales, actual_sales) for every region that had a sale before. Sales are summed per
    region and day first; everything after that is as small as regions times dates.
    """
    dates = calendar.select("the_date").where(F.col("the_date").isNotNull()).distinct()
    ahead = dates.orderBy(F.desc("the_date")).limit(days)
    start = ahead.agg(F.min("the_date")).scalar()
    daily = star.where(F.col("region_id").isNotNull()).groupBy("region_id", "the_date").agg(
        F.coalesce(F.sum("store_sales"), F.lit(0)).cast("decimal(20,4)").alias("sales")
    )
    known = daily.where(F.col("the_date") < start)

    # The chain's sales on every earlier date, 0 included.
    chain = dates.where(F.col("the_date") < start).join(
        known.groupBy("the_date").agg(F.sum("sales").cast("double").alias("sales")), "the_date", "left"
    ).select("the_date", F.coalesce("sales", F.lit(0.0)).alias("sales"))
    in_recent = F.col("the_date") >= F.date_sub(start, recent)
    last_year = F.col("the_date").between(F.date_sub(start, YEAR + recent), F.date_sub(start, YEAR + 1))
    means = chain.agg(F.struct(
        F.avg(F.when(in_recent, F.col("sales"))).alias("recent"),
        F.avg(F.when(last_year, F.col("sales"))).alias("last_year"),
        F.count_if(in_recent).alias("recent_days"),
    )).scalar()
    weekdays = chain.where(in_recent).groupBy(F.dayofweek("the_date").alias("weekday")).agg(F.avg("sales").alias("weekday_mean"))
    season = (
        chain.select("the_date", "sales", F.explode(F.sequence(F.lit(YEAR - 3), F.lit(YEAR + 3))).alias("later"))
        .groupBy(F.date_add("the_date", F.col("later")).alias("the_date"))
        .agg(F.avg("sales").alias("season_mean"))
    )

    def share(part: str, whole: str):
        return F.coalesce(F.when((F.col(part) > 0) & (means[whole] > 0), F.col(part) / means[whole]), F.lit(1.0))

    factor = share("weekday_mean", "recent") * share("season_mean", "last_year")
    factors = (
        ahead.withColumn("weekday", F.dayofweek("the_date"))
        .join(weekdays, "weekday", "left")
        .join(season, "the_date", "left")
        .select(F.struct("the_date", factor.alias("factor")).alias("day"))
    )
    # As many entries as there are days to forecast.
    profile = factors.agg(F.collect_list("day")).scalar()
    levels = known.groupBy("region_id").agg(F.sum(F.when(in_recent, F.col("sales"))).cast("double").alias("level"))
    forecast = levels.select("region_id", "level", F.explode(profile).alias("day")).select(
        "region_id", "day.the_date",
        F.coalesce(F.col("level") / means["recent_days"] * F.col("day.factor"), F.lit(0.0)).alias("forecast_sales"),
    )
    actual = daily.withColumnRenamed("sales", "actual_sales")
    return forecast.join(actual, ["region_id", "the_date"], "left").select(
        "region_id", "the_date", "forecast_sales",
        F.coalesce("actual_sales", F.lit(0)).cast("decimal(20,4)").alias("actual_sales"),
    )


def predict_promotion_sales(promotion: DataFrame, cleansed: DataFrame, calendar: DataFrame, first_day: str) -> DataFrame:
    """Predict what each promotion that starts on or after ``first_day`` and ends within the calendar will sell.

    The longer a promotion runs, the more it sells: a line through the logarithms of length and
    sales is fitted to the promotions that ended before ``first_day``, with their sales before
    that day. Costs and media say next to nothing about sales and are not used. Logarithms keep
    the few very large campaigns from deciding the fit. Without earlier promotions all
    predictions are 0.

    Returns (promotion_id, predicted_sales, actual_sales). Sales are summed per promotion
    before anything else, so all that follows is as small as the promotion table.
    """
    start = F.lit(first_day).cast("date")
    plans = current_promotions(filter_promoted(promotion)).select(
        "promotion_id", F.to_date("start_date").alias("begins"), F.to_date("end_date").alias("ends")
    ).withColumn("length", F.ln(F.greatest(F.datediff("ends", "begins") + 1, F.lit(1)).cast("double")))
    early_days = calendar.where(F.col("the_date") < start).select("time_id", F.lit(True).alias("early"))
    sums = cleansed.join(early_days, "time_id", "left").groupBy("promotion_id").agg(
        F.sum("store_sales").alias("total"), F.sum(F.when(F.col("early"), F.col("store_sales"))).alias("known")
    )
    sold = plans.join(sums, "promotion_id", "left")
    known = F.log1p(F.greatest(F.coalesce("known", F.lit(0)).cast("double"), F.lit(0.0)))
    past = sold.where((F.col("ends") < start) & F.col("begins").isNotNull()).withColumn("known", known)
    line = past.agg(F.struct(
        F.regr_slope("known", "length").alias("slope"),
        F.regr_intercept("known", "length").alias("intercept"),
        F.avg("known").alias("mean"),
    )).scalar()
    expected = F.coalesce(line["intercept"] + line["slope"] * F.col("length"), line["mean"], F.lit(0.0))
    last_day = calendar.agg(F.max("the_date")).scalar()
    return sold.where((F.col("begins") >= start) & (F.col("ends") <= last_day)).select(
        "promotion_id",
        F.greatest(F.expm1(expected), F.lit(0.0)).alias("predicted_sales"),
        F.coalesce("total", F.lit(0)).cast("decimal(38,4)").alias("actual_sales"),
    )
