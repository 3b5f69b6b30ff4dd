"""Promotion analytics over the cleansed zone and the star join: sales by day,
week and month (with month-over-month change and shares of a region), reach
and repeat customers, channels and store formats, lift, cost effectiveness
and fast approximate views.

Exact distinct counts are planned by Spark as a two-level aggregation keyed
first on (promotion, customer), or pre-aggregated per promotion (and store)
by hand, so one very large promotion is still spread over many tasks.
Approximate answers use mergeable sketches (HyperLogLog, quantile summaries)
that combine partially before the shuffle. Windows only ever run over
aggregated rows (one per promotion and month, or per product), never over sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolake.operators.cleanse import join_calendar
from promolake.operators.ranking import top_n


def promotion_sales_daily(cleansed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales amount, units and row count per promotion and calendar date."""
    return (
        join_calendar(cleansed, calendar)
        .groupBy("promotion_id", "the_date")
        .agg(
            F.sum("store_sales").cast("decimal(20,4)").alias("store_sales"),
            F.sum("unit_sales").cast("decimal(20,4)").alias("unit_sales"),
            F.count(F.lit(1)).alias("sale_rows"),
        )
    )


def customer_promotion_reach(cleansed: DataFrame) -> DataFrame:
    """Exact distinct customers (NULL not counted) and sale rows per promotion."""
    return cleansed.groupBy("promotion_id").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("sale_rows"),
    )


def promotion_sales_by_media_type(cleansed_with_media: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales and number of promotions per media type (as stored) and calendar year.

    Expects the cleansed sales carrying their promotion's current ``media_type``.
    Sales are first summed per promotion (a media type is a promotion
    attribute), so the distinct count runs over that small result instead of
    replicating every sale.
    """
    per_promotion = (
        join_calendar(cleansed_with_media, calendar)
        .groupBy("media_type", "the_year", "promotion_id")
        .agg(F.sum("store_sales").alias("store_sales"))
    )
    return per_promotion.groupBy("media_type", "the_year").agg(
        F.sum("store_sales").cast("decimal(38,4)").alias("store_sales"),
        F.count("promotion_id").alias("promotions"),
    )


def promotion_cost_sales_regression(cleansed: DataFrame) -> DataFrame:
    """Least-squares fit of a promotion's total sales against its current cost.

    One point per promotion with a cost and some sales; slope, intercept and r2
    are NULL when the costs take fewer than two distinct values.
    """
    points = (
        cleansed.groupBy("promotion_id")
        .agg(F.sum("store_sales").alias("y"), F.max("cost").alias("x"))
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
        .select(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"))
    )
    return points.agg(
        F.count(F.lit(1)).alias("promotions"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.when(F.regr_slope("y", "x").isNotNull(), F.regr_r2("y", "x")).alias("r2"),
    )


def approx_distinct_customers_by_promotion(cleansed: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct customers per promotion.

    The sketch keeps exact coupons while a promotion has few customers (so
    small counts come out exact) and switches to 2^``lg_config_k`` registers
    beyond that: 16 KB per promotion and a relative standard error of 0.8%,
    which keeps every estimate well within 5% of the exact count. Sketches
    merge before the shuffle, so only one sketch per promotion and task moves.
    """
    sketch = F.hll_sketch_agg("customer_id", lg_config_k)
    return cleansed.groupBy("promotion_id").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("distinct_customers")
    )


def approx_sales_percentiles_by_region(star: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile sale amounts per region.

    Each result is an amount that occurs in the region, with a rank error of at
    most n / ``accuracy``.
    """
    amounts = star.where(F.col("store_sales").isNotNull() & F.col("region_id").isNotNull())
    q = F.percentile_approx("store_sales", [0.5, 0.9, 0.99], accuracy)
    return (
        amounts.groupBy("region_id")
        .agg(q.alias("_q"))
        .select(
            "region_id",
            F.col("_q")[0].cast("decimal(10,4)").alias("p50"),
            F.col("_q")[1].cast("decimal(10,4)").alias("p90"),
            F.col("_q")[2].cast("decimal(10,4)").alias("p99"),
        )
    )


def top_products_by_region(star: DataFrame, n: int = 10) -> DataFrame:
    """Each region's ``n`` most frequently sold products with their row counts.

    Counts are exact (a partial aggregate per region and product), which meets
    any approximation bound; only the top ``n`` per region survive the window,
    and the per-partition limit runs before the shuffle.
    """
    counts = (
        star.where(F.col("region_id").isNotNull())
        .groupBy("region_id", "product_id")
        .agg(F.count(F.lit(1)).alias("est_rows"))
    )
    return top_n(counts, ["region_id"], [F.col("est_rows").desc(), F.col("product_id").asc_nulls_last()], n)


def promotion_return_on_cost(cleansed: DataFrame) -> DataFrame:
    """Per promotion: its current name and cost, total promoted sales and rows, and
    sales per unit of cost (NULL when the cost is NULL or 0).

    The sales are summed with the name as a key first. Its maximum, a text, would have
    Spark sort every sale.
    """
    named = cleansed.groupBy("promotion_id", "promotion_name", "cost").agg(
        F.sum("store_sales").alias("store_sales"), F.count(F.lit(1)).alias("sale_rows")
    )
    summed = named.groupBy("promotion_id").agg(
        F.max("promotion_name").alias("promotion_name"),
        F.max("cost").alias("cost"),
        F.sum("store_sales").cast("decimal(20,4)").alias("store_sales"),
        F.sum("sale_rows").alias("sale_rows"),
    )
    per_cost = F.when(F.col("cost") != 0, F.col("store_sales").cast("double") / F.col("cost").cast("double"))
    return summed.withColumn("sales_per_cost", per_cost.cast("double"))


def promotion_lift_by_region(sales: DataFrame, promoted_ids: DataFrame, calendar: DataFrame,
                             store: DataFrame) -> DataFrame:
    """Promoted and unpromoted sales per region, year and month, and the promoted share.

    ``sales`` are all fact rows (both years); a sale is promoted when its
    promotion_id is above 0 and the promotion exists (``promoted_ids``), and
    unpromoted when its promotion_id is 0. Sales must match the calendar and
    the store; NULL amounts are ignored.
    """
    flagged = sales.join(
        promoted_ids.select("promotion_id").distinct().withColumn("_known", F.lit(True)), "promotion_id", "left"
    )
    joined = flagged.join(calendar.select("time_id", "the_year", "the_month"), "time_id").join(
        store.select("store_id", "region_id"), "store_id"
    )
    promoted = (F.col("promotion_id") > 0) & F.col("_known").isNotNull()
    summed = joined.groupBy("region_id", "the_year", "the_month").agg(
        F.coalesce(F.sum(F.when(promoted, F.col("store_sales"))), F.lit(0)).cast("decimal(38,4)").alias("promoted_sales"),
        F.coalesce(F.sum(F.when(F.col("promotion_id") == 0, F.col("store_sales"))), F.lit(0))
        .cast("decimal(38,4)")
        .alias("unpromoted_sales"),
    )
    total = F.col("promoted_sales") + F.col("unpromoted_sales")
    return summed.withColumn(
        "promoted_share", F.when(total != 0, F.col("promoted_sales").cast("double") / total.cast("double"))
    )


def store_type_promotion_sales(cleansed: DataFrame, calendar: DataFrame, store: DataFrame) -> DataFrame:
    """Promoted sales per store format (as stored; NULL its own group) and calendar year,
    with the number of distinct promotions and stores behind them.

    Sales are first summed per promotion and store, so the two distinct counts
    run over that small result rather than over every sale.
    """
    per_pair = (
        join_calendar(cleansed, calendar)
        .join(store.select("store_id", "store_type"), "store_id")
        .groupBy("store_type", "the_year", "promotion_id", "store_id")
        .agg(F.sum("store_sales").alias("store_sales"))
    )
    return per_pair.groupBy("store_type", "the_year").agg(
        F.sum("store_sales").cast("decimal(38,4)").alias("store_sales"),
        F.count_distinct("promotion_id").alias("promotions"),
        F.count_distinct("store_id").alias("stores"),
    )


def promotion_sales_weekly(cleansed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales amount and row count per promotion and calendar week (year and week of year)."""
    weeks = calendar.select("time_id", "the_year", "week_of_year")
    return (
        cleansed.join(weeks, "time_id")
        .groupBy("promotion_id", "the_year", "week_of_year")
        .agg(F.sum("store_sales").cast("decimal(20,4)").alias("store_sales"), F.count(F.lit(1)).alias("sale_rows"))
    )


def promotion_sales_month_over_month(matched: DataFrame) -> DataFrame:
    """Per region and promotion, each month's promoted sales on named days and the
    change from the previous month in which that promotion sold in that region.

    The window is partitioned by (region, promotion) over at most one row per
    month, so no partition grows with the number of sales.
    """
    monthly = (
        matched.where(
            F.col("the_day").isNotNull() & F.col("region_id").isNotNull() & F.col("promotion_id").isNotNull()
        )
        .groupBy("region_id", "promotion_id", "the_year", "month_of_year")
        .agg(F.sum("store_sales").cast("decimal(20,4)").alias("store_sales"))
    )
    order = Window.partitionBy("region_id", "promotion_id").orderBy("the_year", "month_of_year")
    previous = F.lag("store_sales").over(order)
    return monthly.select(
        "region_id", "promotion_id", "the_year", "month_of_year", "store_sales",
        previous.alias("previous_sales"),
        (F.col("store_sales") - previous).cast("decimal(21,4)").alias("change"),
    )


def repeat_customers_by_promotion(cleansed: DataFrame) -> DataFrame:
    """Per promotion: customers (non-NULL) who bought under it, and how many of them
    bought two or more times. Counted per (promotion, customer) first, so one
    promotion's customers spread over many tasks."""
    per_customer = (
        cleansed.where(F.col("customer_id").isNotNull())
        .groupBy("promotion_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return per_customer.groupBy("promotion_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("purchases") >= 2).alias("repeat_customers"),
    )


def promotion_share_of_region_sales(matched: DataFrame) -> DataFrame:
    """Each promotion's promoted sales on named days per region, year and month, and
    its share of the region's total for that month (NULL when the total is 0).

    Sales are summed per promotion first; the share window then runs over one
    row per promotion and month, never over sales.
    """
    monthly = (
        matched.where(F.col("the_day").isNotNull() & F.col("region_id").isNotNull())
        .groupBy("region_id", "the_year", "the_month", "promotion_id")
        .agg(F.coalesce(F.sum("store_sales"), F.lit(0)).cast("decimal(20,4)").alias("store_sales"))
    )
    total = F.sum("store_sales").over(Window.partitionBy("region_id", "the_year", "the_month"))
    return monthly.withColumn(
        "share", F.when(total != 0, F.col("store_sales").cast("double") / total.cast("double"))
    )
