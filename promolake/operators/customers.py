"""What customers do around promotions: whom a promotion won, and what is bought together.

Sales are reduced to one row per customer and promotion, or per basket and product, before
anything is compared. Repeated sales rows therefore change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def customers_won_by_promotion(sales: DataFrame, promotion: DataFrame, calendar: DataFrame) -> DataFrame:
    """New customers per promotion, and how many of them came back.

    A promotion wins each customer who bought under it on the first day of all their
    purchases; several can win the same one. ``came_back`` counts those who bought on a later
    day, ``came_back_unpromoted`` those who then bought without a promotion. Sales without a
    customer or a calendar day are left out.
    """
    promoted = F.when(F.col("promotion_id") > 0, F.col("promotion_id"))
    days = (
        sales.where(F.col("customer_id").isNotNull())
        .select("customer_id", "time_id", promoted.alias("promotion_id"))
        .join(calendar.select("time_id", "the_date"), "time_id")
        .groupBy("customer_id", "promotion_id")
        .agg(F.min("the_date").alias("first"), F.max("the_date").alias("last"))
    )
    # At most one row for each promotion and one for purchases without any.
    customer = Window.partitionBy("customer_id")
    won = (
        days.withColumns({
            "joined": F.min("first").over(customer),
            "left": F.max("last").over(customer),
            "left_unpromoted": F.max(F.when(F.col("promotion_id").isNull(), F.col("last"))).over(customer),
        })
        .where("promotion_id is not null and first = joined")
        .join(promotion.select("promotion_id").distinct(), "promotion_id", "left_semi")
    )
    return won.groupBy("promotion_id").agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.count_if(F.col("left") > F.col("joined")).alias("came_back"),
        F.count_if(F.col("left_unpromoted") > F.col("joined")).alias("came_back_unpromoted"),
    )


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Pairs of products that customers bought on the same day, and how much more often than chance.

    A basket holds the distinct products of one customer and day. ``baskets`` counts those
    with both products; ``lift`` divides that by what independent purchases would give.

    The baskets are joined with themselves on customer and day, so no task holds more than the
    rows of its own baskets, and adaptive execution splits a very large one. A basket has no
    more rows than there are products. Pairs are counted in each task before the shuffle.
    """
    rows = sales.where(F.col("customer_id").isNotNull())
    baskets = rows.select("customer_id", "time_id", "product_id").distinct()
    all_baskets = rows.select("customer_id", "time_id").distinct().agg(F.count(F.lit(1))).scalar()
    each = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    first = baskets.withColumnRenamed("product_id", "product_a")
    second = baskets.withColumnRenamed("product_id", "product_b")
    pairs = (
        first.join(second, ["customer_id", "time_id"])
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("baskets"))
    )
    for side in ("product_a", "product_b"):
        pairs = pairs.join(each.select(F.col("product_id").alias(side), F.col("n").alias(f"n_{side}")), side)
    lift = F.col("baskets").cast("double") * all_baskets / (F.col("n_product_a").cast("double") * F.col("n_product_b"))
    return pairs.select("product_a", "product_b", "baskets", lift.alias("lift"))
