"""What a promotion does to its customers' spending, and which promotions to combine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def promotion_aftereffects(cleansed: DataFrame, sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """What each promotion's customers spent before, during and after its run, on anything.

    The spans before and after are as long as the run itself; promotions for which they leave
    the calendar are left out. ``cleansed`` carries the current start_date and end_date.

    A customer's purchases are not paired with their promotions. Each run marks the four days
    on which a span starts or ends, and the customer's running total there is read off in one
    pass. A customer has at most one row a day and four a promotion in it.
    """
    start, end = F.to_date("start_date"), F.to_date("end_date")
    bounds = calendar.agg(F.struct(F.min("the_date").alias("first"), F.max("the_date").alias("last"))).scalar()
    runs = cleansed.where(F.col("customer_id").isNotNull()).select(
        "promotion_id", "customer_id", start.alias("start"), end.alias("end"), (F.datediff(end, start) + 1).alias("days")
    ).distinct()
    opens, closes = F.date_sub("start", F.col("days")), F.date_add("end", F.col("days"))
    edges = runs.where((F.col("days") > 0) & (opens >= bounds["first"]) & (closes <= bounds["last"])).select(
        "promotion_id", "customer_id",
        F.posexplode(F.array(opens, "start", F.date_add("end", 1), F.date_add(closes, 1))).alias("edge", "the_date"),
    )
    spent = (
        sales.where(F.col("customer_id").isNotNull() & F.col("store_sales").isNotNull())
        .join(calendar.select("time_id", "the_date"), "time_id")
        .groupBy("customer_id", "the_date")
        .agg(F.sum("store_sales").alias("spent"))
    )
    # An edge comes before the purchases of its day, so its total ends with the day before.
    so_far = Window.partitionBy("customer_id").orderBy("the_date", F.col("edge").isNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = (
        edges.unionByName(spent, allowMissingColumns=True)
        .withColumn("total", F.coalesce(F.sum("spent").over(so_far), F.lit(0)))
        .where("edge is not null")
        .groupBy("promotion_id")
        .agg(F.count_if(F.col("edge") == 0).alias("customers"),
             *[F.sum(F.when(F.col("edge") == k, F.col("total"))).alias(f"total_{k}") for k in range(4)])
    )

    def span(k: int, name: str):
        return (F.col(f"total_{k + 1}") - F.col(f"total_{k}")).cast("decimal(38,4)").alias(name)

    return totals.select(
        "promotion_id", "customers", span(0, "sales_before"), span(1, "sales_during"), span(2, "sales_after")
    )


def customers_by_promotions(cleansed: DataFrame) -> DataFrame:
    """How many customers bought under exactly the same ``promotions`` (a sorted array)."""
    each = cleansed.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
    sets = each.agg(F.sort_array(F.collect_set("promotion_id")).alias("promotions"))
    return sets.groupBy("promotions").agg(F.count(F.lit(1)).alias("customers"))


def widest_joint_reach(groups: DataFrame, picks: int = 20) -> DataFrame:
    """Pick promotions one after another, each the one that reaches most customers not reached yet.

    Ties go to the smallest promotion_id; picking ends when nobody new can be reached.
    ``groups`` is a stored result of ``customers_by_promotions``, which is read once a pick.
    Only the winner of each pick leaves the cluster.
    """
    picked: list[tuple[int, int, int, int]] = []
    reached = 0
    for number in range(1, picks + 1):
        taken = F.array(*[F.lit(row[1]) for row in picked]).cast("array<bigint>")
        best = (
            groups.where(~F.arrays_overlap("promotions", taken))
            .select(F.explode("promotions").alias("promotion_id"), "customers")
            .groupBy("promotion_id")
            .agg(F.sum("customers").alias("new_customers"))
            .orderBy(F.desc("new_customers"), "promotion_id")
            .first()
        )
        if best is None:
            break
        reached += best["new_customers"]
        picked.append((number, best["promotion_id"], best["new_customers"], reached))
    return groups.sparkSession.createDataFrame(
        picked, "pick INT, promotion_id BIGINT, new_customers BIGINT, total_customers BIGINT"
    )
