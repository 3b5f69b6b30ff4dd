"""The promotion dimension and its change history.

A promotion that changed appears once per version. Its *current* version is the
row with the latest last_update_date (NULL oldest), ties going to the greatest
cost (NULL lowest), then the greatest promotion_name; the remaining columns only
break exact ties so the choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from promolake.operators.facts import filter_promoted

_PRECEDENCE = ("last_update_date", "cost", "promotion_name")


def _version_order(columns: list[str]) -> list[str]:
    rest = [c for c in columns if c not in _PRECEDENCE and c != "promotion_id"]
    return [c for c in _PRECEDENCE if c in columns] + rest


def current_promotions(promotion: DataFrame) -> DataFrame:
    """One row per promotion_id: its current version, all columns as stored.

    Implemented as a grouped ``max`` over a struct ordered by precedence; struct
    comparison puts NULL fields lowest, which is exactly the tie-break rule. The
    aggregate combines partially before the shuffle, so a promotion with very
    many versions never gathers in one task.
    """
    order = _version_order(promotion.columns)
    best = F.max(F.struct(*[F.col(c) for c in order])).alias("_v")
    return promotion.groupBy("promotion_id").agg(best).select(
        "promotion_id", *[F.col(f"_v.{c}").alias(c) for c in promotion.columns if c != "promotion_id"]
    )


def merge_promotion_versions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert promotion versions into a current-promotions table.

    The result holds one row per promotion_id, its current version across the old
    table and the updates; an older version arriving late never replaces a newer
    one, and merging in any order or batching gives the same table.
    """
    return current_promotions(current.unionByName(updates.select(*current.columns)))


def promotion_version_history(promotion: DataFrame) -> DataFrame:
    """Per promotion with two or more distinct versions: how many, distinct non-NULL
    costs, first and last non-NULL update, and the current version's cost."""
    versions = promotion.distinct()
    order = _version_order(promotion.columns)
    return (
        versions.groupBy("promotion_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct("cost").alias("costs"),
            F.min("last_update_date").alias("first_update"),
            F.max("last_update_date").alias("last_update"),
            F.max(F.struct(*[F.col(c) for c in order])).getField("cost").alias("current_cost"),
        )
        .where(F.col("versions") >= 2)
    )


def promotion_sales_by_version(promotion: DataFrame, sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Promoted sales per promotion version: each sale counts for the version in force on its day.

    A promotion has one version per distinct last_update_date, with the greatest cost of that
    date; an undated version is the oldest. A sale belongs to the latest version dated on or
    before its day, or to the oldest if it came before all. Sales of unknown promotions or days
    are left out. Returns (promotion_id, version_date, cost, store_sales, sale_rows).

    Sales are summed per promotion and day first. The versions are then laid between the
    days, and each day takes the last version before it, so no sale is paired with every
    version.
    """
    daily = (
        filter_promoted(sales)
        .join(calendar.select("time_id", "the_date"), "time_id")
        .groupBy("promotion_id", F.col("the_date").alias("day"))
        .agg(F.sum("store_sales").alias("store_sales"), F.count(F.lit(1)).alias("sale_rows"))
    )
    dated = filter_promoted(promotion).groupBy("promotion_id", "last_update_date").agg(F.max("cost").alias("cost"))
    versions = dated.select(
        "promotion_id", F.to_date("last_update_date").alias("day"),
        F.struct(F.col("last_update_date").alias("version_date"), "cost").alias("version"),
    )
    # Of one day's rows, the versions come first, in their own order. NULL days come first of all.
    in_order = Window.partitionBy("promotion_id").orderBy("day", F.col("version").isNull(), "version.version_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_force = F.coalesce(F.last("version", ignorenulls=True).over(so_far), F.first("version", ignorenulls=True).over(whole))
    laid = versions.unionByName(daily, allowMissingColumns=True).withColumn("in_force", in_force)
    return (
        laid.where(F.col("sale_rows").isNotNull() & F.col("in_force").isNotNull())
        .groupBy("promotion_id", "in_force.version_date", "in_force.cost")
        .agg(F.sum("store_sales").cast("decimal(38,4)").alias("store_sales"), F.sum("sale_rows").alias("sale_rows"))
    )
