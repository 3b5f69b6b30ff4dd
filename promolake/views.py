"""Temporary views for analysts who prefer Spark SQL.

``register_views`` names the library's main results as session views over a
set of source tables, so ad-hoc SQL can start from cleansed or aggregated
promotion sales instead of re-deriving them. The views are lazy plans:
querying them runs the same optimized DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from promolake.operators.cleanse import cleanse_promotion_sales, star_join_calendar_store
from promolake.operators.daysplit import weekday_weekend_sales
from promolake.operators.facts import union_fact_years
from promolake.operators.promotions import current_promotions
from promolake.schema import FACT_TABLES


def register_views(spark: SparkSession, sources, prefix: str = "") -> list[str]:
    """Create or replace the views and return their names:

    ``sales`` (both fact tables, amounts read), ``current_promotions``,
    ``cleansed_sales``, ``matched_sales`` (with calendar day and region),
    ``weekday_weekend_sales`` and ``weekday_weekend_sales_merged``.
    """
    facts = [sources.table(t) for t in FACT_TABLES]
    promotion = sources.table("promotion")
    cleansed = cleanse_promotion_sales(promotion, *facts)
    matched = star_join_calendar_store(cleansed, sources.table("time_by_day"), sources.table("store"))
    views = {
        "sales": union_fact_years(*facts),
        "current_promotions": current_promotions(promotion),
        "cleansed_sales": cleansed,
        "matched_sales": matched,
        "weekday_weekend_sales": weekday_weekend_sales(matched),
        "weekday_weekend_sales_merged": weekday_weekend_sales(matched, merge_null_keys=True),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    return [f"{prefix}{name}" for name in views]
