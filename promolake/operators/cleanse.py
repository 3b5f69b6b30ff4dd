"""The cleansed zone and the star join that feeds every aggregate.

Plan shape: the promoted-sales filter is pushed into each fact scan, the two
yearly tables are concatenated without a shuffle, and the current-promotions,
calendar and store dimensions are joined to the facts. The dimensions have a
fixed size, so Spark's size-checked broadcast (``autoBroadcastJoinThreshold``,
re-checked at run time by adaptive execution) ships them to every task and the
fact rows are never shuffled for a join; past the threshold the same plan
falls back to a sort-merge join, with skewed keys split by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolake.operators.facts import filter_promoted, union_fact_years
from promolake.operators.promotions import current_promotions
from promolake.schema import CLEANSED_COLUMNS, FACT_COLUMNS

CALENDAR_COLUMNS = ("time_id", "the_date", "the_day", "the_month", "the_year", "month_of_year")


def cleanse_promotion_sales(
    promotion: DataFrame,
    *facts: DataFrame,
    promotion_columns: Sequence[str] = ("cost", "promotion_name"),
) -> DataFrame:
    """One row per promoted sale joined with its promotion's current version.

    Sales with promotion_id 0, negative or NULL are dropped, as are sales whose
    promotion has no row at all. Exact repeated sales stay repeated. The sale's
    last_update_date is dropped; ``promotion_columns`` chooses which attributes of
    the current version ride along.
    """
    # Only the ordering columns and the requested attributes enter the version
    # choice; other columns could only break ties between equal attributes.
    wanted = ["promotion_id"] + [
        c for c in dict.fromkeys(("last_update_date", "cost", "promotion_name", *promotion_columns))
        if c in promotion.columns
    ]
    current = current_promotions(filter_promoted(promotion).select(*wanted)).select(
        "promotion_id", *promotion_columns
    )
    sales = filter_promoted(union_fact_years(*facts)).drop("last_update_date")
    sale_columns = [c for c in FACT_COLUMNS if c not in ("promotion_id", "last_update_date")]
    return sales.join(current, "promotion_id", "inner").select(
        "promotion_id", *sale_columns, *promotion_columns
    )


def sales_by_promotion(promotion: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """All sales in the cleansed zone's columns, with the ``part`` they fall into and their ``table_name``.

    ``cleansed`` are the rows of ``cleanse_promotion_sales``, ``unknown`` those whose promotion
    has no row yet, ``unpromoted`` all others.
    """
    # Both sides are joined by an expression of their own. Then Spark also shuffles the versions if
    # they are too many to broadcast, and only so can it split the sales of one promotion, or the
    # unpromoted ones, among tasks.
    promoted = F.when(F.col("promotion_id") > 0, F.col("promotion_id"))
    current = current_promotions(filter_promoted(promotion)).select(
        promoted.alias("_promoted"), "cost", "promotion_name", F.lit(True).alias("_known")
    )
    named = [union_fact_years(fact).withColumn("table_name", F.lit(name)) for name, fact in facts.items()]
    part = (
        F.when(F.col("_known"), "cleansed").when(F.col("promotion_id") > 0, "unknown").otherwise("unpromoted")
    )
    sales = reduce(DataFrame.unionByName, named)
    return sales.join(current, promoted == F.col("_promoted"), "left").select(
        *CLEANSED_COLUMNS, part.alias("part"), "table_name"
    )


def cleansed_columns(df: DataFrame) -> DataFrame:
    """Project a cleansed DataFrame onto the cleansed zone's column order."""
    return df.select(*CLEANSED_COLUMNS)


def join_calendar(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach the calendar day (date, name, month, year and month number when the
    calendar has it) by time_id; unmatched sales drop."""
    columns = [c for c in CALENDAR_COLUMNS if c in calendar.columns]
    return sales.join(calendar.select(*columns), "time_id", "inner")


def star_join_calendar_store(cleansed: DataFrame, calendar: DataFrame, store: DataFrame) -> DataFrame:
    """Each cleansed sale with its calendar day and its store's region.

    Inner joins: sales for unknown days or stores vanish, repeats stay. time_id
    and store_id are unique in their dimensions, so no sale is multiplied.
    """
    return join_calendar(cleansed, calendar).join(
        store.select("store_id", "region_id"), "store_id", "inner"
    )


def promoted_sales(calendar: DataFrame, store: DataFrame, *facts: DataFrame) -> DataFrame:
    """Each promoted sale with its day and region, whether or not its promotion is known yet."""
    return star_join_calendar_store(filter_promoted(union_fact_years(*facts)), calendar, store)


def star_join_columns(joined: DataFrame) -> DataFrame:
    """The star join's published columns."""
    return joined.select(
        "promotion_id", "store_id", "region_id", "time_id", "the_day", "the_month",
        "the_year", "cost", "store_sales",
    )


def matched_sales(promotion: DataFrame, calendar: DataFrame, store: DataFrame, *facts: DataFrame) -> DataFrame:
    """Cleansed promoted sales that match both the calendar and the store dimension."""
    return star_join_calendar_store(cleanse_promotion_sales(promotion, *facts), calendar, store)


def within_period(calendar: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Calendar days from ``first_day`` to ``last_day`` inclusive (``yyyy-MM-dd``)."""
    return calendar.where(F.col("the_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
