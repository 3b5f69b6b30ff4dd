"""Weekday and weekend promoted sales per promotion, region, year, month and cost.

All variants aggregate matched sales (the star join) in a single pass: one
``groupBy`` with two conditional sums, combined partially before the shuffle.
The shuffle carries one row per group and task, never the sales themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolake.functions.days import is_weekday, is_weekend
from promolake.operators.facts import filter_promoted
from promolake.operators.promotions import current_promotions
from promolake.schema import AGGREGATE_KEYS


def _any_null(columns) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _side_sums(amount: str = "store_sales") -> list[Column]:
    return [
        F.sum(F.when(is_weekday(), F.col(amount))).alias("weekday_sales"),
        F.sum(F.when(is_weekend(), F.col(amount))).alias("weekend_sales"),
    ]


def weekday_weekend_sales(matched: DataFrame, merge_null_keys: bool = False) -> DataFrame:
    """The curated aggregate: weekday and weekend sales per group, a missing side as 0.

    Sales on a NULL day count in neither half. A group exists when it has a
    matched sale on a non-NULL day. By default a group with a NULL key keeps its
    weekday and weekend totals as two separate rows, each with 0 on the other
    side (NULL never equals NULL when the halves are paired). With
    ``merge_null_keys`` NULL keys are grouped together and every group is one row.
    """
    dated = matched.where(F.col("the_day").isNotNull())
    if merge_null_keys:
        side = F.lit(None).cast("boolean")
    else:
        side = F.when(_any_null(AGGREGATE_KEYS), is_weekend())
    summed = dated.groupBy(*AGGREGATE_KEYS, side.alias("_side")).agg(*_side_sums())
    return summed.select(
        *[F.col(k) for k in AGGREGATE_KEYS],
        F.coalesce("weekday_sales", F.lit(0)).cast("decimal(20,4)").alias("weekday_sales"),
        F.coalesce("weekend_sales", F.lit(0)).cast("decimal(20,4)").alias("weekend_sales"),
    )


# The matched variant is written in Spark SQL over the matched sales, passed to
# ``spark.sql`` as a DataFrame argument (no session-wide view name is taken).
MATCHED_HALVES_SQL = """
SELECT promotion_id, region_id, the_year, the_month,
       CAST(sum(CASE WHEN the_day NOT IN ('Saturday', 'Sunday') THEN store_sales END) AS DECIMAL(20,4))
         AS weekday_sales,
       CAST(sum(CASE WHEN the_day IN ('Saturday', 'Sunday') THEN store_sales END) AS DECIMAL(20,4))
         AS weekend_sales
FROM {matched}
WHERE the_day IS NOT NULL
  AND promotion_id IS NOT NULL AND region_id IS NOT NULL AND the_year IS NOT NULL AND the_month IS NOT NULL
GROUP BY promotion_id, region_id, the_year, the_month
HAVING count_if(the_day NOT IN ('Saturday', 'Sunday')) > 0 AND count_if(the_day IN ('Saturday', 'Sunday')) > 0
"""


def weekday_weekend_sales_matched(matched: DataFrame) -> DataFrame:
    """Groups of promotion, region, year and month (no NULL key, cost not a key) that
    have at least one weekday and one weekend sale, with both sums (a half whose
    amounts are all NULL sums to NULL)."""
    return matched.sparkSession.sql(MATCHED_HALVES_SQL, matched=matched)


# --- the aggregate kept as mergeable state ------------------------------------------------

STATE_KEYS = tuple(k for k in AGGREGATE_KEYS if k != "cost")
STATE_MEASURES = ("weekday_sales", "weekend_sales", "weekday_rows", "weekend_rows")


def day_split_state(sales: DataFrame) -> DataFrame:
    """The aggregate as mergeable state: one row per promotion, region, year and month
    (NULL keys grouped together) with both sums (NULL when a half has no amounts) and
    the number of weekday and weekend sales behind them.

    The state holds nothing of the promotions but their ids, so it stays right when a
    promotion's cost changes, and it can keep sales whose promotion is not known yet.
    ``with_current_costs`` adds the costs; both published shapes derive from its result
    (``split_rows``, ``merged_rows``). Two states over disjoint sales merge by adding
    (``merge_states``).
    """
    dated = sales.where(F.col("the_day").isNotNull())
    return dated.groupBy(*STATE_KEYS).agg(
        *_side_sums(),
        F.count_if(is_weekday()).alias("weekday_rows"),
        F.count_if(is_weekend()).alias("weekend_rows"),
    )


def merge_states(*states: DataFrame) -> DataFrame:
    """Add states over disjoint sales group by group. Every input must carry the
    same measure columns (all four, or just the two sums)."""
    measures = [c for c in STATE_MEASURES if c in states[0].columns]
    combined = reduce(DataFrame.unionByName, [s.select(*STATE_KEYS, *measures) for s in states])
    sums = {"weekday_sales", "weekend_sales"}
    return combined.groupBy(*STATE_KEYS).agg(
        *[
            F.sum(c).cast("decimal(20,4)").alias(c) if c in sums else F.sum(c).cast("bigint").alias(c)
            for c in measures
        ]
    )


def with_current_costs(state: DataFrame, promotion: DataFrame) -> DataFrame:
    """The state's groups of known promotions, each with its promotion's current cost."""
    costs = current_promotions(filter_promoted(promotion)).select("promotion_id", "cost")
    return state.join(costs, "promotion_id")


def merged_rows(state: DataFrame) -> DataFrame:
    """One row per group with a missing side as 0: the aggregate with NULL keys grouped.
    ``state`` carries the current costs."""
    return state.select(
        *AGGREGATE_KEYS,
        F.coalesce("weekday_sales", F.lit(0)).cast("decimal(20,4)").alias("weekday_sales"),
        F.coalesce("weekend_sales", F.lit(0)).cast("decimal(20,4)").alias("weekend_sales"),
    )


def split_rows(state: DataFrame) -> DataFrame:
    """The curated aggregate from state with current costs: a group with a NULL key gives a weekday row
    and a weekend row (each only if it has such sales), others give one row."""
    zero = F.lit(0).cast("decimal(20,4)")
    wd = F.coalesce("weekday_sales", zero).cast("decimal(20,4)")
    we = F.coalesce("weekend_sales", zero).cast("decimal(20,4)")

    def half(present, weekday, weekend):
        return F.when(present, F.struct(weekday.alias("weekday_sales"), weekend.alias("weekend_sales")))

    halves = F.when(
        _any_null(AGGREGATE_KEYS),
        F.array(half(F.col("weekday_rows") > 0, wd, zero), half(F.col("weekend_rows") > 0, zero, we)),
    ).otherwise(F.array(half(F.lit(True), wd, we)))
    return (
        state.select(*AGGREGATE_KEYS, F.explode(halves).alias("_half"))
        .where(F.col("_half").isNotNull())
        .select(*AGGREGATE_KEYS, "_half.weekday_sales", "_half.weekend_sales")
    )
