"""Keep the stored aggregate right when stores arrive late or move to another region.

Only the sales of such stores are summed again. They are taken out of the region where they
counted before and added to the one where they belong now.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.operators.cleanse import promoted_sales
from promolake.operators.daysplit import STATE_KEYS, day_split_state, merge_states, merged_rows, with_current_costs
from promolake.sources.versioned import latest_version, read_latest, write_version


def store_aggregate(spark: SparkSession, root: str, state: DataFrame, store: DataFrame, version: int = 0) -> None:
    """Store the aggregate's state with the stores' regions it was made with.

    The regions go first: they count only once the state has the same version.
    """
    write_version(spark, store.select("store_id", "region_id"), f"{root}/stores", version)
    write_version(spark, state, f"{root}/state", version)


def region_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """(store_id, region_id, sign): -1 where a store no longer counts, 1 where it newly does."""
    sides = [side.select("store_id", "region_id", F.lit(sign).alias("sign")) for side, sign in ((before, -1), (after, 1))]
    return sides[0].unionByName(sides[1]).groupBy("store_id", "region_id").agg(F.sum("sign").alias("sign")).where("sign != 0")


def moved_sales(changes: DataFrame, calendar: DataFrame, *facts: DataFrame) -> DataFrame:
    """What the changes add to the state of each group, and what they take away (negative).

    The sales are summed per store first, so that the fact tables are read once.
    """
    changed = changes.select("store_id", F.col("store_id").alias("region_id")).distinct()
    by_store = day_split_state(promoted_sales(calendar, changed, *facts)).withColumnRenamed("region_id", "store_id")
    sums = [(F.col(c) * F.col("sign")).cast("decimal(20,4)").alias(c) for c in ("weekday_sales", "weekend_sales")]
    rows = [(F.col(c) * F.col("sign")).alias(c) for c in ("weekday_rows", "weekend_rows")]
    return by_store.join(changes, "store_id").select(*STATE_KEYS, *sums, *rows)


def refresh_for_changed_stores(spark: SparkSession, root: str, promotion: DataFrame, facts: list[DataFrame],
                               calendar: DataFrame, store: DataFrame) -> DataFrame:
    """Bring the stored aggregate in line with ``store`` and return it (NULL keys grouped).

    Groups left without sales disappear. If no store changed, nothing is written, so a second
    run changes nothing; a run that stopped before the end starts again from the same version.
    """
    version = latest_version(spark, f"{root}/state")
    if version is None:
        raise FileNotFoundError(f"no stored aggregate under {root}")
    changes = region_changes(read_latest(spark, f"{root}/stores", before=version + 1), store)
    if not changes.isEmpty():
        merged = merge_states(read_latest(spark, f"{root}/state"), moved_sales(changes, calendar, *facts))
        store_aggregate(spark, root, merged.where("weekday_rows + weekend_rows > 0"), store, version + 1)
    return merged_rows(with_current_costs(read_latest(spark, f"{root}/state"), promotion))
