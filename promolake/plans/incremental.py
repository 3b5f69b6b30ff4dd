"""Incremental maintenance of the weekday/weekend aggregate.

Instead of rescanning all history, stored sums are updated from the newly loaded
sales only. They are kept per promotion, region, year and month, also for
promotions that are not known yet. Costs are joined when the aggregate is read, so
a new promotion version, or a promotion that arrives after its sales, needs no
earlier sales again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from promolake.operators.cleanse import promoted_sales
from promolake.operators.daysplit import day_split_state, merge_states, merged_rows, with_current_costs
from promolake.plans.ingest import rows_changed_since
from promolake.sources.versioned import latest_version, read_latest, version_made_from, write_version


def add_new_sales(previous: DataFrame, new_facts: list[DataFrame], calendar: DataFrame, store: DataFrame) -> DataFrame:
    """The state over old and new sales, from the state over the old ones.

    ``previous`` may carry the row counts of ``day_split_state`` or just the two
    sums; the result carries the same.
    """
    return merge_states(previous, day_split_state(promoted_sales(calendar, store, *new_facts)))


def update_stored_aggregate(spark: SparkSession, root: str, promotion: DataFrame, facts: dict[str, DataFrame],
                            calendar: DataFrame, store: DataFrame, marks: dict[str, str | None]) -> DataFrame:
    """Add the sales written after ``marks`` to the stored sums and return the aggregate
    (NULL keys grouped), which equals the aggregate over the whole tables.

    The sums are stored as numbered versions (see ``promolake.sources.versioned``). The
    version before covers every fact row at or before its table's mark (or undated),
    those of unknown promotions included; other columns, such as a cost, are not used.
    Each version records the marks it was made from. A call with the same marks as the last
    one makes that version anew, so a retry adds no sale twice.
    """
    made_from = json.dumps({name: marks.get(name) for name in facts}, sort_keys=True)
    version = version_made_from(spark, root, made_from)
    if version is None:
        version = (latest_version(spark, root) or 0) + 1
    previous = read_latest(spark, root, before=version)
    if previous is None:
        raise FileNotFoundError(f"no stored aggregate under {root}")
    new = [rows_changed_since(f, marks.get(name)) for name, f in facts.items()]
    write_version(spark, add_new_sales(previous, new, calendar, store), root, version, made_from)
    return merged_rows(with_current_costs(read_latest(spark, root), promotion))
