"""The stored aggregate follows stores that arrive late, move or disappear."""

from promolake.operators.cleanse import matched_sales, promoted_sales
from promolake.operators.daysplit import day_split_state, weekday_weekend_sales
from promolake.plans.stores import refresh_for_changed_stores, store_aggregate
from promolake.settings import new_run_folder
from promolake.sources.versioned import latest_version, write_version
from tests.fixtures import STORE_DDL, rows, star


def test_late_moved_and_closed_stores(spark):
    promotion, calendar, store, *facts = star(spark)
    root = new_run_folder(spark, "changed-stores")
    store_aggregate(spark, root, day_split_state(promoted_sales(calendar, store, *facts)), store)
    # 10 moves to an unknown region, 20 closes, 99 is new, 11 and 30 stay.
    now = spark.createDataFrame([(10, None), (11, 1), (30, 3), (99, 2)], STORE_DDL)
    expected = rows(weekday_weekend_sales(matched_sales(promotion, calendar, now, *facts), merge_null_keys=True))
    for _ in range(2):
        assert rows(refresh_for_changed_stores(spark, root, promotion, facts, calendar, now)) == expected
        assert latest_version(spark, f"{root}/state") == 1
    # Stores written by a run that stopped before its state do not count.
    write_version(spark, store, f"{root}/stores", 2)
    before = rows(weekday_weekend_sales(matched_sales(promotion, calendar, store, *facts), merge_null_keys=True))
    assert rows(refresh_for_changed_stores(spark, root, promotion, facts, calendar, store)) == before
