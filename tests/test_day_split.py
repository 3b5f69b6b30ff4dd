"""The weekday/weekend aggregate and its reports on a hand-built star schema."""

from decimal import Decimal as D
from promolake.operators.cleanse import cleanse_promotion_sales, star_join_calendar_store
from promolake.operators.daysplit import weekday_weekend_sales, weekday_weekend_sales_matched
from tests.fixtures import rows, star


def _matched(spark):
    promotion, calendar, store, f97, f98 = star(spark)
    cleansed = cleanse_promotion_sales(promotion, f97, f98)
    return cleansed, star_join_calendar_store(cleansed, calendar, store)


def test_cleanse_and_star_join_keep_repeats_and_drop_unknown_keys(spark):
    cleansed, matched = _matched(spark)
    assert cleansed.count() == 14
    assert matched.count() == 12


def test_null_keys_keep_their_halves_apart(spark):
    _, matched = _matched(spark)
    got = rows(weekday_weekend_sales(matched))
    expected = sorted(
        [
            (1, 1, 1997, "January", D(100), D("20.5"), D("9.5")),
            (2, 1, 1997, "January", D("200.5"), D(31), D(0)),
            (1, 2, 1997, "January", D(100), D(0), D(9)),
            (3, 2, 1997, "January", None, D(6), D(0)),
            (3, 2, 1997, "January", None, D(0), D(7)),
            (2, 3, 1998, "January", D("200.5"), D(12), D(0)),
            (4, 3, 1997, "January", D(50), D(8), D(0)),
            (4, 3, 1997, "February", D(50), D(8), D(0)),
        ],
        key=lambda t: tuple((v is not None, v) for v in t),
    )
    assert got == [tuple(v.normalize() if isinstance(v, D) else v for v in r) for r in expected]


def test_merged_null_keys_give_one_row_per_group(spark):
    _, matched = _matched(spark)
    merged = weekday_weekend_sales(matched, merge_null_keys=True)
    assert merged.count() == 7
    assert rows(merged.where("promotion_id = 3"), "weekday_sales", "weekend_sales") == [(D(6), D(7))]


def test_matched_halves_only(spark):
    _, matched = _matched(spark)
    got = rows(weekday_weekend_sales_matched(matched))
    assert got == [(1, 1, 1997, "January", D("20.5"), D("9.5")), (3, 2, 1997, "January", D(6), D(7))]


def test_result_does_not_depend_on_partitioning(spark):
    _, matched = _matched(spark)
    one = rows(weekday_weekend_sales(matched.repartition(1)))
    many = rows(weekday_weekend_sales(matched.repartition(7)))
    assert one == many


def test_state_gives_both_shapes(spark):
    from promolake.operators.cleanse import promoted_sales
    from promolake.operators.daysplit import day_split_state, merged_rows, split_rows, with_current_costs

    _, matched = _matched(spark)
    promotion, calendar, store, f97, f98 = star(spark)
    kept = day_split_state(promoted_sales(calendar, store, f97, f98))
    assert kept.where("promotion_id = 99").count() == 1  # waits for its promotion
    state = with_current_costs(kept, promotion)
    assert rows(split_rows(state)) == rows(weekday_weekend_sales(matched))
    assert rows(merged_rows(state)) == rows(weekday_weekend_sales(matched, merge_null_keys=True))


def test_states_over_disjoint_sales_add_up(spark):
    from promolake.operators.daysplit import day_split_state, merge_states, split_rows, with_current_costs

    _, matched = _matched(spark)
    first = day_split_state(matched.where("time_id <= 2"))
    second = day_split_state(matched.where("time_id > 2"))
    both = with_current_costs(merge_states(first, second), star(spark)[0])
    assert rows(split_rows(both)) == rows(weekday_weekend_sales(matched))
