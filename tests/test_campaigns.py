"""Joint reach and customer segments against plain Python over the same rows."""

from collections import defaultdict

import numpy as np
import pytest

from promolake import jobs
from promolake.operators.campaigns import customers_by_promotions, widest_joint_reach
from promolake.operators.segments import MEASURES, customer_measures, segment_customers
from promolake.sources.tables import FileSources
from tests.conftest import data_dir


def greedy(pairs, picks):
    reach = defaultdict(set)
    for promotion, customer in pairs:
        reach[promotion].add(customer)
    reached, found = set(), []
    while len(found) < picks:
        best = min(reach, key=lambda p: (-len(reach[p] - reached), p), default=None)
        if best is None or not reach[best] - reached:
            break
        new = len(reach[best] - reached)
        reached |= reach[best]
        found.append((len(found) + 1, best, new, len(reached)))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_joint_reach_is_the_greedy_choice(spark, folder):
    cleansed = jobs.cleansed_sales(FileSources(spark, data_dir(folder)))
    pairs = [tuple(r) for r in cleansed.where("customer_id is not null").select("promotion_id", "customer_id").collect()]
    found = [tuple(r) for r in jobs.widest_joint_reach_job(spark, data_dir(folder)).collect()]
    assert found == greedy(pairs, 20)


def test_joint_reach_ends_early_and_breaks_ties_by_id(spark):
    pairs = [(3, 1), (3, 2), (2, 2), (2, 1), (2, 1), (5, 1), (9, 4), (7, None)]
    cleansed = spark.createDataFrame(pairs, "promotion_id BIGINT, customer_id BIGINT")
    groups = customers_by_promotions(cleansed)
    assert [tuple(r) for r in widest_joint_reach(groups).collect()] == [(1, 2, 2, 2), (2, 9, 1, 3)]
    assert [tuple(r) for r in widest_joint_reach(groups, picks=1).collect()] == [(1, 2, 2, 2)]
    assert widest_joint_reach(groups.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_segments_are_tight_and_customers_are_nearest_to_their_own(spark, folder):
    rows = jobs.segment_customers_job(spark, data_dir(folder)).collect()
    assert len({r.customer_id for r in rows}) == len(rows)
    points = np.array([[float(r[c]) for c in MEASURES] for r in rows])
    points /= points.std(axis=0)
    segment = np.array([r.segment for r in rows])
    assert set(segment) == {1, 2, 3, 4, 5}
    centres = np.stack([points[segment == k].mean(axis=0) for k in range(1, 6)])
    squares = ((points[:, None] - centres) ** 2).sum(axis=2)
    own = squares[np.arange(len(points)), segment - 1]
    assert (squares.min(axis=1) < own - 1e-9).mean() <= 0.01
    assert own.sum() <= 0.5 * ((points - points.mean(axis=0)) ** 2).sum()
    assert list(np.argsort(-centres[:, 2])) == [0, 1, 2, 3, 4]


def test_measures_of_few_customers(spark):
    sales = spark.createDataFrame(
        [(1, 1, 2.0), (1, 1, 3.0), (1, 2, None), (2, 1, None), (None, 1, 9.0), (3, 99, 9.0)],
        "customer_id BIGINT, time_id BIGINT, store_sales DOUBLE",
    ).withColumn("store_sales", jobs.F.col("store_sales").cast("decimal(10,4)"))
    calendar = spark.sql("SELECT id AS time_id, date_add(DATE'1998-01-01', CAST(id AS INT)) AS the_date FROM range(1, 5)")
    measures = customer_measures(sales, calendar)
    assert sorted((r.customer_id, r.days_since, r.buying_days, int(r.spent)) for r in measures.collect()) == [(1, 2, 2, 5), (2, 3, 1, 0)]
    assert segment_customers(measures).where("segment between 1 and 5").count() == 2
    assert segment_customers(measures.limit(0)).count() == 0
