"""Sketch-based answers against exact counts and ranks."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from promolake import jobs
from promolake.operators import analytics
from promolake.operators.cleanse import matched_sales
from promolake.schema import FACT_TABLES
from promolake.sources.tables import FileSources
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, folder):
    approx = {r[0]: r[1] for r in jobs.approx_distinct_customers_by_promotion_job(spark, data_dir(folder)).collect()}
    exact = {r[0]: r[1] for r in jobs.customer_promotion_reach_job(spark, data_dir(folder)).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n, (k, approx[k], n)


def _amounts_by_region(spark, folder):
    src = FileSources(spark, folder)
    star = matched_sales(src.table("promotion"), src.table("time_by_day"), src.table("store"),
                         *[src.table(t) for t in FACT_TABLES])
    rows = star.where(F.col("store_sales").isNotNull() & F.col("region_id").isNotNull()) \
        .select("region_id", "store_sales").collect()
    out = defaultdict(list)
    for r in rows:
        out[r[0]].append(r[1])
    return star, out


def test_percentiles_occur_and_rank_within_one_percent(spark):
    star, amounts = _amounts_by_region(spark, data_dir("sf0.01"))
    got = analytics.approx_sales_percentiles_by_region(star).collect()
    assert {r["region_id"] for r in got} == set(amounts)
    for r in got:
        values = sorted(amounts[r["region_id"]])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some rank of v lies within 1% of n of q*n.
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n, (r["region_id"], q, v)


def test_top_products_meet_the_count_bounds(spark):
    star, _ = _amounts_by_region(spark, data_dir("sf0.01"))
    exact = defaultdict(lambda: defaultdict(int))
    for r in star.where(F.col("region_id").isNotNull()).select("region_id", "product_id").collect():
        exact[r[0]][r[1]] += 1
    got = defaultdict(dict)
    for r in analytics.top_products_by_region(star).collect():
        got[r["region_id"]][r["product_id"]] = r["est_rows"]
    for region, counts in exact.items():
        n = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        c10 = ranked[9] if len(ranked) >= 10 else 0
        assert len(got[region]) == min(10, len(counts))
        for p, est in got[region].items():
            assert counts[p] >= c10 - 0.01 * n
            assert abs(est - counts[p]) <= 0.01 * n
        for p, c in counts.items():
            if c > c10 + 0.01 * n:
                assert p in got[region]
