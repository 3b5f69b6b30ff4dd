"""The physical plans the jobs rely on: pushed filters, pruned columns, broadcast
dimensions, one shuffle for the aggregate and no Python in the hot path."""

import contextlib
import io
from collections import Counter

import pytest
from pyspark.sql import functions as F

from promolake import jobs
from promolake.operators.cleanse import sales_by_promotion
from promolake.sources.tables import FileSources
from tests.conftest import data_dir


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_pushes_filters_prunes_columns_and_broadcasts_dimensions(spark):
    agg = jobs.curated_aggregate(FileSources(spark, data_dir("sf0.01")))
    plan = _plan(agg)
    assert "GreaterThan(promotion_id,0)" in plan
    assert "ReadSchema: struct<time_id:bigint,promotion_id:bigint,store_id:bigint,store_sales:decimal(10,4)>" in plan
    assert plan.count("BroadcastHashJoin Inner") == 3
    # Each fact table is scanned once.
    assert plan.count("sales_fact_1997.parquet]") == 1 and plan.count("sales_fact_1998.parquet]") == 1
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_best_of_group_limits_rows_before_the_shuffle(spark):
    plan = _plan(jobs.best_promotion_overall_job(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_mark_filter_reaches_the_scan(spark):
    plan = _plan(jobs.rows_changed_since_mark_job(spark, data_dir("sf0.01")))
    assert "GreaterThan(last_update_date," in plan


def test_promoted_sales_are_summed_without_sorting_them(spark):
    plan = _plan(jobs.promotion_return_on_cost_job(spark, data_dir("sf0.01")))
    # The second sum has only a row for each promotion and name.
    sales, _ = [node for node in plan.split("\n\n") if "partial_sum(store_sales" in node]
    assert ") HashAggregate" in sales


def test_sales_without_a_promotion_are_split_among_tasks(spark):
    # Made-up sales, nearly all without a promotion, and versions that are not broadcast.
    amounts = ["store_sales", "store_cost", "unit_sales"]
    keys = ["product_id", "time_id", "customer_id", "store_id"]
    sales = spark.range(0, 20_000, 1, 8).select(
        *[F.col("id").alias(c) for c in keys],
        F.when(F.col("id") % 100 == 0, F.col("id")).otherwise(0).alias("promotion_id"),
        *[F.lit(1).cast("decimal(10,4)").alias(c) for c in amounts],
        F.lit(None).cast("timestamp_ntz").alias("last_update_date"),
    )
    promotion = spark.range(0, 20_000, 100).repartition(2).selectExpr(
        "id as promotion_id", "cast(id as decimal(10,4)) as cost", "string(id) as promotion_name",
        "cast(null as timestamp_ntz) as last_update_date",
    )
    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    before = {name: spark.conf.get(name, None) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        parts = sales_by_promotion(promotion, {"sales_fact_1997": sales})
        found = Counter(row["part"] for row in parts.collect())
        plan = _plan(parts)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert found == {"cleansed": 199, "unpromoted": 19_801}
    assert "AQEShuffleRead" in plan and "skewed" in plan


def _all_jobs():
    from promolake.__main__ import available_jobs

    return sorted(available_jobs().items())


@pytest.mark.parametrize("name, job", _all_jobs(), ids=[n for n, _ in _all_jobs()])
def test_no_job_pairs_rows_or_runs_python_per_row(spark, name, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan, (name, forbidden)
