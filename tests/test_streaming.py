"""Streaming jobs on landing folders written by the tests, stopped and restarted."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from promolake.operators.cleanse import matched_sales
from promolake.operators.daysplit import merged_rows, weekday_weekend_sales, with_current_costs
from promolake.operators.promotions import current_promotions
from promolake.sources.rawzone import RawZone
from promolake.sources.versioned import read_latest
from promolake.streaming import aggregates, dedupe, ingest, upsert
from tests.compare import normalized
from tests.fixtures import FACT_1997_DDL, rows, star

PROMOTION_DDL = (
    "promotion_id BIGINT, promotion_district_id BIGINT, promotion_name STRING, media_type STRING, "
    "cost DECIMAL(10,4), start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ, last_update_date TIMESTAMP_NTZ"
)


def _land(df, folder, parts=2):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_ingest_resumes_without_loss_or_duplicates(spark, scratch_dir):
    stamp = dt.datetime(1998, 1, 1, 0, 0, 0, 123456)
    rows_ = [(1, i, 1, 1, 1, D(i), D(0), D(1), stamp) for i in range(6)] * 2
    df = spark.createDataFrame(rows_, FACT_1997_DDL)
    landing = f"{scratch_dir}/landing"
    _land(df.where("time_id < 3"), landing)
    zone = RawZone(spark, f"{scratch_dir}/raw")
    args = (zone, "sales_fact_1997", landing, df.schema, f"{scratch_dir}/cp")
    ingest.ingest_to_raw(*args, files_per_batch=1).awaitTermination()
    _land(df.where("time_id >= 3"), landing)
    ingest.ingest_to_raw(*args, files_per_batch=1).awaitTermination()
    ingest.ingest_to_raw(*args, files_per_batch=1).awaitTermination()
    again = RawZone(spark, f"{scratch_dir}/raw")
    last = again.commits("sales_fact_1997")[-1]
    # Stopped between the zone's commit and the checkpoint's: the same micro-batch comes again.
    ingest.append_micro_batch(again, "sales_fact_1997", df.limit(1), last.location)
    assert again.new_data_flag() and last.mark == "1998-01-01 00:00:00.123456"
    assert normalized(again.read("sales_fact_1997").collect()) == normalized(df.collect())


def test_running_day_split_equals_the_batch_aggregate(spark, scratch_dir):
    promotion, calendar, store, f97, f98 = star(spark)
    landing97, landing98 = f"{scratch_dir}/l97", f"{scratch_dir}/l98"
    _land(f97.where("time_id <= 2"), landing97)
    _land(f98, landing98)

    def start():
        streams = [ingest.read_landing(spark, landing97, f97.schema, 1),
                   ingest.read_landing(spark, landing98, f98.schema, 1)]
        state = aggregates.weekday_weekend_state(streams, calendar, store)
        return aggregates.publish_versions(spark, state, f"{scratch_dir}/t", f"{scratch_dir}/cp")

    start().awaitTermination()
    _land(f97.where("time_id > 2"), landing97)
    start().awaitTermination()
    # After the stream: another cost for promotion 2, and promotion 99 comes later than its sale.
    stamp = F.lit("1998-02-01").cast("timestamp_ntz")
    later = promotion.where("promotion_id = 2").withColumns({"cost": F.lit(D("300.0000")), "last_update_date": stamp})
    late = later.withColumn("promotion_id", F.lit(99).cast("bigint"))
    for known in (promotion, promotion.unionByName(later).unionByName(late)):
        expected = weekday_weekend_sales(matched_sales(known, calendar, store, f97, f98), merge_null_keys=True)
        assert rows(merged_rows(with_current_costs(read_latest(spark, f"{scratch_dir}/t"), known))) == rows(expected)


def test_running_best_promotion_waits_for_late_promotions(spark, scratch_dir):
    promotion, calendar, store, f97, f98 = star(spark)
    landing = f"{scratch_dir}/landing"
    _land(f97, landing)
    totals = aggregates.region_promotion_totals([ingest.read_landing(spark, landing, f97.schema, 1)], calendar, store)
    aggregates.publish_versions(spark, totals, f"{scratch_dir}/t", f"{scratch_dir}/cp").awaitTermination()
    published = read_latest(spark, f"{scratch_dir}/t")
    best = aggregates.best_promotion_of_totals(published, promotion)
    assert rows(best) == [(1, 2, D(31)), (2, 3, D(13)), (3, 4, D(8))]
    late = promotion.where("promotion_id = 2").withColumn("promotion_id", F.lit(99).cast("bigint"))
    best = aggregates.best_promotion_of_totals(published, promotion.unionByName(late))
    assert rows(best) == [(1, 99, D(999)), (2, 3, D(13)), (3, 4, D(8))]


def test_dedupe_counts_a_resent_batch_once(spark, scratch_dir):
    stamp = dt.datetime(1998, 1, 1)
    df = spark.createDataFrame(
        [(1, 1, None, 1, 1, D(1), D(0), D(1), stamp), (1, 1, None, 1, 1, D(1), D(0), D(1), stamp),
         (2, 1, 1, 1, 1, None, D(0), D(1), None)],
        FACT_1997_DDL,
    )
    landing = f"{scratch_dir}/landing"
    _land(df, landing)
    start = lambda: dedupe.write_distinct(spark, ingest.read_landing(spark, landing, df.schema, 1),
                                          f"{scratch_dir}/out", f"{scratch_dir}/cp")
    start().awaitTermination()
    _land(df, landing)  # the same rows sent again
    start().awaitTermination()
    assert normalized(spark.read.parquet(f"{scratch_dir}/out").collect()) == normalized(df.distinct().collect())


def test_upsert_never_lets_an_older_version_win(spark, scratch_dir):
    t = dt.datetime
    versions = spark.createDataFrame(
        [(1, 1, "new", "TV", D(5), None, None, t(1998, 5, 1)),
         (2, 1, "only", "Radio", None, None, None, None),
         (1, 1, "old", "TV", D(9), None, None, t(1998, 1, 1)),
         (1, 1, "undated", "TV", D(99), None, None, None)],
        PROMOTION_DDL,
    )
    landing = f"{scratch_dir}/landing"
    _land(versions.where("promotion_name IN ('new', 'only')"), landing, parts=1)
    start = lambda: upsert.upsert_promotions(spark, ingest.read_landing(spark, landing, versions.schema, 1),
                                             f"{scratch_dir}/t", f"{scratch_dir}/cp")
    start().awaitTermination()
    _land(versions.where("promotion_name IN ('old', 'undated')"), landing, parts=1)
    start().awaitTermination()
    got = read_latest(spark, f"{scratch_dir}/t")
    assert normalized(got.collect()) == normalized(current_promotions(versions).collect())
    assert got.where(F.col("promotion_id") == 1).first()["promotion_name"] == "new"


def test_hourly_counts_include_late_rows(spark, scratch_dir):
    t = dt.datetime
    df = spark.createDataFrame(
        [(1, 1, 1, 1, 1, D(2), D(0), D(1), t(1998, 1, 1, 10, 59, 59, 999999)),
         (1, 1, 1, 1, 1, None, D(0), D(1), t(1998, 1, 1, 10, 0)),
         (1, 1, 1, 1, 1, D(3), D(0), D(1), t(1998, 1, 1, 11, 0)),
         (1, 1, 1, 1, 1, D(4), D(0), D(1), None)],
        FACT_1997_DDL,
    )
    landing = f"{scratch_dir}/landing"
    _land(df.where("store_sales = 3"), landing, parts=1)

    def start():
        counts = aggregates.hourly_update_counts({"sales_fact_1997": ingest.read_landing(spark, landing, df.schema, 1)})
        return aggregates.publish_versions(spark, counts, f"{scratch_dir}/t", f"{scratch_dir}/cp")

    start().awaitTermination()
    _land(df.where("store_sales IS NULL OR store_sales <> 3"), landing, parts=1)  # earlier hours arrive late
    start().awaitTermination()
    got = rows(read_latest(spark, f"{scratch_dir}/t"))
    assert got == [
        ("sales_fact_1997", t(1998, 1, 1, 10), t(1998, 1, 1, 11), 2, D(2)),
        ("sales_fact_1997", t(1998, 1, 1, 11), t(1998, 1, 1, 12), 1, D(3)),
    ]
