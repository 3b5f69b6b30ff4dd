"""Keeping the raw zone right: undoing loads, repairs, expiry, and stops half-way."""

import datetime as dt
import glob
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from promolake.plans import ingest, refresh
from promolake.sources.rawzone import RawZone
from promolake.sources.versioned import expire_versions, read_latest, write_version
from tests.compare import normalized
from tests.fixtures import PROMOTION_DDL, star
from tests.test_ingest import Tables, ts

TABLES = ("promotion", "sales_fact_1997", "sales_fact_1998")


def _sales(fact, day, amount="7"):
    """Copies of a fact table's first promoted sales, written on another day."""
    amounts = F.lit(amount).cast(fact.schema["store_sales"].dataType)
    return fact.where("promotion_id = 1").withColumns({"store_sales": amounts, "last_update_date": F.lit(ts(day)).cast("timestamp_ntz")})


@pytest.fixture
def chain(spark):
    """Source tables whose rows were all written on the first of January 1998."""
    promotion, calendar, store, f97, f98 = (t.cache() for t in star(spark))
    dated = [t.withColumn("last_update_date", F.lit(ts("1998-01-01")).cast("timestamp_ntz")) for t in (promotion, f97, f98)]
    return Tables(promotion=dated[0], sales_fact_1997=dated[1], sales_fact_1998=dated[2], time_by_day=calendar, store=store)


def _marks(zone):
    return {t: RawZone(zone.spark, zone.root).mark(t) for t in TABLES}


def test_undo_takes_back_the_latest_load_and_only_that(spark, scratch_dir, chain, monkeypatch):
    zones = refresh.Zones.under(scratch_dir, "undo_tests")
    old = chain.tables["sales_fact_1997"]
    refresh.full_refresh(spark, chain, zones)
    chain.tables["sales_fact_1997"] = old.unionByName(_sales(old, "1998-02-01"))
    first = normalized(refresh.incremental_refresh(spark, chain, zones).collect())
    zone, marks = RawZone(spark, zones.raw), _marks(RawZone(spark, zones.raw))
    rows = normalized(zone.read("sales_fact_1997").collect())

    # The next load brings bad amounts.
    good = chain.tables["sales_fact_1997"]
    chain.tables["sales_fact_1997"] = good.unionByName(_sales(old, "1998-03-01", "-999"))
    assert normalized(refresh.incremental_refresh(spark, chain, zones, rescan=False).collect()) != first
    # The undo stops before it has published anything, and runs again.
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(refresh, "write_curated_csv", lambda *_: 1 / 0)
        refresh.undo_last_load(spark, zones)
    assert normalized(refresh.undo_last_load(spark, zones).collect()) == first
    assert _marks(zone) == marks
    assert normalized(RawZone(spark, zones.raw).read("sales_fact_1997").collect()) == rows
    stored = spark.read.format(zone.file_format).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.avro")
    assert stored.load(zone.folder("sales_fact_1997")).count() == sum(rows.values())

    # The next refresh loads the same window again, this time with the right amounts.
    chain.tables["sales_fact_1997"] = good.unionByName(_sales(old, "1998-03-01", "3"))
    again = refresh.incremental_refresh(spark, chain, zones, rescan=False)
    full = refresh.full_refresh(spark, chain, refresh.Zones.under(f"{scratch_dir}/full", "undo_tests_full"))
    assert normalized(again.collect()) == normalized(full.collect())
    # Two loads are left to undo; after that, nothing happens.
    assert normalized(refresh.undo_last_load(spark, zones).collect()) == first
    refresh.undo_last_load(spark, zones)
    assert normalized(RawZone(spark, zones.raw).read("sales_fact_1997").collect()) == normalized(old.collect())
    assert not ingest.take_back_last_load(RawZone(spark, zones.raw))


def test_rebuild_reads_each_fact_table_once(spark, scratch_dir, chain, monkeypatch):
    read, seen = RawZone.read, []
    monkeypatch.setattr(RawZone, "read", lambda self, table, *a, **k: seen.append(table) or read(self, table, *a, **k))
    zones = refresh.Zones.under(scratch_dir, "one_read")
    refresh.full_refresh(spark, chain, zones)
    assert seen.count("sales_fact_1997") == seen.count("sales_fact_1998") == 1
    cleansed = spark.read.parquet(zones.cleansed)
    assert cleansed.count() == 14 and cleansed.where("promotion_id in (0, 99)").isEmpty()


def test_repair_counts_copies_and_runs_once(spark, scratch_dir, chain):
    zone = RawZone(spark, scratch_dir)
    ingest.snapshot_load(spark, chain, zone, tables=TABLES)
    rows = [(1, None, ts("1997-01-01"))] * 3 + [(2, None, None)] * 2 + [(3, D(5), ts("1999-01-01"))]
    chain.tables["promotion"] = spark.createDataFrame(
        [(a, b, None, c) for a, b, c in rows], PROMOTION_DDL)
    fact = chain.tables["sales_fact_1997"]
    chain.tables["sales_fact_1997"] = fact.unionByName(fact.limit(2)).unionByName(_sales(fact, "1997-12-31"))
    before = {t: zone.read(t).count() for t in TABLES}
    found = {r.table_name: r for r in ingest.repair_raw_zone(spark, chain, zone).collect()}
    for name in TABLES:
        source, r = chain.table(name), found[name]
        again = RawZone(spark, scratch_dir).read(name)
        assert normalized(again.select(source.columns).collect()) == normalized(source.collect())
        assert r.rows_before == before[name] and r.rows_after == source.count() == r.rows_before + r.rows_added - r.rows_removed
    assert (found["promotion"].rows_added, found["promotion"].rows_removed) == (6, 6)
    assert found["sales_fact_1997"].rows_removed == 0 < found["sales_fact_1997"].rows_added
    second = ingest.repair_raw_zone(spark, chain, RawZone(spark, scratch_dir)).collect()
    assert all(r.rows_added == r.rows_removed == 0 for r in second)
    # Rows that the repair brought in are not loaded again.
    assert all(r.rows_loaded == 0 for r in ingest.incremental_load(spark, chain, RawZone(spark, scratch_dir)).collect())


def test_repaired_rows_are_written_without_another_shuffle(spark, scratch_dir, chain, monkeypatch):
    zone = RawZone(spark, scratch_dir)
    fact = chain.tables["sales_fact_1997"]
    zone.write_batch("sales_fact_1997", fact.unionByName(_sales(fact, "1998-02-01")), "snapshot", "last_update_date")
    plans, stage = [], RawZone.stage

    def seen(self, table, rows, *rest):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return stage(self, table, rows, *rest)

    monkeypatch.setattr(RawZone, "stage", seen)
    ingest.repair_raw_zone(spark, chain, zone, tables=["sales_fact_1997"])
    assert normalized(zone.read("sales_fact_1997").collect()) == normalized(fact.collect())
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_expiry_frees_storage_and_readers_see_the_same(spark, scratch_dir, chain):
    zone = RawZone(spark, scratch_dir)
    fact = chain.tables["sales_fact_1997"]
    zone.write_batch("sales_fact_1997", fact, "snapshot", "last_update_date")
    zone.write_batch("sales_fact_1997", _sales(fact, "1998-02-01"), "delta", "last_update_date")
    zone.compact("sales_fact_1997")
    zone.write_batch("sales_fact_1997", _sales(fact, "1998-03-01"), "delta", "last_update_date")
    before, mark = normalized(zone.read("sales_fact_1997").collect()), zone.mark("sales_fact_1997")
    old = fact.count() + _sales(fact, "1998-02-01").count()
    assert RawZone(spark, scratch_dir).expire("sales_fact_1997") == old
    after = RawZone(spark, scratch_dir)
    assert normalized(after.read("sales_fact_1997").collect()) == before and after.mark("sales_fact_1997") == mark
    stored = spark.read.format(zone.file_format).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.avro")
    assert stored.load(zone.folder("sales_fact_1997")).count() == sum(before.values())
    assert after.expire("sales_fact_1997") == 0


def test_expired_versions_are_no_longer_offered(spark, scratch_dir):
    for version in range(3):
        write_version(spark, spark.range(version + 1), scratch_dir, version)
    assert expire_versions(spark, scratch_dir, before=2) == [0, 1]
    assert read_latest(spark, scratch_dir).count() == 3 and read_latest(spark, scratch_dir, before=2) is None
    assert spark.read.parquet(f"{scratch_dir}/version=1").count() == 0
    assert expire_versions(spark, scratch_dir, before=2) == []


def test_a_catch_up_goes_on_where_it_stopped(spark, scratch_dir, chain, monkeypatch):
    fact = chain.tables["sales_fact_1997"]
    hours = [dt.datetime(1998, 1, 1) + dt.timedelta(hours=5 * k, microseconds=k) for k in range(9)]
    late = [fact.limit(2).withColumn("last_update_date", F.lit(h).cast("timestamp_ntz")) for h in hours]
    for rows in late:
        fact = fact.unionByName(rows)
    chain.tables["sales_fact_1997"] = fact
    saved = dict.fromkeys(TABLES, "1998-01-01 00:00:00")
    stage, calls = RawZone.stage, []

    def stops(self, *args):
        calls.append(args)
        return stage(self, *args) if len(calls) < 3 else 1 / 0

    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(RawZone, "stage", stops)
        ingest.catch_up_incremental_loads(spark, chain, RawZone(spark, scratch_dir), saved, at_once=3)
    stopped = RawZone(spark, scratch_dir)
    assert [c.rows for c in stopped.commits("sales_fact_1997")] == [2] * 6
    assert stopped.mark("sales_fact_1997") == "1998-01-02 06:00:00.000006"
    found = {r.table_name: r.rows_loaded for r in ingest.catch_up_incremental_loads(spark, chain, stopped, saved, at_once=3).collect()}
    assert found["sales_fact_1997"] == 4
    expected = fact.where("last_update_date > '1998-01-01'")
    assert normalized(RawZone(spark, scratch_dir).read("sales_fact_1997").collect()) == normalized(expected.collect())
