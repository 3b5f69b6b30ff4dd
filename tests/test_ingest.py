"""Loads into the raw zone: snapshots, deltas behind marks, retries and catch-up."""

import datetime as dt
from decimal import Decimal as D

import pytest

from promolake.plans import ingest
from promolake.sources import marks
from promolake.sources.rawzone import RawZone
from tests.compare import normalized
from tests.fixtures import FACT_1997_DDL

PROMO_DDL = "promotion_id BIGINT, cost DECIMAL(10,4), last_update_date TIMESTAMP_NTZ"


class Tables:
    """Source tables held in memory, replaceable between loads."""

    def __init__(self, **tables):
        self.tables = tables

    def table(self, name):
        return self.tables[name]


def ts(s):
    return dt.datetime.fromisoformat(s)


def _fact(spark, stamps):
    return spark.createDataFrame(
        [(1, 1, 1, 1, 1, D(i), D(0), D(1), s) for i, s in enumerate(stamps)], FACT_1997_DDL
    )


def _sources(spark, promo_stamps, fact_stamps):
    promotion = spark.createDataFrame([(i, D(i), s) for i, s in enumerate(promo_stamps)], PROMO_DDL)
    fact = _fact(spark, fact_stamps)
    return Tables(promotion=promotion, sales_fact_1997=fact, sales_fact_1998=fact.limit(0))


def _summary(df):
    return {r["table_name"]: (r["previous_mark"], r["rows_loaded"], r["new_mark"]) for r in df.collect()}


def test_snapshot_then_deltas_equal_a_full_load(spark, scratch_dir):
    early = [ts("1998-01-01 10:00:00"), None, ts("1998-01-02 00:00:00.000001")]
    src = _sources(spark, [ts("1997-05-01 00:00:00")], early)
    zone = RawZone(spark, scratch_dir)
    snap = {r["table_name"]: r for r in ingest.snapshot_load(
        spark, src, zone, tables=("promotion", "sales_fact_1997", "sales_fact_1998")).collect()}
    assert snap["sales_fact_1997"]["rows_loaded"] == 3
    assert snap["sales_fact_1997"]["mark"] == ts("1998-01-02 00:00:00.000001")
    assert snap["sales_fact_1998"]["rows_loaded"] == 0 and snap["sales_fact_1998"]["mark"] is None

    # A row exactly at the mark and an undated row are not picked up; a newer row is.
    later = early + [ts("1998-01-02 00:00:00.000001"), None, ts("1998-01-03 12:00:00.123456")]
    src.tables["sales_fact_1997"] = _fact(spark, later)
    first = _summary(ingest.incremental_load(spark, src, zone))
    assert first["sales_fact_1997"] == (ts("1998-01-02 00:00:00.000001"), 1, ts("1998-01-03 12:00:00.123456"))
    assert first["promotion"][1] == 0
    # A second run with the new marks loads nothing and keeps the marks.
    second = _summary(ingest.incremental_load(spark, src, zone))
    assert second["sales_fact_1997"] == (ts("1998-01-03 12:00:00.123456"), 0, ts("1998-01-03 12:00:00.123456"))
    assert zone.read("sales_fact_1997").count() == 4


def test_saved_marks_seed_an_empty_zone(spark, scratch_dir):
    src = _sources(spark, [None], [ts("1998-01-01 00:00:00"), ts("1998-02-01 00:00:00")])
    zone = RawZone(spark, scratch_dir)
    got = _summary(ingest.incremental_load(spark, src, zone, {"sales_fact_1997": "1998-01-01 00:00:00.000000"}))
    assert got["sales_fact_1997"] == (ts("1998-01-01 00:00:00"), 1, ts("1998-02-01 00:00:00"))
    # No mark: every row loads, undated ones included; the mark is the newest dated row.
    assert got["promotion"] == (None, 1, None)


def test_retry_after_a_failure_before_commit_neither_duplicates_nor_loses(spark, scratch_dir):
    src = _sources(spark, [None], [ts("1998-01-01 00:00:00"), ts("1998-01-05 00:00:00")])
    zone = RawZone(spark, scratch_dir)
    saved = {"sales_fact_1997": "1998-01-02 00:00:00", "promotion": None}
    # The failed run wrote its delta but never committed it.
    zone.stage("sales_fact_1997", ingest.rows_changed_since(src.table("sales_fact_1997"), saved["sales_fact_1997"]),
               0, "last_update_date")
    with pytest.raises(FileNotFoundError):
        RawZone(spark, scratch_dir).read("sales_fact_1997")
    got = _summary(ingest.incremental_load(spark, src, RawZone(spark, scratch_dir), saved))
    assert got["sales_fact_1997"][1] == 1
    assert RawZone(spark, scratch_dir).read("sales_fact_1997").count() == 1


def test_catch_up_equals_one_incremental_load(spark, scratch_dir):
    stamps = [ts("1998-01-01 00:30:00"), ts("1998-01-01 00:59:59.999999"), ts("1998-01-01 01:00:00"),
              ts("1998-01-03 05:10:00"), None, ts("1997-12-31 23:00:00")]
    src = _sources(spark, [None], stamps)
    saved = {"sales_fact_1997": "1998-01-01 00:00:00"}
    one = _summary(ingest.incremental_load(spark, src, RawZone(spark, f"{scratch_dir}/a"), saved))
    zone = RawZone(spark, f"{scratch_dir}/b")
    caught = _summary(ingest.catch_up_incremental_loads(spark, src, zone, saved))
    assert caught == one
    windows = [c for c in RawZone(spark, f"{scratch_dir}/b").commits("sales_fact_1997")]
    assert [c.rows for c in windows] == [2, 1, 1]
    assert windows[-1].mark == "1998-01-03 05:10:00.000000"
    assert [zone.read("sales_fact_1997", through=c.batch).count() for c in windows] == [2, 3, 4]
    assert zone.read("sales_fact_1997", after=windows[0].batch, through=windows[1].batch).count() == 1


def test_detect_changes_counts_rows_after_each_mark(spark):
    src = _sources(spark, [ts("1998-01-01 00:00:00")], [ts("1998-01-01 00:00:00"), ts("1998-01-02 00:00:00"), None])
    got = ingest.detect_changes(src, {"sales_fact_1997": "1998-01-01 00:00:00", "promotion": "1998-01-01 00:00:00"})
    assert [tuple(r) for r in got.collect()] == [(1, True)]
    none = ingest.detect_changes(src, {"sales_fact_1997": "1998-01-02 00:00:00", "promotion": "1999-01-01 00:00:00"})
    assert [tuple(r) for r in none.collect()] == [(0, False)]


def test_marks_saved_as_text_replace_the_old_ones(spark, scratch_dir):
    first = spark.createDataFrame([("a", ts("1998-01-01 00:00:00.000007")), ("b", None)], "table_name STRING, mark TIMESTAMP_NTZ")
    marks.save_marks(first, scratch_dir)
    second = spark.createDataFrame([("a", ts("1998-02-01 00:00:00"))], "table_name STRING, mark TIMESTAMP_NTZ")
    marks.save_marks(second, scratch_dir)
    got = {r["table_name"]: r["mark"] for r in marks.read_marks(spark, scratch_dir).collect()}
    assert got == {"a": ts("1998-02-01 00:00:00"), "b": None}


def test_new_data_flag_follows_loads(spark, scratch_dir):
    src = _sources(spark, [None], [ts("1998-01-01 00:00:00")])
    zone = RawZone(spark, scratch_dir)
    ingest.snapshot_load(spark, src, zone, tables=("promotion", "sales_fact_1997", "sales_fact_1998"))
    assert not RawZone(spark, scratch_dir).new_data_flag()
    ingest.incremental_load(spark, src, zone)
    assert not RawZone(spark, scratch_dir).new_data_flag()
    src.tables["sales_fact_1997"] = _fact(spark, [ts("1998-01-01 00:00:00"), ts("1998-01-02 00:00:00")])
    ingest.incremental_load(spark, src, zone)
    assert RawZone(spark, scratch_dir).new_data_flag()


def test_compaction_keeps_rows_and_mark(spark, scratch_dir):
    stamps = [ts("1998-01-01 00:00:00"), None]
    src = _sources(spark, [None], stamps)
    zone = RawZone(spark, scratch_dir)
    ingest.snapshot_load(spark, src, zone, tables=("promotion", "sales_fact_1997", "sales_fact_1998"))
    for day in (2, 3, 4):
        stamps = stamps + [ts(f"1998-01-0{day} 00:00:00.00000{day}")]
        src.tables["sales_fact_1997"] = _fact(spark, stamps)
        ingest.incremental_load(spark, src, zone)
    before = normalized(zone.read("sales_fact_1997").collect())
    compacted = zone.compact("sales_fact_1997")
    assert compacted.kind == "snapshot" and compacted.rows == 5
    assert compacted.mark == "1998-01-04 00:00:00.000004"
    again = RawZone(spark, scratch_dir)
    assert [c.batch for c in again.visible_batches("sales_fact_1997")] == [compacted.batch]
    assert normalized(again.read("sales_fact_1997").collect()) == before
    assert again.compact("sales_fact_1997") is None
    summary = {r["table_name"]: r["rows_loaded"] for r in ingest.incremental_load(spark, src, again).collect()}
    assert summary["sales_fact_1997"] == 0
