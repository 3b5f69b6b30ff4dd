"""Full and incremental refresh over the small test tables."""

import os

import pytest
from pyspark.sql import functions as F

from promolake.plans import refresh
from promolake.plans.incremental import update_stored_aggregate
from promolake.operators.cleanse import matched_sales, promoted_sales
from promolake.operators.daysplit import day_split_state, weekday_weekend_sales
from promolake.schema import FACT_TABLES, TRACKED_TABLES
from promolake.sources.marks import saved_marks_as_text
from promolake.sources.rawzone import RawZone
from promolake.sources.tables import FileSources
from promolake.sources.versioned import write_version
from tests.compare import normalized
from tests.conftest import data_dir


def _up_to(mark):
    cond = F.col("last_update_date").isNull()
    if mark is not None:
        cond = cond | (F.col("last_update_date") <= F.lit(mark).cast("timestamp_ntz"))
    return cond


def _start_at_marks(spark, src, zones, saved):
    zone = RawZone(spark, zones.raw)
    for name in TRACKED_TABLES:
        zone.write_batch(name, src.table(name).where(_up_to(saved.get(name))), kind="snapshot",
                         mark_column="last_update_date", mark=saved.get(name))
    for name in ("store", "time_by_day"):
        zone.write_batch(name, src.table(name), kind="snapshot")


def test_incremental_refresh_equals_full_refresh_and_skips_when_unchanged(spark, scratch_dir):
    src = FileSources(spark, data_dir("sf0.001"))
    saved = saved_marks_as_text(src.table("load_marks"))
    full = refresh.full_refresh(spark, src, refresh.Zones.under(f"{scratch_dir}/full", "t_full"))
    zones = refresh.Zones.under(f"{scratch_dir}/inc", "t_inc")
    _start_at_marks(spark, src, zones, saved)
    inc = refresh.incremental_refresh(spark, src, zones, saved)
    assert normalized(full.collect()) == normalized(inc.collect())
    assert refresh.reconcile(full, inc).count() == 0
    zone = RawZone(spark, zones.raw)
    assert not refresh.has_unpublished_changes(spark, zone, zones)
    before = zone.state(TRACKED_TABLES)
    refresh.incremental_refresh(spark, src, zones, saved)
    assert RawZone(spark, zones.raw).state(TRACKED_TABLES) == before


def test_a_failed_rebuild_is_retried_without_new_rows(spark, scratch_dir):
    src = FileSources(spark, data_dir("sf0.001"))
    saved = saved_marks_as_text(src.table("load_marks"))
    zones = refresh.Zones.under(scratch_dir, "t_retry")
    _start_at_marks(spark, src, zones, saved)
    from promolake.plans.ingest import incremental_load

    # The load landed but the rebuild never published.
    incremental_load(spark, src, RawZone(spark, zones.raw), saved)
    zone = RawZone(spark, zones.raw)
    assert refresh.has_unpublished_changes(spark, zone, zones)
    refresh.incremental_refresh(spark, src, zones, saved)
    assert not refresh.has_unpublished_changes(spark, RawZone(spark, zones.raw), zones)
    assert os.path.isdir(zones.curated)


def test_reconcile_lists_rows_whose_copies_differ(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k INT, v STRING")
    b = spark.createDataFrame([(1, None), (2, "x"), (3, "y")], "k INT, v STRING")
    got = sorted(tuple(r) for r in refresh.reconcile(a, b).collect())
    assert got == [(1, None, 2, 1), (3, "y", 0, 1)]


def test_merging_the_delta_equals_a_rebuild(spark, scratch_dir):
    src = FileSources(spark, data_dir("odd"))
    saved = saved_marks_as_text(src.table("load_marks"))
    facts = {t: src.table(t) for t in FACT_TABLES}
    cal, store, promotion = src.table("time_by_day"), src.table("store"), src.table("promotion")
    old = [f.where(_up_to(saved[t])) for t, f in facts.items()]
    write_version(spark, day_split_state(promoted_sales(cal, store, *old)), scratch_dir, 0)
    merged = update_stored_aggregate(spark, scratch_dir, promotion, facts, cal, store, saved)
    rebuilt = weekday_weekend_sales(matched_sales(promotion, cal, store, *facts.values()), merge_null_keys=True)
    assert normalized(merged.collect()) == normalized(rebuilt.collect())
    # The same marks once more: a retry adds no sale twice.
    again = update_stored_aggregate(spark, scratch_dir, promotion, facts, cal, store, saved)
    assert normalized(again.collect()) == normalized(rebuilt.collect())


class _UpTo:
    """Source tables showing only rows dated up to a cutoff (or undated)."""

    def __init__(self, src, cutoff):
        self.src, self.cutoff = src, cutoff

    def table(self, name):
        df = self.src.table(name)
        if name in TRACKED_TABLES and self.cutoff is not None:
            df = df.where(_up_to(self.cutoff))
        return df


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_delta_refreshes_equal_a_full_refresh(spark, scratch_dir, monkeypatch, folder):
    src = FileSources(spark, data_dir(folder))
    saved = saved_marks_as_text(src.table("load_marks"))
    full = refresh.full_refresh(spark, src, refresh.Zones.under(f"{scratch_dir}/full", "d_full"))
    zones = refresh.Zones.under(f"{scratch_dir}/delta", "d_delta")
    _start_at_marks(spark, src, zones, saved)
    # Publish the starting state, then apply two hourly loads through the state. The
    # second one stops before it has published, and runs again.
    refresh.rebuild(spark, RawZone(spark, zones.raw), zones)
    refresh.incremental_refresh(spark, _UpTo(src, "1998-12-31 23:59:59"), zones, saved, rescan=False)
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(refresh, "write_curated_csv", lambda *_: 1 / 0)
        refresh.incremental_refresh(spark, src, zones, saved, rescan=False)
    inc = refresh.incremental_refresh(spark, src, zones, saved, rescan=False)
    assert normalized(full.collect()) == normalized(inc.collect())
    audits = [normalized(spark.read.parquet(f"{scratch_dir}/{z}/audit").collect()) for z in ("full", "delta")]
    assert audits[0] == audits[1]
    assert RawZone(spark, zones.raw).latest_snapshot("sales_fact_1997") == 0
    # One rebuild and three delta refreshes each stored a version of the state.
    from promolake.sources.versioned import latest_version

    assert latest_version(spark, zones.state) == 4


def test_seed_rows_and_a_promotion_update_flow_through_an_hourly_refresh(spark, scratch_dir):
    import datetime as dt
    from decimal import Decimal as D

    from tests.fixtures import FACT_1997_DDL, FACT_1998_DDL, star

    t0, t1 = dt.datetime(1998, 1, 1), dt.datetime(1998, 2, 1, 0, 0, 0, 1)
    promotion, calendar, store, f97, f98 = star(spark)
    promotion = promotion.withColumn("last_update_date", F.lit(t0).cast("timestamp_ntz"))
    f97 = f97.withColumn("last_update_date", F.lit(t0).cast("timestamp_ntz"))
    f98 = f98.withColumn("last_update_date", F.lit(t0).cast("timestamp_ntz"))

    class Tables:
        def __init__(self, **t):
            self.t = t

        def table(self, name):
            return self.t[name]

    src = Tables(promotion=promotion, time_by_day=calendar, store=store, sales_fact_1997=f97, sales_fact_1998=f98)
    zones = refresh.Zones.under(scratch_dir, "seeded")
    refresh.full_refresh(spark, src, zones)

    # New rows written after the snapshot: a promotion without a cost, four sales of
    # it on a Saturday, a new version of promotion 2 with another cost, and promotion
    # 99, which comes later than its sale.
    new_promotions = spark.createDataFrame(
        [(6, None, "Seed", t1), (2, D(300), "B", t1), (99, D(7), "Late", t1)], "promotion_id BIGINT, cost DECIMAL(10,4), "
        "promotion_name STRING, last_update_date TIMESTAMP_NTZ")
    seeded97 = spark.createDataFrame(
        [(27, 2, 1500, 6, 10, D(30000), D(0), D(1), t1), (27, 2, 1500, 6, 10, D(40000), D(0), D(1), t1)],
        FACT_1997_DDL)
    seeded98 = spark.createDataFrame(
        [(10, 27, 1500, 2, 6, D(1), D(0), "10000", t1), (10, 27, 1500, 2, 6, D(1), D(0), " 20000.0000 ", t1)],
        FACT_1998_DDL)
    src.t["promotion"] = promotion.unionByName(new_promotions)
    src.t["sales_fact_1997"] = f97.unionByName(seeded97)
    src.t["sales_fact_1998"] = f98.unionByName(seeded98)
    for rescan in (False, True):
        if rescan:
            zones = refresh.Zones.under(f"{scratch_dir}/again", "seeded_again")
            src_before = Tables(**{**src.t, "promotion": promotion, "sales_fact_1997": f97, "sales_fact_1998": f98})
            refresh.full_refresh(spark, src_before, zones)
        published = refresh.incremental_refresh(spark, src, zones, rescan=rescan)
        got = {tuple(r) for r in published.collect()}
        assert (6, 1, "1997", "January", None, D(0), D(100000)) in got
        assert (99, 1, "1997", "January", D(7), D(999), D(0)) in got
        # Promotion 2's sales now carry the new cost; the old cost's groups are gone.
        assert (2, 1, "1997", "January", D(300), D(31), D(0)) in got
        assert not any(r[0] == 2 and r[4] == D(201) for r in got)
