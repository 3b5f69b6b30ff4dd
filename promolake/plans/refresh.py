"""Weekly full refresh and hourly incremental refresh of every zone and report.

One Spark application per refresh: snapshot or delta load into the raw zone,
then the cleansed zone (Parquet), the aggregate's state, the curated aggregate
(CSV), an audit of the sales the aggregate drops, the published warehouse table
and the two report tables. The raw zone's committed batches identify what was
loaded; a record of them is written, and the new-data flag cleared, only after
the reports, so a rebuild that fails is retried by the next run even when no
new rows arrived, and a run with nothing new skips the rebuild.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolake.operators.cleanse import sales_by_promotion, star_join_calendar_store
from promolake.operators.daysplit import day_split_state, split_rows, weekday_weekend_sales, with_current_costs
from promolake.operators.quality import audit_of_counts, copies_apart, merge_match_counts, sales_match_counts
from promolake.operators.reports import best_promotions_report, total_sales_report
from promolake.plans.incremental import add_new_sales
from promolake.plans.ingest import incremental_load, settle_taken_back, snapshot_load, take_back_last_load
from promolake.schema import FACT_TABLES, SOURCE_TABLES, TRACKED_TABLES
from promolake.sources.files import open_files, write_curated_csv
from promolake.sources.rawzone import RawZone
from promolake.sources.records import rows_if_present
from promolake.sources.versioned import expire_versions, latest_version, read_latest, write_version
from promolake.sources.warehouse import publish_aggregate, replace_table

AGGREGATE_TABLE = "aggregate_sales"
TOTAL_SALES_TABLE = "total_sales"
BEST_PROMOTIONS_TABLE = "best_promotions"

#: How many parts the stored sales have: cleansed, unknown and unpromoted.
PARTS = 3

#: Names the published version of the aggregate's state in the record of what was published.
STATE_VERSION = "state_version"


@dataclass
class Zones:
    """Folders and warehouse names a refresh writes to."""

    raw: str
    sales: str
    curated: str
    published: str
    database: str
    warehouse_location: str | None = None
    audit: str | None = None
    state: str | None = None

    @classmethod
    def under(cls, root: str, database: str) -> "Zones":
        root = root.rstrip("/")
        return cls(f"{root}/raw", f"{root}/sales", f"{root}/curated", f"{root}/published",
                   database, f"{root}/warehouse", f"{root}/audit", f"{root}/state")

    @property
    def cleansed(self) -> str:
        """The cleansed zone: the part of the stored sales whose promotion is known."""
        return f"{self.sales}/part=cleansed"

    @property
    def audit_counts(self) -> str:
        """Where the counts behind the audit are kept, beside the aggregate's state."""
        return f"{self.audit}-counts"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"


def store_sales(zone: RawZone, path: str) -> DataFrame:
    """Write all sales of the raw zone as Parquet in one pass, the cleansed zone as a part of
    its own, and return them.

    Everything derived is read from there: a few columns of a columnar copy instead of the
    raw zone's whole rows.
    """
    sales = sales_by_promotion(zone.read("promotion"), {t: zone.read(t) for t in FACT_TABLES})
    with open_files(zone.spark, PARTS * len(FACT_TABLES)):
        sales.write.mode("overwrite").partitionBy("part", "table_name").parquet(path)
    return zone.spark.read.schema(sales.schema).parquet(path)


def build_aggregate(sales: DataFrame, zone: RawZone) -> DataFrame:
    """The weekday/weekend aggregate from the cleansed sales and the raw dimensions."""
    cleansed = sales.where("part = 'cleansed'")
    return weekday_weekend_sales(star_join_calendar_store(cleansed, zone.read("time_by_day"), zone.read("store")))


def stored_aggregate(spark: SparkSession, zone: RawZone, zones: Zones) -> DataFrame:
    """The aggregate from the stored state and the raw zone's current promotions."""
    return split_rows(with_current_costs(read_latest(spark, zones.state), zone.read("promotion")))


def _store_state(spark: SparkSession, zones: Zones, sums: DataFrame, counts: DataFrame) -> int:
    """Write the aggregate's state and the audit's counts as the next version."""
    version = (latest_version(spark, zones.state) or 0) + 1
    write_version(spark, sums, zones.state, version)
    if zones.audit:
        write_version(spark, counts, zones.audit_counts, version)
    return version


def _published_state(spark: SparkSession, zones: Zones) -> dict | None:
    rows = rows_if_present(lambda: spark.read.text(zones.published))
    return json.loads(rows[0]["value"]) if rows else None


def _record_published(spark: SparkSession, zones: Zones, state: dict) -> None:
    spark.createDataFrame([(json.dumps(state, sort_keys=True),)], "value STRING").coalesce(1).write.mode(
        "overwrite"
    ).text(zones.published)


def rebuild(spark: SparkSession, zone: RawZone, zones: Zones) -> DataFrame:
    """Rebuild cleansed, curated, published and report tables from the whole raw zone.

    When ``zones.audit`` is set, the count of fact rows the aggregate keeps and
    drops (by reason) is written there before anything is published. When
    ``zones.state`` is set, the aggregate is kept there as mergeable state.
    """
    state = zone.state(SOURCE_TABLES)
    sales = store_sales(zone, zones.sales)
    calendar, store = zone.read("time_by_day"), zone.read("store")
    counts = sales_match_counts({t: sales.where(F.col("table_name") == t) for t in FACT_TABLES}, calendar, store)
    if zones.state:
        # Keep the aggregate as mergeable state so later refreshes can apply deltas. It
        # includes the sales of promotions that are not known yet.
        promoted = star_join_calendar_store(sales.where("part <> 'unpromoted'"), calendar, store)
        state[STATE_VERSION] = _store_state(spark, zones, day_split_state(promoted), counts)
        return _publish_stored(spark, zone, zones, state)
    return _publish(spark, zone, zones, state, build_aggregate(sales, zone), counts)


def _publish_stored(spark: SparkSession, zone: RawZone, zones: Zones, state: dict) -> DataFrame:
    counts = read_latest(spark, zones.audit_counts) if zones.audit else None
    return _publish(spark, zone, zones, state, stored_aggregate(spark, zone, zones), counts)


def _publish(spark: SparkSession, zone: RawZone, zones: Zones, state: dict, aggregate: DataFrame,
             counts: DataFrame | None) -> DataFrame:
    """Write the curated files and the audit, publish the aggregate and both reports,
    and record what was published."""
    write_curated_csv(aggregate, zones.curated)
    if zones.audit:
        audit_of_counts(counts, zone.read("promotion")).coalesce(1).write.mode("overwrite").parquet(zones.audit)
    published = publish_aggregate(spark, zones.curated, zones.database, AGGREGATE_TABLE, zones.warehouse_location)
    replace_table(total_sales_report(published), zones.table(TOTAL_SALES_TABLE))
    replace_table(best_promotions_report(published), zones.table(BEST_PROMOTIONS_TABLE))
    _record_published(spark, zones, state)
    if zone.new_data_flag():
        zone.set_new_data_flag(False)
    return spark.table(zones.table(AGGREGATE_TABLE))


def full_refresh(spark: SparkSession, sources, zones: Zones, fresh: bool = False) -> DataFrame:
    """Snapshot every source table, then rebuild and republish everything.

    ``fresh`` declares zones this process has just created (nothing to read yet).
    Returns the published aggregate table.
    """
    zone = RawZone(spark, zones.raw, fresh=fresh)
    snapshot_load(spark, sources, zone)
    return rebuild(spark, zone, zones)


def has_unpublished_changes(spark: SparkSession, zone: RawZone, zones: Zones) -> bool:
    """True when the new-data flag is raised or the raw zone holds batches the
    published tables were not built from. The flag is cleared only after the
    reports are written, so a rebuild that failed runs again on the next refresh."""
    published = _published_state(spark, zones) or {}
    return zone.new_data_flag() or {t: published.get(t) for t in SOURCE_TABLES} != zone.state(SOURCE_TABLES)


def incremental_refresh(spark: SparkSession, sources, zones: Zones,
                        saved_marks: dict[str, str | None] | None = None, rescan: bool = True) -> DataFrame:
    """Load deltas since the marks and, only if anything is unpublished, refresh.

    With ``rescan`` the zones are rebuilt from the whole raw zone. Without it
    the stored aggregate state is brought up to date from the newly committed
    batches alone (see ``refresh_from_deltas``), so an hourly refresh costs in
    proportion to what arrived rather than to all history. Returns the
    published aggregate table.
    """
    zone = RawZone(spark, zones.raw)
    incremental_load(spark, sources, zone, saved_marks)
    if not has_unpublished_changes(spark, zone, zones):
        return spark.table(zones.table(AGGREGATE_TABLE))
    if rescan:
        return rebuild(spark, zone, zones)
    return refresh_from_deltas(spark, zone, zones)


def refresh_from_deltas(spark: SparkSession, zone: RawZone, zones: Zones) -> DataFrame:
    """Apply the batches committed since the last publish to the stored aggregate
    state and the audit's counts, then rewrite the curated files and republish.

    The batches are added to the version that was published, not to the newest: a
    refresh that stopped before publishing leaves a version that holds them already.
    Falls back to a full rebuild when there is no stored state or published
    record yet, when a dimension (store or calendar) changed, when a table received a
    new snapshot, or when a load that was published has been undone. The cleansed zone is left to the next rebuild.
    """
    published = _published_state(spark, zones)
    current = zone.state(SOURCE_TABLES)
    version = (published or {}).get(STATE_VERSION)
    counts = read_latest(spark, zones.audit_counts, before=version + 1) if version and zones.audit else None
    if (
        version is None
        or not zones.state
        or (zones.audit and counts is None)
        or any(published.get(t) != current[t] for t in SOURCE_TABLES if t not in TRACKED_TABLES)
        or any(published.get(t) not in {c.batch for c in zone.commits(t)} for t in TRACKED_TABLES)
        or any((zone.latest_snapshot(t) or -1) > published.get(t, -1) for t in TRACKED_TABLES)
    ):
        return rebuild(spark, zone, zones)

    sums = read_latest(spark, zones.state, before=version + 1)
    new_facts = {t: zone.read(t, after=published[t]) for t in FACT_TABLES if current[t] > published[t]}
    if new_facts:
        calendar, store = zone.read("time_by_day"), zone.read("store")
        sums = add_new_sales(sums, list(new_facts.values()), calendar, store)
        if zones.audit:
            counts = merge_match_counts(counts, sales_match_counts(new_facts, calendar, store))
    current[STATE_VERSION] = _store_state(spark, zones, sums, counts)
    return _publish_stored(spark, zone, zones, current)


def reconcile(full: DataFrame, incremental: DataFrame) -> DataFrame:
    """Rows whose number of copies differs between two aggregates, compared as multisets."""
    return copies_apart(full, incremental, "full_copies", "incremental_copies")


def undo_last_load(spark: SparkSession, zones: Zones) -> DataFrame:
    """Take back the latest incremental load and publish everything as it stood before it.

    The load's rows leave the raw zone and its marks fall back, so the next refresh loads the
    rows again, mended or not. Without such a load nothing changes. A run that stopped is
    finished by the next one, which takes back no other load. Returns the published
    aggregate table.
    """
    zone = RawZone(spark, zones.raw)
    if not take_back_last_load(zone):
        return spark.table(zones.table(AGGREGATE_TABLE))
    published = rebuild(spark, zone, zones)
    settle_taken_back(zone)
    return published


def expire_superseded(spark: SparkSession, zones: Zones, tables=SOURCE_TABLES) -> DataFrame:
    """Free the storage of raw batches that a newer snapshot has replaced, and of stored
    versions of the aggregate older than the published one.

    Returns (table_name, removed_rows, stored_rows, read_rows) from the raw zone's log:
    ``stored_rows`` are left in storage, ``read_rows`` is what a reader gets. Marks stay.
    """
    zone = RawZone(spark, zones.raw)
    out = []
    for name in tables:
        removed = zone.expire(name)
        stored, read = (sum(c.rows for c in found) for found in (zone.commits(name), zone.visible_batches(name)))
        out.append((name, removed, stored, read))
    version = (_published_state(spark, zones) or {}).get(STATE_VERSION)
    if version is not None:
        for root in filter(None, (zones.state, zones.audit and zones.audit_counts)):
            expire_versions(spark, root, before=version)
    return spark.createDataFrame(out, "table_name STRING, removed_rows BIGINT, stored_rows BIGINT, read_rows BIGINT")
